"""Operators that turn a raw text corpus into training data for a language model.

Operators take a DataFrame with ``doc_id`` and ``text``, or ``page_id``, ``url`` and ``html``, and
ignore all other columns regardless of name. Unless documented otherwise, null text is treated as
an empty string, each input row produces one output row (including duplicates and null ids), text
is never truncated, and empty input produces empty output. Some operators scan their input more
than once, so it must be deterministic.

Nothing else in the library imports this package. ``jobs`` runs each operator on stored tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Loan delinquency and collections analytics on PySpark.

``functions`` contains column expressions, ``operators`` DataFrame transforms and ``sources``
all storage I/O. ``plans``, ``streaming`` and ``models`` compose them into jobs.
"""

__version__ = "0.2.0"

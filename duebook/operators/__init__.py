"""DataFrame transforms: the daily pipeline steps and their shared relational helpers.

Dated tables have a ``run_date`` column that the operators include in their keys, so the same query
plan handles a single day or the full history.
"""

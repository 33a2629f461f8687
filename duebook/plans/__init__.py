"""Batch jobs, grouped by audience.

Each job is a function that takes a SparkSession and the directory of input tables, and returns a
DataFrame. Jobs that write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each group's ``sql`` directory contains the equivalent SQL queries.
"""

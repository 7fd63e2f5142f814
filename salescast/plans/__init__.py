"""Batch jobs. Each is a function that takes ``(spark, data_dir)`` and returns its result as a DataFrame.

Jobs that write tables or reports take an ``output_dir``; by default they write to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules define equivalent DuckDB queries for the tests.
"""

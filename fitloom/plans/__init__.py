"""Batch jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables defined in ``fitloom.sources.tables``. Jobs that write output also take an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Each module lists its jobs in
``JOBS``, and its companion ``_sql`` module provides equivalent DuckDB queries that the tests compare against.
"""

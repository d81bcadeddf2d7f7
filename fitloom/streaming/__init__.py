"""Structured Streaming jobs that process files as they arrive in a table's directory.

Each job takes ``(spark, data_dir, output_dir)``, processes new files incrementally, and returns its stored result.
Rerunning with the same ``output_dir``, on a schedule or after an interruption, gives exactly-once results.
"""

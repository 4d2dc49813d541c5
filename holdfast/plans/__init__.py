"""Batch jobs.

Each job is a function that takes ``(spark, data_dir)`` and returns its main result. Jobs that write tables also take an
``output_dir``. Each module has a companion ``<module>_sql`` with the DuckDB reference queries used by the tests.
"""

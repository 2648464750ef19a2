"""Predefined jobs and reports for the building-permit tables.

Each takes ``(spark, data_dir)``, where the directory contains one ``<table>.parquet`` per table, and
returns a DataFrame. Jobs that write output also take a ``work_dir``. Their files persist in that
directory, and the next run overwrites them or resumes from them. Without a ``work_dir``, the files
are written to scratch space and kept for the lifetime of the application.

Each module has a companion ``*_sql`` module with equivalent DuckDB queries for the tests.
"""

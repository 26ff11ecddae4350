"""Composed jobs over the survey tables.

``cleaning`` holds the cleaning pipeline; the ``*_jobs`` modules hold the
ready-to-run jobs, each a function of ``(spark, data_dir)`` that reads the
Parquet tables in ``data_dir`` and returns its result as a DataFrame. SQL
files beside them state some results independently, for testing.
"""

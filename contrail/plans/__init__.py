"""Whole jobs over named tables. Each public ``(spark, data_dir)`` function
reads its tables from ``data_dir`` and returns the job's result."""

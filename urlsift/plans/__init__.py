"""Whole jobs. Each report is a function of ``(spark, tables_dir)`` that reads
the URL tables under ``tables_dir`` and returns a DataFrame."""

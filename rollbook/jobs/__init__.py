"""Runnable jobs: one function of (spark, source_dir) per report step or report.

Each job reads the extracts it needs from a folder of ``<table>.parquet``
files and returns a lazy DataFrame. Beside each job sits a DuckDB query that
states the same result, used by the tests as an independent check.
"""

"""End-to-end reports over a directory of source tables: ``report(spark, data_dir) -> DataFrame``.

A report backed by a job that writes data runs that job against a new warehouse in the cluster's shared
directory and reads the result back. Each module has a companion ``_sql`` module with an unoptimised
DuckDB reference implementation; the tests compare the results of the two.
"""

from datetime import datetime

# The as-of time that reports use to determine which route versions and assignments are active.
REPORT_TIME = datetime(2026, 1, 1)

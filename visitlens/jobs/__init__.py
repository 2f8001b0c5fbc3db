"""Runnable queries over a folder of stored tables.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``<data_dir>/<table>.parquet`` and returns a DataFrame.  Where a query's
result can be stated in SQL, the SQL sits beside it as a module constant
ending in ``_SQL``; it is written for DuckDB over the same tables registered
as views under their names, and the test suite compares the two.
"""

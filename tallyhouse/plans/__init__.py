"""Named queries: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``.
Modules also hold, as ``*_SQL`` constants, a DuckDB statement over the same
tables (registered as views under their table names) that states what the
query returns; the tests compare the two.
"""

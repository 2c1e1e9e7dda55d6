"""Named queries: each function takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding one Parquet table per name (``ledger.parquet``,
``entity_registry.parquet``, ``function_names.parquet``, ``landed_lines.parquet``,
``report_archives.parquet``). Where a query has an exact SQL statement of its result, the
module holds it as a ``*_SQL`` constant written for DuckDB over the same tables; the tests
compare both.
"""

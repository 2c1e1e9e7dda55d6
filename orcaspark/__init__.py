"""Budget execution analytics on Apache Spark.

The package turns yearly municipal expense reports into a classified ledger and answers one
question at any scale: of the money committed to each government function, how much was paid?

Layout:

* ``functions`` -- column expressions (label classification, Brazilian number parsing and
  formatting, report rounding, display names).
* ``sources`` -- readers and writers: the table folder, zipped report archives, landed report
  text, CSV and locale text sinks.
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks: execution table, rankings, peer
  medians, subfunction shares, quality checks, profiles, ingest state.
* ``plans`` -- reports composed from the operators, the report bundle and the end-to-end chain.
* ``streaming`` -- Structured Streaming variants of ingest and of the execution table.
* ``jobs`` -- one function per named query, taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"

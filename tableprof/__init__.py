"""tableprof: dataset profiling on Apache Spark.

See README.md. Subpackages: ``functions`` (column expressions), ``operators``
(DataFrame to DataFrame analyses), ``sources`` (tables, uploads, CSV files,
the report store), ``plans`` (jobs over a folder of tables), ``streaming``
(Structured Streaming jobs); ``frame`` offers the analyses on any DataFrame.
"""

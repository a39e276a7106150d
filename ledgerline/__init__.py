"""ledgerline: batch and streaming sales analytics on Spark.

The library takes raw retail tables (order exports, JSON feed files, uploaded
CSV files, Korean-encoded district sales files, logged REST replies and user
accounts) through ingest, contract validation, profiling, outlier removal,
grouped summaries, statistical tests and regression models. Every operator is
a function from DataFrame to DataFrame built on Spark SQL expressions and
MLlib, so the same code runs on a laptop and on a cluster.

Layout:
    functions/  column expressions (text, numbers, dates, JSON, passwords, p-values)
    sources/    readers and decoders of the raw tables, and the file sinks
    operators/  reusable relational, profiling, statistical and model operators
    plans/      the named jobs: one function (spark, base_dir) -> DataFrame each
    streaming/  Structured Streaming forms of the ingest jobs
"""

__version__ = "0.1.0"

"""quarry: analytics jobs on Spark, from raw files to tested conclusions.

Every job takes and returns Spark DataFrames and does its core work with
Spark SQL, MLlib or Structured Streaming.  The layout:

- ``quarry.sources``    readers and writers for tables, CSV files and landed payloads
- ``quarry.functions``  column-expression helpers and numeric distribution helpers
- ``quarry.operators``  general DataFrame-in, DataFrame-out operators
- ``quarry.plans``      the domain jobs (sales, films, weather, books, people,
                        insurance, churn, vectors, expression, text, labels)
- ``quarry.streaming``  incremental ingestion with Structured Streaming
"""

__version__ = "0.1.0"

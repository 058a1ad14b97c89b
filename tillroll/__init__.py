"""tillroll: retail basket analytics on Apache Spark.

The package loads and cleans member, product and store tables, checks their
keys and types, ingests daily deliveries of basket headers and lines past a
stored date mark (in batch or with Structured Streaming), derives reproducible
basket tables from dimension tables, and answers sales reports with exact
decimal money.  Every job is a function over DataFrames; Catalyst plans it.

Subpackages:

* ``sources``   - table readers and writers (Parquet, CSV, JDBC, shared folders)
* ``functions`` - column expressions (text conforming, exact money, keyed draws)
* ``operators`` - reusable DataFrame operators (bounded broadcast, top-k, ...)
* ``plans``     - the jobs: loads, reports, checks, deliveries, ingestion
* ``streaming`` - the file-stream forms of ingestion and its live aggregates
"""

__version__ = "0.1.0"

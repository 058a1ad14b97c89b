"""The jobs: dimension loads, reports, integrity checks, deliveries, ingestion.

Each job module offers DataFrame-to-DataFrame functions, plus one function per
job taking ``(spark, tables_dir)`` that reads the raw tables and returns the
job's result DataFrame.
"""

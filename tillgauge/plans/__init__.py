"""The retailer's batch jobs.

Each job takes a SparkSession and a directory of Parquet tables and returns its result. Jobs that
write a report also take an output directory. Modules ending in ``_sql`` contain the equivalent
DuckDB queries, which the tests use as reference implementations.
"""

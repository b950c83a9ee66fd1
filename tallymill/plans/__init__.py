"""Reports on the stored tables. Each report is a function that takes a SparkSession and the data directory.

Where a report can be expressed in plain SQL, the matching ``*_sql`` module provides a DuckDB reference query,
and the tests compare the two results.
"""

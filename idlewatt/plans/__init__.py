"""Read-only report queries.

Each report is defined as a pair of adjacent functions. One transforms DataFrames. The other
takes ``(spark, data_dir)`` and the report's options, and reads the tables from that directory.
The ``*_sql`` modules contain equivalent DuckDB queries, which the tests use as a reference.
"""

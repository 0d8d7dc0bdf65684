"""Jobs and queries for each platform.

Each platform's ``queries`` module is its entry point, with one function per result that takes a SparkSession and
the raw table directory. Its ``sql`` directory contains equivalent DuckDB queries, which the tests use as
reference implementations.
"""

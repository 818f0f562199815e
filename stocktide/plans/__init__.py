"""Spark jobs, grouped by domain.

Each package contains DataFrame transformations, a ``queries`` module that runs them on a directory of
tables as ``query(spark, data_dir)``, and a ``sql`` module with equivalent DuckDB queries that the
tests use as a reference.
"""

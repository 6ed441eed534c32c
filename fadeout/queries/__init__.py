"""Analytical queries. Each takes a SparkSession and a directory of the ``sources.tables`` tables.

The ``*_sql`` modules hold equivalent DuckDB SQL, which the tests use as a reference.
"""

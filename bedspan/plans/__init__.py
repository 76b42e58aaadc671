"""Predefined queries over a data folder. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that can be expressed in SQL have an adjacent constant with the DuckDB equivalent. The
tests check that both produce the same result.
"""

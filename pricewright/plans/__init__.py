"""Predefined queries over a directory of used-car tables.

Each query takes a Spark session and the data directory, and returns a DataFrame. Intermediate output is written
to scratch storage. The `*_sql` modules define equivalent DuckDB SQL queries, which the tests use as a reference.
"""

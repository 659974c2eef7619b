"""Catalog jobs and reports, one package per domain.

A job takes `(spark, source, ...)`, where `source` is a directory of tables or an open `Catalog`, and returns
a DataFrame. A job that writes also takes a target; without one it does a trial run in the shared scratch
directory. Each package's `sql` module holds equivalent DuckDB queries that the tests use as a reference.
"""

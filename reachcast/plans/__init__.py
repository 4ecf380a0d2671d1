"""Predefined queries over a directory of the standard tables, using the default settings.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job write its
outputs to a new directory under ``spark.checkpoint.dir``. Queries that can be expressed in plain
SQL have a DuckDB reference implementation in a ``..._SQL`` constant, and the tests compare the two
results.
"""

"""Predefined queries over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write data take an ``output`` folder, which defaults to a new one under
``spark.checkpoint.dir``. The ``*_sql`` modules hold equivalent DuckDB SQL that the tests use as a
reference.
"""

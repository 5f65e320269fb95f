"""Predefined queries over a directory of account tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job write its tables and models to
``output``, which defaults to a new directory under ``spark.checkpoint.dir``. Each ``*_sql`` module contains DuckDB SQL
reference implementations for the corresponding query module; the tests compare their results with Spark's.
"""

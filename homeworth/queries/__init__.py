"""Predefined queries. Each takes a SparkSession and a directory of ``<table>.parquet`` files, and returns a DataFrame.

Queries that run a job write its outputs to a new directory under ``spark.checkpoint.dir``. The ``sql`` directory has
DuckDB SQL reference implementations of most queries, which the tests compare against.
"""

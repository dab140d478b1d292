"""Spark jobs. Each takes a SparkSession and a directory of input tables and returns its result as a DataFrame.

Jobs that write data also take an output directory, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a companion ``_sql`` module with equivalent DuckDB SQL queries,
which the tests use as the reference implementation.
"""

"""Predefined queries over a directory of the network's Parquet tables.

Every query takes ``(spark, folder)`` and returns a DataFrame. Queries that write output use a new
directory under ``spark.checkpoint.dir``. To keep that output, call the underlying plan or
streaming job with your own directory.

The ``*_SQL`` constants are equivalent DuckDB queries over views named after the tables. They are
reference implementations for tests and are not designed to scale.
"""

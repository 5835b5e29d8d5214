"""Predefined queries. Each takes a SparkSession and the directory of the input tables.

Queries that persist output write to a new directory under ``spark.checkpoint.dir``. To set the
output directory or other options, call the underlying job directly.
"""

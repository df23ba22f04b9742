"""Whole jobs over a folder of tables.

Every job is a function ``job(spark, root) -> DataFrame`` where ``root`` is
the folder holding the input tables as ``<name>.parquet``.
"""

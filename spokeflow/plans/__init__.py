"""Predefined queries over a directory of input tables.

A query takes ``(spark, tables)``, where ``tables`` contains ``rides.parquet``, ``stations.parquet``
and so on, and returns a DataFrame; ``catalog`` lists all queries. Queries that run a job write to a
new directory under ``spark.checkpoint.dir``. Call the job directly to set its output path.
"""

"""Predefined queries: functions that take ``(spark, data_dir)``, where ``data_dir`` contains the input tables.

A query that runs a write job gives it a new folder under ``spark.checkpoint.dir`` and returns the job's
output. To choose the paths, call the job directly from ``sunledger.plans`` or ``sunledger.streaming``.

Queries that can be expressed in SQL have a ``*_SQL`` constant next to them with the DuckDB equivalent, and the
tests check that the results match.
"""

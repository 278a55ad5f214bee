"""Predefined queries over a folder of exported tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that run a
job write its outputs to a new folder under ``spark.checkpoint.dir`` and read them back, so the
exported tables are never modified.

Queries that can be expressed in SQL are followed by a ``*_SQL`` constant. This is a DuckDB
reference implementation, written for clarity rather than scale, and the tests compare the two.
"""

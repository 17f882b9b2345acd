"""Expose each job and report as a function of ``(spark, data_dir)`` over an extract of the shop's tables.

Queries that write data use a new directory under ``spark.checkpoint.dir`` and return the data read
back from it. Each ``*_sql`` module holds the DuckDB reference SQL for the corresponding query module,
which the tests use to verify the Spark results.
"""

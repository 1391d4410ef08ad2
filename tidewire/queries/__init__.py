"""Predefined queries over a data directory: functions of ``(spark, data_dir)`` that return a DataFrame.

Each query passes the directory's tables to an operator or a job. Queries that write tables use a new
directory under ``spark.checkpoint.dir``, and streaming queries stop once all available data is processed.
Queries expressible in SQL have a constant with the DuckDB equivalent, and tests check that the results match.
"""

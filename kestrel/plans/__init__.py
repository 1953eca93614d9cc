"""Jobs bound to the platform's raw tables.

Each job has a frame form, taking DataFrames, and a table form ``job(spark, base)`` that reads
the raw tables under the folder ``base``.  Where a job's result can be stated in SQL, the SQL
sits beside it as ``<JOB>_SQL`` (DuckDB dialect, tables as views under their own names); the
tests compare the two.
"""

"""End-to-end jobs over the project's tables.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the tables
it needs from ``data_dir`` and returns a lazy result; nothing is collected.
Where SQL can state a job's result, the module carries that SQL as a constant
named after what it computes; the tests run it in DuckDB and compare.
"""

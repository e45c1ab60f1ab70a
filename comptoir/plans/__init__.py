"""The jobs. Each module holds DataFrame operators (``DataFrame -> DataFrame``),
a ``*_job(spark, data_dir)`` runner that reads the tables from ``data_dir``,
and, where plain SQL can state the result, that SQL as a constant (written
for DuckDB, used to cross-check the Spark plan)."""

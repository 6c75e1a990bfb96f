"""Query plans: functions of ``(spark, folder)`` that read tables kept as ``<folder>/<name>.parquet`` and return a DataFrame.

Where a query's result can be stated in SQL, the module also holds that SQL
(for DuckDB, over views named after the tables) as a ``*_SQL`` constant; the
test suite compares each plan with it.
"""

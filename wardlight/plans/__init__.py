"""Built-in queries and jobs: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` contains the input tables as ``<name>.parquet``. Jobs that write output also take a
``work_dir``. Rerunning with the same ``work_dir`` resumes or overwrites the previous run; if it is
omitted, the job starts from scratch in a new directory under ``spark.checkpoint.dir``.

Each ``*_sql`` module is a DuckDB reference implementation of its sibling module, independent of
the Spark code. The tests compare their results.
"""

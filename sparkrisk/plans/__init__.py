"""Runnable jobs over a folder of tables: each takes ``(spark, tables_dir)``.

They read the workload's tables by name from ``tables_dir``, compose operators
and return a DataFrame; jobs that persist results write them under the shared
folder of the session (``spark.checkpoint.dir``) unless given an output folder.
"""

"""Batch jobs, grouped by subject.

Each module defines DataFrame transformations, followed by the jobs. A job takes
``(spark, data_dir)``, reads its tables from that folder and returns its result. Jobs that write also take
``out_dir``; without it they write to a new folder under ``spark.checkpoint.dir``.

The .sql files are reference implementations in plain DuckDB SQL. The tests compare the jobs' results against them.
"""

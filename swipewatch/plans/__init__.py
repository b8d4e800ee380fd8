"""Predefined jobs that run on a directory of tables.

Each job takes `(spark, data_dir)` and returns a DataFrame. Jobs that write output also take an
`output_dir`, which defaults to a new directory under `spark.checkpoint.dir`. A streaming job rerun
with the same `output_dir` resumes from its checkpoints. The `_sql` modules contain equivalent
DuckDB reference queries that the tests compare against.
"""

"""Entry points that run each job and report on a directory of Parquet tables for Q1 2018.

Each function takes `(spark, data_dir)` and returns a DataFrame. Functions that write tables use
a new workspace and leave `data_dir` unchanged. The `sql` directory contains the equivalent
reference SQL that the tests compare results against.
"""

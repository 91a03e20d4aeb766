"""Batch jobs. Each takes a SparkSession and the input table directory and returns a DataFrame.

Jobs that write output also take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each ``<name>_sql`` module holds DuckDB reference queries for ``<name>``,
and the tests compare the results of the two implementations.
"""

"""Batch jobs that wire sources, operators and outputs together.

Every job takes a SparkSession and the input table directory, and returns its result as a DataFrame.
Jobs that write also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Each ``*_sql`` module holds the DuckDB reference queries used to test the corresponding job module.
"""

"""Batch jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that write output also take ``out_dir``. Each module has a companion ``*_sql`` module with a
DuckDB SQL reference implementation, which the tests compare results against.
"""

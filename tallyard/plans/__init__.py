"""Pipelines built from the operators.

In each package, `jobs` contains the entry points that read input paths and write tables, and
`queries` defines reports as functions of `(spark, data_dir)` over a directory of input tables.
`sql` provides equivalent DuckDB queries, where expressible in SQL, as a reference for the tests.
The remaining modules implement the pipeline steps as functions of DataFrames.
"""

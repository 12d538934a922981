"""Predefined jobs over a data folder. Each takes `(spark, data_dir)` and returns a DataFrame.

Jobs that write tables use a new temporary folder and return the data read back from it. To persist
the tables, call the functions in `kerbline.plans` and `kerbline.streaming` with your own store. The
`sql` folder contains equivalent DuckDB queries, which the tests use as reference results.
"""

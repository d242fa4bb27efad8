"""Predefined queries over a directory of person tables. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that publish or write data use a new base location in the cluster's shared directory. A `..._SQL`
constant next to a query holds the equivalent DuckDB SQL, and the tests compare the two results.
"""

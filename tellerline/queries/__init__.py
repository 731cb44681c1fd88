"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that write tables use a new warehouse in the shared scratch space and return the data read back from it;
use `tellerline.plans` to maintain a persistent warehouse. Each query module has a companion `_sql` module with
equivalent DuckDB SQL, which the tests use as a reference.
"""

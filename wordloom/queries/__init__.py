"""Predefined queries over a corpus folder. Each takes (spark, folder) and returns a DataFrame.

Queries that write data use a scratch folder under spark.checkpoint.dir and return the output
read back from it. Where a result can be expressed in SQL, a constant next to the query holds the
equivalent DuckDB SQL, which the tests use as the reference.
"""

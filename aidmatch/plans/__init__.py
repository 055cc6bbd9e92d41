"""Batch jobs. Each takes a SparkSession and the input data directory and returns a DataFrame.

Jobs that write data also take an ``output`` directory. It defaults to a new directory under
the session's shared checkpoint directory.

Each job module has a ``*_sql`` counterpart that defines the same results in DuckDB SQL.
"""

"""Predefined queries over a shop's data directory. Each takes (spark, data_dir) and returns a DataFrame.

Queries that write data also accept an ``output`` directory, which defaults to a scratch path.
Each module has a companion ``*_sql`` module that defines the expected results in plain DuckDB SQL.
"""

"""Predefined queries that run the jobs and operators on a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that need to persist tables
write them to a new scratch directory and read them back. See ``sources.datasets`` for the input
tables.

Each module has a matching ``*_sql`` module with a reference implementation in plain DuckDB SQL,
without the scalability optimisations. The tests compare the results of the two.
"""

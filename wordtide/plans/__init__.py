"""Predefined queries over a data folder. Each takes (spark, data_dir) and returns a DataFrame.

Queries that write tables take an optional `output` folder and otherwise use scratch space. Each module has
a companion `<module>_sql` with independent DuckDB SQL reference queries that the tests compare against.
"""

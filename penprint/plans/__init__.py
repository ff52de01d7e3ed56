"""Named analyses of a tweet archive. Each takes (spark, data_dir) and returns a DataFrame.

Analyses that write tables use a new subdirectory of the shared directory. Each module has a
companion `_sql` module with equivalent DuckDB queries, which the tests use as a reference.
"""

"""Named queries over the shop's tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write data use the session's scratch directory; :mod:`shelfrank.jobs` and the
operators take a persistent path. Where a result can be expressed in SQL, the matching ``*_sql`` module
provides a DuckDB reference query, and the tests compare the two.
"""

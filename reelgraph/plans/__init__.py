"""Queries.  Each public query is a function ``(spark, folder, **params)`` that
reads the tables in ``folder`` and returns a DataFrame; the DataFrame-level
cores they wrap are reusable on any input with the same columns.  Where a
query's result can be stated exactly in SQL, that SQL (DuckDB dialect, over
views named like the tables) sits beside the query as a constant, for tests."""

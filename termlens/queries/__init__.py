"""Ready-made queries, each a function of a session and a folder of Parquet tables.

Queries that store tables write them to a fresh scratch folder. Where plain SQL can state a
result, a DuckDB statement stands beside the query, and the tests compare the two.
"""

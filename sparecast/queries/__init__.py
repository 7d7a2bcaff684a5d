"""Predefined queries. Each takes a SparkSession and a directory of input tables and returns one DataFrame.

Queries are grouped by subject. A `.sql` file next to a query is a reference implementation in plain DuckDB
SQL, and the tests check that both return the same result.
"""

"""Named queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

If a query's job writes files, the query runs it in a scratch directory and reads the output back. Each
module has a matching NAME_sql.py with an independent DuckDB SQL reference implementation for the tests.
"""

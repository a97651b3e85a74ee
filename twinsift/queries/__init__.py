"""Built-in checks that compare billing warehouse exports from the old and new loaders.

Each check takes a SparkSession and the folder containing the exported tables, and returns a DataFrame. The checks
also serve as usage examples for the library. Where a check can be expressed in plain SQL, a straightforward DuckDB
reference query is defined next to it, and the tests verify the check against that query.
"""

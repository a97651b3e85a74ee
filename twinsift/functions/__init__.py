"""Column-level helpers for names, types, digests, text and JSON.

Helpers that are applied to every column of a table return Spark SQL strings instead of ``Column`` objects, so
that an expression over hundreds of columns costs one call into the JVM instead of thousands.
"""

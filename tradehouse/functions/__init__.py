"""Column expression builders that use only built-in Spark SQL functions.

The builders take and return SQL strings for use with ``selectExpr`` and ``expr``. This keeps a
42-column projection to a few dozen Py4J calls instead of several thousand.
"""

"""Scalar SQL expression builders.

Each function takes Spark SQL expression strings and returns one, for use in ``selectExpr``,
``where`` or ``expr``. Only built-in functions are used, so evaluation stays in the JVM. Pass column
names or expressions, never user input or values from the data.
"""

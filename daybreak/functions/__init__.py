"""Scalar SQL expression builders.

Each function takes column names or SQL expressions and returns a Spark SQL expression, for use in
``selectExpr``, ``where`` or ``expr``. All expressions are evaluated in the JVM.
"""

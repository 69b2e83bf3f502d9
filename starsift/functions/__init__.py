"""Builders for scalar SQL expressions.

Each function takes column names or Spark SQL expressions and returns a Spark SQL expression, so
they can be composed and used in ``selectExpr``, ``where``, ``F.expr`` and ``spark.sql``. All of them
use built-in functions only.
"""

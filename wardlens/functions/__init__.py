"""Scalar and aggregate expressions.

Each helper takes and returns Spark SQL expression strings, so it composes with the others and works
in `selectExpr`, `where`, `expr` and `spark.sql`. None of them runs Python on the executors.
"""

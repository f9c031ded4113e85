"""Scalar expression builders.

Most functions here take and return Spark SQL expression strings, for use in ``selectExpr``,
``where`` or ``pyspark.sql.functions.expr``: ``cleaned("genetics")`` returns the expression that cleans the
``genetics`` column. This sends a nested expression to the JVM in one call, whereas building the same tree
from ``Column`` objects takes thousands.
"""

"""Scalar business rules for the ledger, as Spark SQL expressions.

Each function takes and returns SQL strings, for use in `selectExpr`, `where` or `F.expr`. A string
reaches the JVM in one call, whereas a tree of `Column` objects costs several calls per node.
"""

"""Builders for scalar and aggregate SQL expressions.

Each function takes Spark SQL expression strings and returns one, so the result can be used in
``selectExpr``, ``where``, ``F.expr`` and ``spark.sql``. The full expression is sent to the JVM in one call
instead of one per operator, which matters for plans that are rebuilt on every micro-batch.
Arguments should be column names or results of other functions in this package; parenthesize anything else.
"""

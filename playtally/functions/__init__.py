"""Column logic, written as Spark SQL expressions.

Functions take and return SQL expression strings, so they are composable and work in ``selectExpr``,
``where``, ``F.expr`` and plain SQL. None depends on the Spark session's time zone or ANSI mode.
"""

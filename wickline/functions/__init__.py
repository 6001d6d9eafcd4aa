"""Scalar and window expressions.

Unless noted otherwise, these functions take and return Spark SQL expression strings, so calls can be nested and used
in ``selectExpr``, ``where`` or a SQL statement. None depends on the session's time zone or ANSI mode.
"""

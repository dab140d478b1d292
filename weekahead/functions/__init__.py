"""Helpers for building Spark SQL expressions.

Each function takes and returns SQL expression strings, which may be plain column names. Spark parses
a whole expression in one call, which keeps planning cheap for tables with dozens of derived columns.
None of the expressions raises an error in ANSI mode or depends on the session time zone.
"""

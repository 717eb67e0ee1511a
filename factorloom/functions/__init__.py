"""Spark SQL expression builders.

Expressions are passed around as SQL strings because the tables are wide. A string needs one JVM call
per column, whereas a ``Column`` tree needs several calls per operator.
"""

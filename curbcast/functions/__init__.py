"""Scalar column functions.

Each function takes column names or SQL expressions and returns a ``Column`` of built-in expressions.
Expressions are written as SQL strings because that takes a single JVM call, whereas building the same
expression with ``Column`` operators takes dozens.
"""

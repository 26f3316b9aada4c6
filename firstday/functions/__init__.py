"""Spark SQL expression builders.

These functions take and return SQL strings. Jobs derive hundreds of columns, and one parsed expression
per column is much faster to plan than the same tree built from Column calls.
"""

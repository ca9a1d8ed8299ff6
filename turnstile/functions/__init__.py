"""Column expressions shared by the venue jobs.

Everything here returns a ``Column`` built from Spark's built-in functions, so
the expressions run inside whole-stage code generation and never call Python.
"""

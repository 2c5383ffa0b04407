"""Column-expression helpers (money, phone numbers, keys, times).

All are built from Spark's built-in functions so they stay inside whole-stage
code generation; none is a Python UDF.
"""

"""Column expressions for the shop's field rules, labels, ids and JSON.

Everything here builds a ``pyspark.sql.Column`` from built-in functions, so
the rules run inside whole-stage code generation on the executors.
"""

"""Column expressions: token patterns, text cleaning, date and number parsing, recodes, statistics.

Everything here returns a ``Column`` built from Spark's own functions, so it
runs inside whole-stage code generation with no Python per row.
"""

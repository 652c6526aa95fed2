"""Column expressions for text parsing and formatting, value checks, dates and great-circle distances.

The helpers take column names and build a single SQL expression. Every Column operator is a call into the
JVM, so an expression with a hundred operators would take longer to build than a small job takes to run.
"""

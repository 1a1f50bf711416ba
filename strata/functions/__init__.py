"""Column expressions shared by the jobs: status names, priority ranks,
tiers, validators, formatters, distances, sentiment and role masks.

All are built-in Spark expressions, evaluated in generated JVM code; none
calls into Python per row.
"""

"""Scalar Spark SQL expression builders.

Each function takes SQL expression strings and returns one, for use in ``expr`` or ``selectExpr``.
Using strings keeps plans over dozens of measures fast to build, and everything runs in the JVM.
"""

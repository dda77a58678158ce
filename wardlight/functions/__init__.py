"""Scalar expressions, mostly built as Spark SQL strings.

Encounters have about fifty columns. A projection written as SQL reaches the JVM in one call, whereas
building the same projection from ``Column`` objects takes about a second.
"""

"""Conversion of Python values to Spark SQL literals."""

import json
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit

_SAFE_TEXT_PATTERN = re.compile(r'[\w ?"<>.,:\[\]()-]*', re.ASCII)


def literal(value: str | int | float) -> str:
    """Format a value as a Spark SQL literal that round-trips exactly.

    Strings that could contain quotes, escapes or ``${variables}`` are hex-encoded to prevent
    SQL injection through values taken from the data.
    """
    if isinstance(value, str):
        return (
            f"'{value}'"
            if _SAFE_TEXT_PATTERN.fullmatch(value)
            else f"string(X'{value.encode().hex()}')"
        )
    if isinstance(value, float):
        return f"{value!r}D" if abs(value) < float("inf") else f"double('{value}')"
    return str(value)


def to_sql_literals(values: Iterable[str | int | float]) -> str:
    """Format values as comma-separated literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(literal, values))


def lookup_expr(column: str, codes: Mapping[str, int]) -> str:
    """Map a string column to its code, or null. Spark scans map keys in order, so put frequent keys first."""
    if not codes:
        return "int(NULL)"
    return (
        f"map({', '.join(to_sql_literals(entry) for entry in codes.items())})[{column}]"
    )


def array_literal(values: list, ddl: str) -> Column:
    """Convert a list to a single literal of type ``ddl``. ``lit`` would create one expression per element."""
    return from_json(lit(json.dumps(values)), ddl)

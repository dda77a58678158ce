"""Strict parsing of strings that must contain exactly one JSON object."""

import secrets
from collections.abc import Mapping

from pyspark.sql import DataFrame

# Randomly generated so that message producers can't predict or forge it.
NUMBER_MARKER = f"m{secrets.token_hex(8)}"

_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|NaN"


def with_parsed_json(
    df: DataFrame,
    output_col: str,
    json_expr: str,
    field_types: Mapping[str, str] | None,
    allow_nan: bool,
) -> DataFrame:
    """Parse ``json_expr`` into ``output_col`` and flag parse errors in ``<output_col>_faulty``.

    The value is null unless the input is exactly one JSON object. With ``field_types`` it is a struct
    in which fields of the wrong type are null; otherwise it is a map of strings.

    ``from_json`` ignores anything after the first value. To detect trailing content, the input is wrapped in
    an array, where a sentinel object keyed by ``NUMBER_MARKER`` must immediately follow it. The result passes
    through a generator because Catalyst would otherwise repeat the parse in every downstream filter.
    """
    fields_ddl = ", ".join(
        f"`{name}` {data_type}"
        for name, data_type in {**(field_types or {}), NUMBER_MARKER: "string"}.items()
    )
    value_type = (
        "map<string, string>" if field_types is None else f"struct<{fields_ddl}>"
    )
    envelope = f"""concat('{{"{NUMBER_MARKER}":[', {json_expr}, ',{{"{NUMBER_MARKER}":""}}]}}')"""
    options = (
        "map('allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', '_fault', "
        f"'allowNonNumericNumbers', '{allow_nan}')"
    )
    parsed_expr = f"from_json({envelope}, '{NUMBER_MARKER} array<{value_type}>, _fault string', {options})"
    return df.selectExpr(
        "*", f"inline_outer(array({parsed_expr})) AS (_values, _fault)"
    ).selectExpr(
        "* EXCEPT (_values, _fault)",
        f"IF(get(_values, 1)['{NUMBER_MARKER}'] IS NOT NULL, get(_values, 0), NULL) AS {output_col}",
        f"_fault IS NOT NULL AS {output_col}_faulty",
    )


def mark_numbers(json_expr: str) -> str:
    """Quote each JSON number and NaN with a ``NUMBER_MARKER`` prefix, so parsing preserves its original text.

    The output is valid JSON only if the input was.
    """
    next_number_pattern = (
        rf'\G((?:[^"0-9N-]++|{_STRING_PATTERN})*+)({_NUMBER_PATTERN})(?=\s*+[,\]}}])'
    )
    return f"""regexp_replace({json_expr}, r'{next_number_pattern}', '$1"{NUMBER_MARKER}$2"')"""


def extract_marked_number(value_expr: str) -> str:
    """Extract the original text of a marked number, or null for any other parsed value."""
    return f"IF(startswith({value_expr}, '{NUMBER_MARKER}'), substring({value_expr}, {len(NUMBER_MARKER) + 1}), NULL)"


def unmark_numbers(value_expr: str) -> str:
    """Restore marked numbers in a parsed value or in the JSON string of a nested value."""
    return f"""regexp_replace({value_expr}, '^{NUMBER_MARKER}|"{NUMBER_MARKER}([^"]*)"', '$1')"""


def mask_string_values(json_expr: str) -> str:
    """Replace JSON string values (not keys) with false, so they can't be coerced to another type."""
    return rf"""regexp_replace({json_expr}, r'\G((?:[^"]++|{_STRING_PATTERN}(?=\s*+:))*+){_STRING_PATTERN}', '$1false')"""

"""DuckDB reference SQL for the message, CSV and database queries."""

from wardlight.fields import FIELD_TYPES, FIELDS, INTEGER_FIELDS
from wardlight.plans.inputs_sql import MESSAGE_BODIES, PARSED_MESSAGES, count_where

MESSAGE_PARSE = f"SELECT * EXCLUDE (sent_at) FROM {PARSED_MESSAGES}"

MESSAGE_FIELD_FAULTS = " UNION ALL ".join(f"""SELECT '{name}' AS field_name,
        {count_where("kind IN ('BIGINT', 'UBIGINT') AND whole IS NOT NULL")} AS n_valid,
        {count_where("cell IS NULL OR (kind = 'DOUBLE' AND cell = 'NaN')")} AS n_missing,
        {count_where("kind = 'DOUBLE' AND whole = TRY_CAST(cell AS DOUBLE)")} AS n_whole_decimal,
        count(*) - n_valid - n_missing - n_whole_decimal AS n_invalid
    FROM (SELECT json_type(body, '$.{name}') AS kind, json_extract_string(body, '$.{name}') AS cell,
              TRY_CAST(cell AS {FIELD_TYPES[name]}) AS whole
          FROM {MESSAGE_BODIES} WHERE body IS NOT NULL)""" for name in INTEGER_FIELDS)

_COLUMNS = (*FIELDS, "readmitted")
_CELL_PATTERN = '("([^"]|"")*"|[^",]*),'
_CELLS = f"""(
    SELECT line_id, regexp_extract_all(line_text || ',', '{_CELL_PATTERN}', 1) AS quoted,
        regexp_full_match(line_text || ',', '({_CELL_PATTERN})*') AND len(quoted) = 50 AS has_shape,
        [CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END
         FOR cell IN quoted] AS cells
    FROM history_lines WHERE line_text != '' AND NOT starts_with(line_text, 'encounter_id,')
)"""


def _cell(name: str) -> str:
    return f"cells[{_COLUMNS.index(name) + 1}]"


def _parse_cell(name: str) -> str:
    if name not in INTEGER_FIELDS:
        return f"nullif({_cell(name)}, '')"
    return rf"TRY_CAST(regexp_extract({_cell(name)}, '^(-?[0-9]+)(\.0)?$', 1) AS {FIELD_TYPES[name]})"


_HAS_VALID_INTEGERS = " AND ".join(
    f"({_cell(name)} IN ('', '?') OR {_parse_cell(name)} IS NOT NULL)"
    for name in INTEGER_FIELDS
)

HISTORY_CSV_LOAD = f"""
SELECT line_id,
    CASE WHEN NOT has_shape THEN 'bad_shape' WHEN {_HAS_VALID_INTEGERS} THEN 'ok' ELSE 'bad_number' END
        AS line_status,
    {", ".join(f"CASE WHEN line_status = 'ok' THEN {_parse_cell(name)} END AS {name}" for name in _COLUMNS)}
FROM {_CELLS}
"""

HISTORY_CSV_TYPES = f"""
SELECT column_name, {count_where("cell = ''")} AS n_empty,
    {count_where("regexp_full_match(cell, '-?[0-9]+')")} AS n_integer,
    {count_where("regexp_full_match(cell, '-?[0-9]+[.][0-9]+')")} AS n_decimal,
    count(cell) - n_empty - n_integer - n_decimal AS n_text,
    CASE WHEN n_text > 0 THEN 'text' WHEN n_decimal + n_empty > 0 THEN 'decimal' ELSE 'integer' END
        AS inferred_type
FROM (SELECT unnest({list(_COLUMNS)}) AS column_name, unnest(cells) AS cell FROM {_CELLS} WHERE has_shape)
RIGHT JOIN unnest({list(_COLUMNS)}) names(column_name) USING (column_name)
GROUP BY column_name
"""

SCORED_DATABASE_ROUNDTRIP = "SELECT * FROM scored_encounters"

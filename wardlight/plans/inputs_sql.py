"""DuckDB input subqueries and SQL helpers shared across the reference queries."""

from wardlight.fields import (
    CATEGORICAL_FEATURES,
    DIAGNOSIS_FIELDS,
    FEATURES,
    FIELD_TYPES,
    FIELDS,
    INTEGER_FIELDS,
    SOURCE_NAMES,
)

EXCLUDED_DISPOSITIONS = "(11, 13, 14, 19, 20, 21)"
FEATURE_LIST = ", ".join(FEATURES)
FIELD_LIST = ", ".join(FIELDS)


def utc_date(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"CAST(timezone('UTC', {timestamp}) AS DATE)"


def count_where(condition: str) -> str:
    """Return SQL that counts the rows matching a condition."""
    return f"count(*) FILTER (WHERE {condition})"


def diagnosis_group_sql(code: str) -> str:
    """Return SQL that maps a raw diagnosis code to its group."""
    return f"""CASE WHEN left({code}, 1) IN ('V', 'v') THEN 'supplemental'
        WHEN left({code}, 1) IN ('E', 'e') THEN 'injury'
        ELSE coalesce((
            SELECT diagnosis_group FROM diagnosis_ranges, unnest(range(low_code, high_code + 1)) numbers(n)
            WHERE CAST(n AS VARCHAR) = split_part({code}, '.', 1)
        ), 'unknown') END"""


def _cleaned_features_sql(missing_markers: str) -> str:
    def clean_feature(name: str) -> str:
        if name in INTEGER_FIELDS:
            return f"coalesce({name}, 0)"
        if name in DIAGNOSIS_FIELDS:
            return diagnosis_group_sql(f"raw.{name}")
        return f"CASE WHEN {name} IS NULL OR {name} IN ({missing_markers}) THEN 'unknown' ELSE {name} END"

    return ", ".join(f"{clean_feature(name)} AS {name}" for name in FEATURES)


def _cleaned_for_scoring(relation: str, passthrough_cols: str) -> str:
    feature_exprs = _cleaned_features_sql("""'?', '"NaN"'""")
    return f"""(SELECT {passthrough_cols}, encounter_id, patient_nbr, {feature_exprs} FROM {relation} raw
        WHERE raw.discharge_disposition_id NOT IN {EXCLUDED_DISPOSITIONS})"""


def _message_field(name: str) -> str:
    json_path = f"""'$."{SOURCE_NAMES[name]}"'"""
    type_expr = f"json_type(body, {json_path})"
    value_expr = f"json_extract_string(body, {json_path})"
    if name in INTEGER_FIELDS:
        return f"CASE WHEN {type_expr} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({value_expr} AS {FIELD_TYPES[name]}) END"
    return f"""nullif({value_expr}, CASE WHEN {type_expr} = 'VARCHAR' THEN '"NaN"' ELSE 'NaN' END)"""


def json_object_or_null(expr: str) -> str:
    """Return SQL that evaluates to ``expr`` if it is a single JSON object, otherwise null."""
    return f"CASE WHEN json_valid({expr}) THEN CASE WHEN json_type({expr}) = 'OBJECT' THEN {expr} END END"


def score_with_forest(relation: str) -> str:
    """Return SQL that scores cleaned rows by recursively traversing each tree of the deployed forest."""
    cast_exprs = ", ".join(f"CAST({name} AS VARCHAR) AS {name}" for name in FEATURES)
    return f"""(
        WITH RECURSIVE numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM {relation}),
        inputs AS MATERIALIZED (
            SELECT row_id, feature, CASE WHEN categories IS NULL THEN CAST(cell AS DOUBLE)
                ELSE list_position(categories, cell) - 1 END AS x
            FROM (SELECT row_id, {cast_exprs} FROM numbered) UNPIVOT (cell FOR feature IN ({FEATURE_LIST}))
            LEFT JOIN model_encoder USING (feature)
        ),
        walk AS (
            SELECT row_id, tree_no, node_no FROM numbered, model_nodes WHERE node_no = 1
            UNION ALL
            SELECT row_id, tree_no, 2 * node_no + CAST(x > threshold AS BIGINT)
            FROM walk JOIN model_nodes USING (tree_no, node_no) JOIN inputs USING (row_id, feature)
            WHERE NOT is_leaf
        ),
        means AS (
            SELECT row_id, avg(leaf_proba) AS p FROM walk JOIN model_nodes USING (tree_no, node_no)
            WHERE is_leaf AND row_id NOT IN (SELECT row_id FROM inputs WHERE x IS NULL) GROUP BY row_id
        )
        SELECT numbered.* EXCLUDE (row_id), coalesce(CAST(p > 0.5 AS INT), -1) AS prediction,
            coalesce(1 - p, -1) AS proba_0, coalesce(p, -1) AS proba_1
        FROM numbered LEFT JOIN means USING (row_id)
    )"""


def unpivot_categories(relation: str) -> str:
    """Return SQL that unpivots the categorical features into ``row_no``, ``feature`` and ``category``."""
    columns = ", ".join(CATEGORICAL_FEATURES)
    return f"(FROM (SELECT row_no, {columns} FROM {relation}) UNPIVOT (category FOR feature IN ({columns})))"


TRAINABLE_HISTORY = f"""(SELECT * FROM encounter_history
    WHERE readmitted IS DISTINCT FROM '>30' AND coalesce(discharge_disposition_id, 0) NOT IN {EXCLUDED_DISPOSITIONS})"""
LABEL = "CAST(readmitted IS DISTINCT FROM 'NO' AS INT)"
PREPARED_HISTORY = f"""(SELECT row_no, coalesce(patient_nbr, 0) AS patient_nbr, {_cleaned_features_sql("'?'")},
    {LABEL} AS readmitted FROM {TRAINABLE_HISTORY} raw)"""
SCORED_UNKNOWN_PATIENTS = f"""(SELECT * FROM scored_encounters
    WHERE patient_nbr IS NULL OR patient_nbr NOT IN (SELECT coalesce(patient_nbr, 0) FROM {TRAINABLE_HISTORY}))"""

MESSAGE_BODIES = f"(SELECT message_id, sent_at, {json_object_or_null('payload')} AS body FROM encounter_messages)"
PARSED_MESSAGES = f"""(SELECT message_id, sent_at, body IS NOT NULL AS is_readable,
    {", ".join(f"{_message_field(name)} AS {name}" for name in FIELDS)} FROM {MESSAGE_BODIES})"""

CLEANED_FEED = _cleaned_for_scoring("encounter_feed", "row_no")
SCORED_MESSAGES = score_with_forest(
    _cleaned_for_scoring(PARSED_MESSAGES, "message_id, sent_at")
)

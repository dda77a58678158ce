"""DuckDB reference SQL for the feature engineering queries."""

from wardlight.fields import CATEGORICAL_FEATURES, COUNT_FEATURES, FEATURES
from wardlight.plans.inputs_sql import PREPARED_HISTORY, unpivot_categories


def _encode_feature(name: str) -> str:
    if name in COUNT_FEATURES:
        stddev_expr = f"coalesce(nullif(stddev_pop({name}) OVER (), 0), 1)"
        return f"({name} - avg({name}) OVER ()) / {stddev_expr} AS {name}"
    value_expr = (
        f"dense_rank() OVER (ORDER BY {name}) - 1"
        if name in CATEGORICAL_FEATURES
        else name
    )
    return f"CAST({value_expr} AS DOUBLE) AS {name}"


STANDARDISE_COUNTS = f"SELECT row_no, {', '.join(map(_encode_feature, COUNT_FEATURES))} FROM {PREPARED_HISTORY}"

CATEGORY_CODES = f"""
SELECT feature, category,
    CAST(row_number() OVER (PARTITION BY feature ORDER BY category) - 1 AS INT) AS category_code,
    count(*) AS n_rows
FROM {unpivot_categories(PREPARED_HISTORY)} GROUP BY feature, category
"""

TRAINING_MATRIX = f"SELECT row_no, {', '.join(map(_encode_feature, FEATURES))}, readmitted FROM {PREPARED_HISTORY}"

"""DuckDB reference SQL for the feed queries."""

from wardlight.fields import INTEGER_FIELDS
from wardlight.plans.inputs_sql import (
    CLEANED_FEED,
    unpivot_categories,
    diagnosis_group_sql,
    score_with_forest,
)

FEED_HEAD = "SELECT * FROM encounter_feed ORDER BY row_no LIMIT 5"

FEED_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(x) AS n_values, avg(x) AS mean_value,
        stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS p25,
        quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
    FROM (SELECT CAST({name} AS DOUBLE) AS x FROM encounter_feed)"""
    for name in INTEGER_FIELDS
)

FEED_CLEAN = f"SELECT * FROM {CLEANED_FEED}"

DIAGNOSIS_GROUPS = f"""
SELECT *, {diagnosis_group_sql("raw_code")} AS diagnosis_group
FROM (SELECT row_no, unnest([1, 2, 3]) AS diag_no, unnest([diag_1, diag_2, diag_3]) AS raw_code
      FROM encounter_feed)
"""

FEED_TOP_DIAGNOSES = f"""
SELECT diag_1 AS diagnosis_group, count(*) AS n_rows,
    CAST(row_number() OVER (ORDER BY count(*) DESC, diag_1) AS INT) AS rank_no
FROM {CLEANED_FEED} GROUP BY diag_1 QUALIFY rank_no <= 10
"""

UNSEEN_CATEGORIES = f"""
SELECT feature, category, count(*) AS n_rows, min(row_no) AS first_row_no
FROM {unpivot_categories(CLEANED_FEED)} JOIN model_encoder USING (feature)
WHERE NOT list_contains(categories, category) GROUP BY feature, category
"""

FEED_SCORE = f"""
SELECT row_no, encounter_id, patient_nbr, prediction, proba_0, proba_1,
    CASE WHEN prediction = -1 THEN 'unseen_category' ELSE 'ok' END AS score_status
FROM {score_with_forest(CLEANED_FEED)}
"""

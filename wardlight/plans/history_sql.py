"""DuckDB reference SQL for the history queries."""

from wardlight.fields import FIELDS
from wardlight.plans.inputs_sql import (
    EXCLUDED_DISPOSITIONS,
    FEATURE_LIST,
    LABEL,
    PREPARED_HISTORY,
    SCORED_UNKNOWN_PATIENTS,
    TRAINABLE_HISTORY,
    count_where,
    utc_date,
    diagnosis_group_sql,
)

_IS_NOT_EXCLUDED = (
    f"coalesce(discharge_disposition_id, 0) NOT IN {EXCLUDED_DISPOSITIONS}"
)

HISTORY_PREPARE = f"SELECT * FROM {PREPARED_HISTORY}"

HISTORY_MERGE = f"""
SELECT patient_nbr, {FEATURE_LIST}, readmitted, 'observed' AS label_source FROM {PREPARED_HISTORY}
UNION ALL
SELECT patient_nbr, {FEATURE_LIST}, prediction, 'predicted' FROM {SCORED_UNKNOWN_PATIENTS}
"""

HISTORY_CSV_EXPORT = HISTORY_MERGE

HISTORY_UPSERT_BY_ENCOUNTER = f"""
SELECT encounter_id, patient_nbr, {LABEL} AS readmitted, 'observed' AS label_source FROM {TRAINABLE_HISTORY}
WHERE encounter_id IS NOT NULL AND row_no IN (SELECT max(row_no) FROM encounter_history GROUP BY encounter_id)
UNION ALL
SELECT encounter_id, patient_nbr, prediction, 'predicted'
FROM scored_encounters ANTI JOIN encounter_history USING (encounter_id)
WHERE encounter_id IS NOT NULL AND prediction IN (0, 1)
QUALIFY 1 = row_number() OVER (
    PARTITION BY encounter_id ORDER BY scored_at DESC, prediction DESC, patient_nbr DESC NULLS LAST
)
"""

HISTORY_MERGE_DAILY = f"""
WITH added AS (
    SELECT {utc_date("scored_at")} AS scored_day, patient_nbr FROM {SCORED_UNKNOWN_PATIENTS}
    QUALIFY scored_day = min(scored_day) OVER (PARTITION BY patient_nbr)
),
days AS (SELECT {utc_date("scored_at")} AS day, count(*) AS rows_scored FROM scored_encounters GROUP BY day)
SELECT day AS scored_day, rows_scored,
    (SELECT count(*) FROM added WHERE added.scored_day = day) AS rows_added,
    (SELECT count(DISTINCT [patient_nbr]) FROM added WHERE added.scored_day = day) AS patients_added,
    (SELECT count(*) FROM {TRAINABLE_HISTORY}) + (SELECT count(*) FROM added WHERE added.scored_day <= day)
        AS history_rows
FROM days
"""

LABEL_DISTRIBUTION = f"""
SELECT label_source, readmitted, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS row_share
FROM ({HISTORY_MERGE}) GROUP BY label_source, readmitted
"""

OBSERVED_RATE_BY_DIAGNOSIS = f"""
SELECT diag_1 AS diagnosis_group, age, count(*) AS n_rows, {count_where("p.readmitted = 1")} AS readmitted,
    100 * avg(p.readmitted) AS readmission_rate, avg(time_in_hospital) AS avg_stay
FROM {PREPARED_HISTORY} p GROUP BY diag_1, age
"""

SPARSE_COLUMN_DROP = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS n_rows,
        {count_where(f"coalesce(CAST({name} AS VARCHAR), '?') = '?'")} AS n_missing,
        n_missing / nullif(n_rows, 0) AS missing_share, 10 * n_missing > 3 * n_rows AS is_dropped
    FROM encounter_history WHERE readmitted IS DISTINCT FROM '>30'"""
    for name in (*FIELDS, "readmitted")
)

UNMAPPED_DIAGNOSIS_CODES = f"""
SELECT raw_code, count(*) AS n_uses, count(DISTINCT row_no) AS n_rows, min(row_no) AS first_row_no
FROM (SELECT row_no, unnest([diag_1, diag_2, diag_3]) AS raw_code FROM encounter_history)
WHERE raw_code NOT IN ('?', 'unknown') AND {diagnosis_group_sql("raw_code")} = 'unknown' GROUP BY raw_code
"""

DISPOSITION_FILTER_REPORT = f"""
SELECT discharge_disposition_id, count(*) AS n_rows,
    {count_where(f"discharge_disposition_id NOT IN {EXCLUDED_DISPOSITIONS}")} AS kept_for_scoring,
    {count_where(_IS_NOT_EXCLUDED)} AS kept_by_disposition,
    {count_where(f"{_IS_NOT_EXCLUDED} AND readmitted IS DISTINCT FROM '>30'")} AS kept_for_training
FROM encounter_history GROUP BY discharge_disposition_id
"""

INVALID_LABEL_ROWS = f"""
SELECT row_no, encounter_id, patient_nbr, readmitted,
    CASE WHEN coalesce(readmitted, '?') = '?' THEN 'missing' ELSE 'misspelt' END AS fault,
    {_IS_NOT_EXCLUDED} AS enters_training
FROM encounter_history WHERE coalesce(readmitted, '?') NOT IN ('NO', '<30', '>30')
"""

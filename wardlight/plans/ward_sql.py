"""DuckDB reference SQL for the ward dashboard panels and alerts."""

from wardlight.plans.inputs_sql import PARSED_MESSAGES, count_where, utc_date

PREDICTION_COUNTS = f"""{count_where("prediction = 1")} AS readmitted,
    {count_where("prediction = 0")} AS not_readmitted"""

_MEDICATIONS = ("metformin", "glipizide", "glyburide", "pioglitazone", "rosiglitazone")
_LATEST_SCORED_AT = "(SELECT max(scored_at) FROM scored_encounters)"
_SCORED_DAY = utc_date("scored_at")

DEMOGRAPHIC_COUNTS = """
SELECT dimension, category, count(*) AS n_rows
FROM scored_encounters UNPIVOT (category FOR dimension IN (race, gender, age)) GROUP BY dimension, category
"""

INSULIN_COUNTS = (
    "SELECT insulin, count(*) AS n_rows FROM scored_encounters GROUP BY insulin"
)

AVG_STAY_BY_RACE = "SELECT race, avg(time_in_hospital) AS avg_stay FROM scored_encounters GROUP BY race"

MEDICATION_USAGE = " UNION ALL ".join(
    f"SELECT '{name}' AS medication, count(*) AS n_rows FROM scored_encounters WHERE {name} != 'No'"
    for name in _MEDICATIONS
)

TOP_DIAGNOSES = """
SELECT diag_1, count(*) AS n_rows, CAST(row_number() OVER (ORDER BY count(*) DESC, diag_1) AS INT) AS rank_no
FROM scored_encounters GROUP BY diag_1 QUALIFY rank_no <= 10
"""

WARD_DASHBOARD_REFRESH = " UNION ALL ".join(
    f"""SELECT '{panel}' AS panel, {bucket} AS bucket, count(*) AS n_rows, {PREDICTION_COUNTS},
        avg(time_in_hospital) AS avg_stay, 100 * avg(prediction) AS readmission_rate,
        100 * avg(proba_1) AS avg_proba
    FROM scored_encounters WHERE {condition} GROUP BY bucket"""
    for panel, bucket, condition in (
        *((name, name, "true") for name in ("race", "gender", "age", "insulin")),
        ("diagnosis", "diag_1", f"diag_1 IN (SELECT diag_1 FROM ({TOP_DIAGNOSES}))"),
        *(("medication", f"'{name}'", f"{name} != 'No'") for name in _MEDICATIONS),
        ("total", "'all'", "true"),
    )
)

HEADLINE_STATS = f"""
SELECT count(*) AS n_rows, round(100 * sum(prediction) / count(*), 2) AS readmission_rate,
    round(100 * avg(proba_1), 2) AS avg_proba, {count_where("prediction NOT IN (0, 1)")} AS n_failed,
    round(100 * avg(prediction) FILTER (WHERE prediction IN (0, 1)), 2) AS readmission_rate_ok,
    round(100 * avg(proba_1) FILTER (WHERE prediction IN (0, 1)), 2) AS avg_proba_ok
FROM scored_encounters
"""

READMISSIONS_BY_RACE = (
    f"SELECT race, {PREDICTION_COUNTS} FROM scored_encounters GROUP BY race"
)

READMISSIONS_BY_AGE = f"""
SELECT age, {PREDICTION_COUNTS}, CAST(row_number() OVER (ORDER BY age) AS INT) AS sort_no
FROM scored_encounters GROUP BY age
"""

RECENT_READMITTED = """
SELECT CAST(row_number() OVER (
        ORDER BY scored_at DESC, patient_nbr NULLS FIRST, encounter_id NULLS FIRST, proba_1, race, gender, age
    ) AS INT) AS rank_no,
    patient_nbr, race, gender, age, prediction, round(proba_1, 3) AS proba_readmission, scored_at
FROM scored_encounters WHERE prediction = 1 QUALIFY rank_no <= 20
"""

READMISSIONS_PER_BATCH = f"""
SELECT scored_at, CAST(sum(prediction) AS BIGINT) AS readmissions, count(*) AS n_rows,
    {count_where("prediction = -1")} AS n_failed
FROM scored_encounters GROUP BY scored_at
"""

READMITTED_LAST_30H = f"""
SELECT encounter_id, patient_nbr, race, gender, age, round(proba_1, 3) AS proba_readmission, scored_at
FROM scored_encounters WHERE prediction = 1 AND scored_at >= {_LATEST_SCORED_AT} - INTERVAL 30 HOUR
"""

READMISSIONS_LAST_30_DAYS = f"""
SELECT scored_day, count(scored_at) AS n_rows, {PREDICTION_COUNTS},
    100 * readmitted / nullif(readmitted + not_readmitted, 0) AS readmission_rate
FROM (SELECT {utc_date(_LATEST_SCORED_AT)} - CAST(back AS INT) AS scored_day FROM range(30) days(back))
LEFT JOIN scored_encounters ON {_SCORED_DAY} = scored_day
WHERE scored_day IS NOT NULL GROUP BY scored_day
"""

SCORED_TABLE_AUDIT = f"""
SELECT {_SCORED_DAY} AS scored_day, count(*) AS n_rows, {count_where("prediction = -1")} AS n_failed,
    count(*) - count(DISTINCT whole_row) AS n_copies,
    {count_where("encounter_id IS NOT NULL AND scored_at > first_at")} AS n_rescored,
    count(DISTINCT scored_at) AS n_batches
FROM (SELECT *, s AS whole_row, min(scored_at) OVER (PARTITION BY encounter_id) AS first_at
      FROM scored_encounters s)
GROUP BY scored_day
"""

ALERT_BOARD = f"""
WITH readmitted AS (SELECT * FROM scored_encounters WHERE prediction = 1)
SELECT *, {_LATEST_SCORED_AT} AS as_of FROM (
    SELECT 'glucose_peak' AS alert, count(DISTINCT patient_nbr) AS n_cases
    FROM {PARSED_MESSAGES} WHERE max_glu_serum IN ('>200', '>300')
    UNION ALL
    SELECT 'urgent_24h', count(DISTINCT patient_nbr)
    FROM readmitted WHERE admission_type_id = 1 AND scored_at >= {_LATEST_SCORED_AT} - INTERVAL 24 HOUR
    UNION ALL
    SELECT 'circulatory', count(*) FROM readmitted WHERE diag_1 = 'circulatory'
    UNION ALL
    SELECT 'multi_readmit', count(patient_nbr) FROM (
        SELECT patient_nbr FROM readmitted WHERE scored_at >= {_LATEST_SCORED_AT} - INTERVAL 720 HOUR
        GROUP BY patient_nbr HAVING count(DISTINCT scored_at) > 3
    )
)
"""

ALERT_URGENT_24H = """
SELECT to_timestamp(3600 * (floor(epoch(scored_at) / 3600) + later)) AS window_end,
    count(DISTINCT patient_nbr) AS n_patients, count(*) AS n_rows
FROM scored_encounters, range(1, 25) hours(later)
WHERE prediction = 1 AND admission_type_id = 1 AND patient_nbr IS NOT NULL GROUP BY window_end
"""

ALERT_CIRCULATORY = """
SELECT patient_nbr, count(*) AS n_rows, count(DISTINCT encounter_id) AS n_encounters,
    max(proba_1) AS max_proba, max(scored_at) AS last_scored_at
FROM scored_encounters WHERE prediction = 1 AND diag_1 = 'circulatory' AND patient_nbr IS NOT NULL
GROUP BY patient_nbr
"""

ALERT_MULTI_READMIT = """
SELECT patient_nbr, scored_at, count(*) OVER days AS n_in_30_days, min(scored_at) OVER days AS window_first_at
FROM (SELECT DISTINCT patient_nbr, scored_at FROM scored_encounters
      WHERE prediction = 1 AND patient_nbr IS NOT NULL)
WINDOW days AS (PARTITION BY patient_nbr ORDER BY scored_at RANGE INTERVAL 720 HOUR PRECEDING)
QUALIFY n_in_30_days > 3
"""

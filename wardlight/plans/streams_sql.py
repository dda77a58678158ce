"""DuckDB reference SQL for the streaming jobs' output after all input has been processed."""

from wardlight.fields import METRICS
from wardlight.plans.inputs_sql import (
    EXCLUDED_DISPOSITIONS,
    FIELD_LIST,
    PARSED_MESSAGES,
    SCORED_MESSAGES,
    SCORED_UNKNOWN_PATIENTS,
    count_where,
    utc_date,
)
from wardlight.plans.models_sql import FILE_MODELS
from wardlight.plans.ward_sql import ALERT_MULTI_READMIT, PREDICTION_COUNTS

# The scoring stream's output without ``scored_at``, which is a processing-time timestamp.
STREAM_SCORE_UNTIMED = f"SELECT * EXCLUDE (sent_at) FROM {SCORED_MESSAGES}"

STREAM_SCORE_RESTART = f"""
SELECT {utc_date("sent_at")} AS sent_day, count(*) AS n_rows, count(*) AS n_messages,
    {count_where("prediction = 1")} AS readmitted, {count_where("prediction = -1")} AS failed,
    avg(proba_1) FILTER (WHERE prediction != -1) AS avg_proba
FROM {SCORED_MESSAGES} GROUP BY sent_day
"""

STREAM_INGEST_QUARANTINE = f"""
SELECT {utc_date("sent_at")} AS sent_day,
    CASE WHEN NOT is_readable THEN 'unreadable' WHEN discharge_disposition_id IS NULL THEN 'no_disposition'
        WHEN discharge_disposition_id IN {EXCLUDED_DISPOSITIONS} THEN 'excluded' ELSE 'accepted' END AS outcome,
    count(*) AS n_messages, min(message_id) AS first_message_id, max(message_id) AS last_message_id
FROM {PARSED_MESSAGES} GROUP BY sent_day, outcome
"""

STREAM_PANEL_COUNTS = f"""
SELECT panel, bucket, count(*) AS n_rows, {PREDICTION_COUNTS}, avg(time_in_hospital) AS avg_stay
FROM {SCORED_MESSAGES} UNPIVOT (bucket FOR panel IN (race, gender, age, insulin, diag_1))
GROUP BY panel, bucket
"""

STREAM_GLUCOSE_ALERT = f"""
SELECT message_id, sent_at, encounter_id, patient_nbr, max_glu_serum
FROM {PARSED_MESSAGES} WHERE max_glu_serum IN ('>200', '>300')
"""

STREAM_LATEST_ENCOUNTERS = f"""
SELECT {FIELD_LIST}, message_id, sent_at, count(*) OVER (PARTITION BY encounter_id) AS n_messages
FROM {PARSED_MESSAGES} WHERE encounter_id IS NOT NULL
QUALIFY message_id = max(message_id) OVER (PARTITION BY encounter_id)
"""

STREAM_DAILY_ROLLUP = f"""
SELECT {utc_date("scored_at")} AS scored_day, count(*) AS n_rows, {PREDICTION_COUNTS},
    {count_where("prediction NOT IN (0, 1)")} AS n_failed,
    avg(proba_1) FILTER (WHERE prediction IN (0, 1)) AS avg_proba
FROM scored_encounters GROUP BY scored_day
"""

STREAM_CLOSED_HOURS = f"""
SELECT to_timestamp(3600 * floor(epoch(scored_at) / 3600)) AS hour_start, count(*) AS n_rows,
    {count_where("prediction = 1")} AS readmitted
FROM scored_encounters GROUP BY hour_start
HAVING hour_start + INTERVAL 25 HOUR <= (SELECT max(scored_at) FROM scored_encounters)
"""

STREAM_MULTI_READMIT_ALERT = f"""
SELECT patient_nbr, min(scored_at) AS first_alert_at, max(scored_at) AS last_alert_at, count(*) AS n_alerts,
    max(n_in_30_days) AS peak_count
FROM ({ALERT_MULTI_READMIT}) GROUP BY patient_nbr
"""

STREAM_NEW_PATIENTS = f"""
SELECT patient_nbr, count(*) AS n_rows, {count_where("prediction = 1")} AS readmitted,
    min(scored_at) AS first_scored_at, max(scored_at) AS last_scored_at
FROM {SCORED_UNKNOWN_PATIENTS} GROUP BY patient_nbr
"""

STREAM_LATEST_METRICS = """
SELECT DISTINCT ON (site_id, model_name, metric) * FROM metric_samples
WHERE NOT isnan(metric_value) ORDER BY scraped_at DESC, metric_value DESC
"""

METRICS_EXPORT = f"""
SELECT site_id, model_name, 'model_' || metric AS gauge,
    coalesce(TRY_CAST(json_extract_string(metrics, metric) AS DOUBLE), 0) AS gauge_value, file_id, written_at
FROM (SELECT DISTINCT ON (site_id, model_name) * FROM {FILE_MODELS} ORDER BY written_at DESC, file_id DESC),
    unnest({list(METRICS)}) names(metric)
"""

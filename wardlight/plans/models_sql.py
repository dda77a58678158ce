"""DuckDB reference SQL for the model evaluation and monitoring queries."""

from wardlight.fields import METRICS, MODEL_NAMES
from wardlight.plans.inputs_sql import (
    FEATURE_LIST,
    PREPARED_HISTORY,
    count_where,
    utc_date,
    json_object_or_null,
    score_with_forest,
)

# Parquet statistics ignore NaN, so DuckDB may skip the range check. Filter out NaN explicitly.
_VALID_SCORES = """(SELECT * FROM holdout_scores
    WHERE readmitted IN (0, 1) AND proba_1 BETWEEN 0 AND 1 AND NOT isnan(proba_1))"""
_IS_VALID_METRIC = "kind = 'metric' AND NOT isnan(num_value)"

_CONFUSION_METRICS = f"""
    {count_where("readmitted = 0 AND prediction = 0")} AS tn,
    {count_where("readmitted = 0 AND prediction = 1")} AS fp,
    {count_where("readmitted = 1 AND prediction = 0")} AS fn,
    {count_where("readmitted = 1 AND prediction = 1")} AS tp,
    (tp + tn) / greatest(tn + fp + fn + tp, 1) AS accuracy, tp / greatest(tp + fn, 1) AS recall,
    tp / greatest(tp + fp, 1) AS "precision", fp / greatest(fp + tn, 1) AS false_positive_rate
"""


def _rank_sum_auc(scores: str, keys: str) -> str:
    """Build SQL that computes ROC AUC per group using the Mann-Whitney rank-sum formula."""
    return f"""
    SELECT {keys}, {count_where("readmitted = 1")} AS n_positive, count(*) - n_positive AS n_negative,
        (sum(readmitted * mid_rank) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0)
            AS auc
    FROM (SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY proba_1)
              + (count(*) OVER (PARTITION BY {keys}, proba_1) - 1) / 2 AS mid_rank FROM {scores})
    GROUP BY {keys}"""


def _with_is_best(candidates: str, tie_breaker: str) -> str:
    """Build SQL that flags each cycle's best model by comparing each candidate in turn to the best so far."""
    return f"""(
        WITH RECURSIVE queue AS MATERIALIZED (
            SELECT *, count(*) OVER (PARTITION BY cycle_id) AS n_candidates,
                row_number() OVER (PARTITION BY cycle_id ORDER BY recall DESC, {tie_breaker}, model_name) AS turn
            FROM {candidates}
        ),
        contest AS (
            SELECT cycle_id, turn, turn AS leader FROM queue WHERE turn = 1
            UNION ALL
            SELECT c.cycle_id, c.turn,
                CASE WHEN abs(c.recall - b.recall) < 0.02 AND (c.auc > b.auc + 0.01
                    OR (abs(c.auc - b.auc) < 0.01 AND c.accuracy > b.accuracy + 0.01))
                THEN c.turn ELSE b.turn END
            FROM contest
            JOIN queue b ON b.cycle_id = contest.cycle_id AND b.turn = contest.leader
            JOIN queue c ON c.cycle_id = contest.cycle_id AND c.turn = contest.turn + 1
        )
        SELECT queue.*, queue.turn = leader AS is_best
        FROM queue JOIN contest ON contest.cycle_id = queue.cycle_id AND contest.turn = n_candidates
    )"""


def _latest_value(value_col: str, time_col: str, condition: str) -> str:
    return f"first({value_col} ORDER BY {time_col} DESC, {value_col} DESC) FILTER (WHERE {condition})"


_LOGGED_METRICS = ", ".join(
    _latest_value(
        "num_value", "logged_at", f"{_IS_VALID_METRIC} AND entry_key = '{name}'"
    )
    + f' AS "{name}"'
    for name in METRICS
)
_CANDIDATES = f"""(
    SELECT cycle_id, model_name, min(run_id) AS first_run_id, {_LOGGED_METRICS}
    FROM model_runs WHERE {_IS_VALID_METRIC} GROUP BY cycle_id, model_name
    HAVING recall IS NOT NULL AND auc IS NOT NULL AND accuracy IS NOT NULL
)"""

CLASSIFICATION_METRICS = f"""
SELECT cycle_id, model_name, {_CONFUSION_METRICS}
FROM (SELECT *, CAST(proba_1 > 0.5 AS INT) AS prediction FROM {_VALID_SCORES}) GROUP BY cycle_id, model_name
"""

ROC_AUC = _rank_sum_auc(_VALID_SCORES, "cycle_id, model_name")

_EVALUATED = f"""(SELECT * FROM ({CLASSIFICATION_METRICS}) JOIN ({ROC_AUC}) USING (cycle_id, model_name)
    WHERE auc IS NOT NULL)"""

EVALUATE_LOG_SELECT = f"""
SELECT cycle_id, model_name, accuracy, auc, recall, "precision", false_positive_rate, is_best
FROM {_with_is_best(_EVALUATED, f"list_position({list(MODEL_NAMES)}, model_name) NULLS LAST")}
"""

DEPLOYED_MODEL_BACKTEST = f"""
WITH scores AS MATERIALIZED (
    SELECT unnest(['total', 'race', 'age']) AS dimension, unnest(['all', race, age]) AS bucket,
        readmitted, prediction, proba_1
    FROM {score_with_forest(PREPARED_HISTORY)}
)
SELECT counts.*, auc
FROM (SELECT dimension, bucket, {count_where("prediction = -1")} AS n_failed, {_CONFUSION_METRICS}
      FROM scores GROUP BY dimension, bucket) counts
LEFT JOIN ({_rank_sum_auc("scores WHERE prediction != -1", "dimension, bucket")}) USING (dimension, bucket)
"""

PREDICTION_OUTCOME_CHECK = f"""
WITH predictions AS (
    SELECT DISTINCT ON (encounter_id) encounter_id, scored_at, prediction FROM scored_encounters
    WHERE prediction IN (0, 1) ORDER BY scored_at DESC, prediction DESC
),
outcomes AS (
    SELECT DISTINCT ON (encounter_id) encounter_id, list_position(['NO', '<30'], readmitted) - 1 AS readmitted
    FROM encounter_history ORDER BY row_no DESC
)
SELECT CAST(date_trunc('week', {utc_date("scored_at")}) AS DATE) AS week_start, {_CONFUSION_METRICS}
FROM predictions JOIN outcomes USING (encounter_id) WHERE readmitted IS NOT NULL GROUP BY week_start
"""

_STORED_SCORES = f"(SELECT prediction AS old_prediction, proba_1 AS old_proba, {FEATURE_LIST} FROM scored_encounters)"

RESCORE_STORED_ENCOUNTERS = f"""
SELECT old_prediction, prediction AS new_prediction, count(*) AS n_rows, avg(old_proba) AS old_avg_proba,
    avg(proba_1) AS new_avg_proba
FROM {score_with_forest(_STORED_SCORES)} GROUP BY old_prediction, prediction
"""

RUN_LOG_TABLE = f"""
SELECT run_id, cycle_id, model_name,
    {_latest_value("str_value", "logged_at", "kind = 'param' AND entry_key = 'model_type' AND str_value NOTNULL")}
        AS model_type,
    {_LOGGED_METRICS},
    count(DISTINCT entry_key) FILTER (WHERE {_IS_VALID_METRIC} AND entry_key IN {METRICS}) = 6 AS is_complete,
    max(logged_at) AS last_logged_at
FROM model_runs GROUP BY run_id, cycle_id, model_name
"""

BEST_MODEL_PER_CYCLE = f"""
SELECT cycle_id, model_name AS best_model, recall, auc, accuracy, n_candidates
FROM {_with_is_best(_CANDIDATES, "first_run_id")} WHERE is_best
"""

MODEL_LEADERBOARD = f"""
SELECT model_name, count(*) AS n_cycles, {count_where("is_best")} AS n_wins, avg(recall) AS avg_recall,
    avg(auc) AS avg_auc, avg(accuracy) AS avg_accuracy,
    sum(coalesce(training_time_seconds, 0)) AS total_training_seconds
FROM {_with_is_best(_CANDIDATES, "first_run_id")} GROUP BY model_name
"""

# One row per model in each valid metrics file, with its metrics as a JSON object.
FILE_MODELS = f"""(
    WITH models AS (
        SELECT file_id, site_id, written_at, model.key AS model_name, model.value AS metrics, model.type
        FROM metric_files, json_each({json_object_or_null("body")}) model
    )
    SELECT * EXCLUDE (type) FROM models WHERE file_id NOT IN (
        SELECT file_id FROM models WHERE type != 'OBJECT'
        UNION ALL
        SELECT file_id FROM models, json_each(metrics) entry
        WHERE entry.type NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
    )
)"""

METRIC_FILES_FLATTEN = f"""
SELECT file_id, site_id, written_at, model_name, entry.key AS metric,
    TRY_CAST(entry.value AS DOUBLE) AS metric_value
FROM {FILE_MODELS}, json_each(metrics) entry
"""

_SAMPLED_METRICS = ", ".join(
    _latest_value("metric_value", "scraped_at", f"metric = '{name}'") + f' AS "{name}"'
    for name in METRICS
)
_BANDS = ", ".join(
    f"""['red', 'yellow', 'green'][1 + ("{name}" >= {yellow_min})::INT + ("{name}" >= {green_min})::INT]
        AS {name}_band"""
    for name, yellow_min, green_min in (
        ("accuracy", 0.7, 0.85),
        ("auc", 0.7, 0.85),
        ("recall", 0.6, 0.8),
        ("precision", 0.7, 0.85),
    )
)

MODEL_DASHBOARD = f"""
SELECT site_id, model_name, {_SAMPLED_METRICS}, {_BANDS}, max(scraped_at) AS last_scraped_at
FROM metric_samples WHERE metric IN {METRICS} AND NOT isnan(metric_value) GROUP BY site_id, model_name
"""

"""Training run log, with one entry per logged parameter or metric."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from wardlight.fields import METRICS
from wardlight.operators.selection import TRAINING_ORDER

# The run that records a cycle's best model. Its keys are prefixed with best_, so it is never a selection candidate.
BEST_MODEL_RUN_NAME = "best_model"

_IS_VALID_METRIC = "kind = 'metric' AND num_value IS NOT NULL AND NOT isnan(num_value)"


def _latest_logged_value(column: str, condition: str, key: str) -> Column:
    """Build an aggregate for the latest value of a key, breaking timestamp ties by the largest value."""
    latest = f"max(struct(logged_at, {column})) FILTER (WHERE {condition} AND entry_key = '{key}')"
    return expr(f"({latest}).{column} AS {key}")


def _latest_metric_exprs(metric_names: Sequence[str]) -> list[Column]:
    return [
        _latest_logged_value("num_value", _IS_VALID_METRIC, name)
        for name in metric_names
    ]


def build_runs_table(log_df: DataFrame) -> DataFrame:
    """Pivot the log to one row per run, with its model type, six metrics and a completeness flag."""
    runs_df = log_df.groupBy("run_id", "cycle_id", "model_name").agg(
        _latest_logged_value(
            "str_value", "kind = 'param' AND str_value IS NOT NULL", "model_type"
        ),
        *_latest_metric_exprs(METRICS),
        F.max("logged_at").alias("last_logged_at"),
    )
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in METRICS)
    return runs_df.selectExpr(
        "* EXCEPT (last_logged_at)", f"{is_complete} AS is_complete", "last_logged_at"
    )


def get_cycle_candidates(log_df: DataFrame) -> DataFrame:
    """Return the latest metrics per cycle and model, dropping rows missing recall, AUC or accuracy."""
    return (
        log_df.filter(_IS_VALID_METRIC)
        .groupBy("cycle_id", "model_name")
        .agg(F.min("run_id").alias("first_run_id"), *_latest_metric_exprs(METRICS))
        .dropna(subset=["recall", "auc", "accuracy"])
    )


def build_log_entries(results_df: DataFrame, first_run_id: int) -> DataFrame:
    """Convert evaluation results to log entries: one run per model, then one for the cycle's best model.

    ``results_df`` has one row per cycle and model, with ``is_best`` and any of ``model_type``, ``failure``
    and the metrics. Run IDs increase from ``first_run_id`` in training order and may have gaps.
    """
    params = {
        name: name for name in ("model_type", "failure") if name in results_df.columns
    }
    params["model"] = "IF(is_winner_run, model_name, NULL)"
    entry_exprs = [
        *(f"'param', '{key}', double(NULL), {value}" for key, value in params.items()),
        *(
            f"'metric', '{name}', {name}, string(NULL)"
            for name in METRICS
            if name in results_df.columns
        ),
    ]
    runs_df = (
        results_df.selectExpr(
            "*",
            "explode(IF(is_best, array(false, true), array(false))) AS is_winner_run",
        )
        .orderBy("cycle_id", "is_winner_run", expr(TRAINING_ORDER), "model_name")
        .selectExpr("*", f"{first_run_id} + monotonically_increasing_id() AS run_id")
    )
    stack_expr = f"stack({len(entry_exprs)}, {', '.join(entry_exprs)}) AS (kind, entry_key, num_value, str_value)"
    return (
        runs_df.selectExpr("*", stack_expr)
        .filter("num_value IS NOT NULL OR str_value IS NOT NULL")
        .selectExpr(
            "run_id",
            "cycle_id",
            f"IF(is_winner_run, '{BEST_MODEL_RUN_NAME}', model_name) AS model_name",
            "kind",
            "IF(is_winner_run, 'best_' || entry_key, entry_key) AS entry_key",
            "num_value",
            "str_value",
            "current_timestamp() AS logged_at",
        )
    )

"""Choosing the best of a cycle's models: by recall, then ROC area, then accuracy."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, count_if, expr

from wardlight.fields import MODEL_NAMES
from wardlight.functions.literals import literal, lookup_expr

# Sort key for training order; models not in MODEL_NAMES sort last.
TRAINING_ORDER = (
    f"coalesce({lookup_expr('model_name', {name: index for index, name in enumerate(MODEL_NAMES)})}, "
    f"{len(MODEL_NAMES)})"
)


@dataclass(frozen=True)
class MetricTolerances:
    """Metric differences below which two models are considered tied."""

    recall: float = 0.02
    auc: float = 0.01
    accuracy: float = 0.01


def mark_best(
    candidates_df: DataFrame,
    tolerances: MetricTolerances = MetricTolerances(),
    ties: str = TRAINING_ORDER,
) -> DataFrame:
    """Add ``is_best`` and ``n_candidates`` to a table with one row per ``cycle_id`` and ``model_name``.

    A missed readmission is the costliest error, so selection starts from the model with the highest
    recall, using ``ties`` as the tiebreaker. Each remaining model, in descending recall order, replaces
    the current best if recall is tied and either its AUC is higher, or AUC is also tied and its
    accuracy is higher. These comparisons all apply ``tolerances``.

    Each comparison depends on the current best, so the rule is implemented as a fold. It runs over
    one entry per model name, with all cycles processed in parallel.
    """
    recall_tol, auc_tol, accuracy_tol = (
        literal(float(tol))
        for tol in (tolerances.recall, tolerances.auc, tolerances.accuracy)
    )
    is_better = f"""abs(rival.recall - lead.recall) < {recall_tol} AND (
        rival.auc > lead.auc + {auc_tol}
        OR (abs(rival.auc - lead.auc) < {auc_tol} AND rival.accuracy > lead.accuracy + {accuracy_tol})
    )"""
    sort_struct = f"struct(-recall, {ties}, model_name, struct({', '.join(candidates_df.columns)}) AS model)"
    best_expr = f"aggregate(slice(models, 2, size(models)), models[0], (lead, rival) -> IF({is_better}, rival, lead))"
    return (
        candidates_df.groupBy("cycle_id")
        .agg(expr(f"sort_array(collect_list({sort_struct})).model AS models"))
        .selectExpr(
            "models",
            f"{best_expr}.model_name AS best_name",
            "bigint(size(models)) AS n_candidates",
        )
        .selectExpr("inline_outer(models)", "best_name", "n_candidates")
        .selectExpr(
            *candidates_df.columns, "model_name = best_name AS is_best", "n_candidates"
        )
    )


def build_leaderboard(marked_df: DataFrame) -> DataFrame:
    """Aggregate the output of ``mark_best`` into win counts, mean metrics and total training time per model."""
    return marked_df.groupBy("model_name").agg(
        count("*").alias("n_cycles"),
        count_if("is_best").alias("n_wins"),
        *(
            avg(metric).alias(f"avg_{metric}")
            for metric in ("recall", "auc", "accuracy")
        ),
        expr("coalesce(sum(training_time_seconds), 0D) AS total_training_seconds"),
    )

"""Classifier evaluation metrics, computed from the true label ``readmitted`` and the score ``proba_1``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from wardlight.functions.literals import literal
from wardlight.functions.utc import utc_week
from wardlight.operators.cleaning import NOT_READMITTED, READMITTED_EARLY
from wardlight.operators.ordering import (
    SLICE_COLUMN,
    add_running_aggregates,
    assign_range_slices,
)
from wardlight.operators.scoring import DECISION_THRESHOLD
from wardlight.session import materialise

CONFUSION_COLUMNS = ("tn", "fp", "fn", "tp")
# Maps each rate to its (numerator, denominator). A rate is 0 when its denominator is 0.
RATES = {
    "accuracy": ("tp + tn", "tn + fp + fn + tp"),
    "recall": ("tp", "tp + fn"),
    "precision": ("tp", "tp + fp"),
    "false_positive_rate": ("fp", "fp + tn"),
}

# Spark orders NaN above all numbers, so the range check also excludes NaN.
IS_VALID_SCORE = "readmitted IN (0, 1) AND proba_1 BETWEEN 0 AND 1"

_IS_PREDICTED_POSITIVE = f"proba_1 > {DECISION_THRESHOLD}"


def _confusion_counts(is_predicted_positive: str) -> list[Column]:
    return [
        expr(f"count_if(readmitted = 0 AND NOT {is_predicted_positive}) AS tn"),
        expr(f"count_if(readmitted = 0 AND {is_predicted_positive}) AS fp"),
        expr(f"count_if(readmitted = 1 AND NOT {is_predicted_positive}) AS fn"),
        expr(f"count_if(readmitted = 1 AND {is_predicted_positive}) AS tp"),
    ]


def _with_rates(counts_df: DataFrame) -> DataFrame:
    rate_exprs = (
        f"coalesce(try_divide({numer}, {denom}), 0D) AS {name}"
        for name, (numer, denom) in RATES.items()
    )
    return counts_df.selectExpr("*", *rate_exprs)


def compute_confusion_metrics(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix and its four rates per key, using only valid rows."""
    return _with_rates(
        scores_df.filter(IS_VALID_SCORE)
        .groupBy(*keys)
        .agg(*_confusion_counts(_IS_PREDICTED_POSITIVE))
    )


def _merge_score_ranges(
    ranges_df: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    """Merge consecutive score ranges into one row per key.

    ``wins`` counts concordant pairs: positive-negative pairs in which the positive row scores higher.
    Each range contributes its own wins plus those of its positives over the negatives in lower ranges.
    """
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges_df.withColumn(
            "lower_negatives", expr("sum(tn + fp)").over(preceding_window)
        )
        .groupBy(*keys)
        .agg(
            *(
                expr(f"sum({name}) AS {name}")
                for name in (*CONFUSION_COLUMNS, "n_unusable")
            ),
            expr("sum(wins + double(tp + fn) * coalesce(lower_negatives, 0)) AS wins"),
        )
    )


def _with_auc(merged_df: DataFrame) -> DataFrame:
    counts_df = merged_df.selectExpr(
        "*", "tp + fn AS n_positive", "tn + fp AS n_negative"
    )
    return counts_df.withColumn(
        "auc", expr("try_divide(wins, double(n_positive) * n_negative)")
    ).drop("wins")


def evaluate(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix, its rates and the exact ROC AUC per key in a single scan.

    Rows with an invalid label or score contribute only to ``n_unusable``. The AUC is null unless
    both classes are present. Tied scores are aggregated first, and each key's distinct scores
    are ranked in range slices, so large keys and heavily tied scores do not cause skew.
    """
    counts_df = (
        scores_df.selectExpr(
            *keys, "readmitted", f"IF({IS_VALID_SCORE}, proba_1, NULL) AS proba_1"
        )
        .groupBy(*keys, "proba_1")
        .agg(
            *_confusion_counts(_IS_PREDICTED_POSITIVE),
            expr("count_if(proba_1 IS NULL) AS n_unusable"),
        )
        .selectExpr("*", "double(tp + fn) * (tn + fp) / 2 AS wins")
    )
    slices_df = _merge_score_ranges(
        assign_range_slices(counts_df, [*keys, "proba_1"]),
        [*keys, SLICE_COLUMN],
        "proba_1",
    )
    return _with_rates(_with_auc(_merge_score_ranges(slices_df, keys, SLICE_COLUMN)))


def estimate_auc(
    scores_df: DataFrame,
    keys: Sequence[str],
    tolerance: float = 0.001,
    n_bins: int = 2**14,
) -> DataFrame:
    """Estimate the ROC AUC per key, within ``tolerance``, from a histogram of the scores.

    Only pairs within a bin of unequal scores introduce error, at most 0.5 per pair, so the histogram
    provides an error bound. Keys whose bound exceeds ``tolerance`` fall back to the exact AUC.
    """
    valid_df = scores_df.filter(IS_VALID_SCORE)
    histogram_df = valid_df.groupBy(*keys, expr(f"int(proba_1 * {n_bins}) AS bin")).agg(
        expr("count_if(readmitted = 1) AS positives"),
        expr("count_if(readmitted = 0) AS negatives"),
        expr("min(proba_1) < max(proba_1) AS is_mixed"),
    )
    n_pairs_expr = "double(sum(positives)) * sum(negatives)"
    estimates_df = materialise(
        histogram_df.withColumn(
            "up_to", F.sum("negatives").over(Window.partitionBy(*keys).orderBy("bin"))
        )
        .groupBy(*keys)
        .agg(
            F.sum("positives").alias("n_positive"),
            F.sum("negatives").alias("n_negative"),
            expr(
                f"try_divide(sum(positives * (up_to - negatives / 2)), {n_pairs_expr}) AS auc"
            ),
            expr(
                f"sum(IF(is_mixed, positives * (negatives / 2), 0)) <= {tolerance}D * {n_pairs_expr} AS is_close"
            ),
        )
    )
    accepted_df = estimates_df.filter("is_close").drop("is_close")
    fallback_keys_df = estimates_df.filter("NOT is_close").select(*keys)
    if fallback_keys_df.isEmpty():
        return accepted_df
    return accepted_df.unionByName(
        evaluate(valid_df.join(fallback_keys_df, list(keys), "left_semi"), keys).select(
            *accepted_df.columns
        )
    )


def find_cutoffs_for_recall(
    scores_df: DataFrame, keys: Sequence[str], recall_targets: Mapping[str, float]
) -> DataFrame:
    """Return the highest ``cutoff`` that meets the target recall, with its metrics, per key and ``recall_band``.

    A row is predicted positive if its score is at least the cutoff. Keys with no positive rows are omitted.
    Distinct scores are ranked in range slices, so large keys and heavily tied scores do not cause skew.
    """
    by_score = scores_df.filter(IS_VALID_SCORE).groupBy(
        *keys, col("proba_1").alias("cutoff")
    )
    counts_df = by_score.agg(
        expr("count_if(readmitted = 1) AS positives"),
        expr("count_if(readmitted = 0) AS negatives"),
    )
    sliced_df = materialise(
        assign_range_slices(counts_df, [*keys, desc("cutoff")])
    ).withColumn("slice_no", col(SLICE_COLUMN))
    key_window = Window.partitionBy(*keys)
    totals_df = sliced_df.groupBy(*keys, "slice_no").agg(
        *(
            F.sum(F.sum(name)).over(key_window).alias(f"all_{name}")
            for name in ("positives", "negatives")
        )
    )
    cumulative_df = add_running_aggregates(
        sliced_df, keys, [desc("cutoff")], sums={"tp": "positives", "fp": "negatives"}
    )

    # Use decimal literals so that floating-point error cannot reject a recall exactly equal to the target.
    targets_sql = ", ".join(
        f"{literal(band)}, {recall}BD" for band, recall in recall_targets.items()
    )
    cutoffs_df = (
        cumulative_df.join(totals_df, [*keys, "slice_no"])
        .selectExpr(
            "*", f"stack({len(recall_targets)}, {targets_sql}) AS (recall_band, share)"
        )
        .filter(
            "tp >= share * all_positives AND tp - positives < share * all_positives"
        )
        .selectExpr(
            *keys,
            "recall_band",
            "cutoff",
            "all_negatives - fp AS tn",
            "fp",
            "all_positives - tp AS fn",
            "tp",
        )
    )
    return _with_rates(cutoffs_df).drop("accuracy")


def evaluate_by_group(scores_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute metrics overall and per value (``bucket``) of each ``dimension``, scoring the rows only once."""
    buckets = ["'total', 'all'", *(f"'{name}', {name}" for name in dimensions)]
    stack_expr = f"stack({len(buckets)}, {', '.join(buckets)}) AS (dimension, bucket)"
    return evaluate(
        scores_df.selectExpr("readmitted", "proba_1", stack_expr),
        ["dimension", "bucket"],
    )


def evaluate_weekly_outcomes(
    scored_df: DataFrame, raw_history_df: DataFrame
) -> DataFrame:
    """Evaluate each encounter's latest prediction against its latest recorded outcome, by scoring week."""
    predictions_df = (
        scored_df.filter("encounter_id IS NOT NULL AND prediction IN (0, 1)")
        .groupBy("encounter_id")
        .agg(
            F.max("scored_at").alias("last_scored_at"),
            expr(
                "max(scored_at) <=> max(scored_at) FILTER (WHERE prediction = 1) AS is_predicted"
            ),
        )
    )
    outcome_expr = f"CASE readmitted WHEN '{READMITTED_EARLY}' THEN 1 WHEN '{NOT_READMITTED}' THEN 0 END"
    outcomes_df = raw_history_df.groupBy("encounter_id").agg(
        expr(f"max_by({outcome_expr}, row_no) AS readmitted")
    )
    return _with_rates(
        predictions_df.join(
            outcomes_df.filter("readmitted IS NOT NULL").hint("merge"), "encounter_id"
        )
        .groupBy(expr(f"{utc_week('last_scored_at')} AS week_start"))
        .agg(*_confusion_counts("is_predicted"))
    )

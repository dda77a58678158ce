"""Queries for the ward dashboard panels. Duplicate and failed rows in the scored table are included."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collate,
    count,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    row_number,
)

from wardlight.functions.utc import DAY_MICROS, utc_day
from wardlight.operators.ordering import add_row_numbers, rank_top_n
from wardlight.operators.profile import summarise_columns
from wardlight.operators.scoring import FAILED_PREDICTION

DEMOGRAPHICS = ("race", "gender", "age")
# The oral medications tracked on the dashboard.
PANEL_MEDICATIONS = (
    "metformin",
    "glipizide",
    "glyburide",
    "pioglitazone",
    "rosiglitazone",
)
TOP_DIAGNOSES_LIMIT = 10
# This collation ignores case, accents and Unicode normalisation form, but not whitespace.
CASE_INSENSITIVE_COLLATION = "UNICODE_CI_AI"

IS_SCORED = "prediction IN (0, 1)"
_ROUNDED_PROBABILITY = "round(proba_1, 3) AS proba_readmission"

_MEASURES = {
    "n_rows": "count(*)",
    "readmitted": "count_if(prediction = 1)",
    "not_readmitted": "count_if(prediction = 0)",
    "n_failed": f"count_if(NOT {IS_SCORED})",
    "avg_stay": "avg(time_in_hospital)",
    "readmission_rate": "100 * avg(prediction)",
    "avg_proba": "100 * avg(proba_1)",
}


def measure_exprs(*measures: str) -> list[Column]:
    """Return the aggregate expressions for the named measures shared across panels."""
    return [expr(f"{_MEASURES[name]} AS {name}") for name in measures]


def latest_scored_at(scored_df: DataFrame) -> Column:
    """Return the latest ``scored_at``, the dashboard's reference time, as a scalar subquery for scan filters."""
    return scored_df.agg(F.max("scored_at")).scalar()


def aggregate_by_column(scored_df: DataFrame, column: str, *measures: str) -> DataFrame:
    """Compute the named measures grouped by ``column``."""
    return scored_df.groupBy(column).agg(*measure_exprs(*measures))


def aggregate_by_panel(
    scored_df: DataFrame, columns: Sequence[str], *measures: str
) -> DataFrame:
    """Compute the named measures per ``panel`` (column name) and ``bucket`` (column value) in a single scan."""
    unpivoted_df = scored_df.unpivot(
        ["prediction", "proba_1", "time_in_hospital"], list(columns), "panel", "bucket"
    )
    return unpivoted_df.groupBy("panel", "bucket").agg(*measure_exprs(*measures))


def rank_most_frequent(
    df: DataFrame, column: str, limit: int = TOP_DIAGNOSES_LIMIT
) -> DataFrame:
    """Rank a column's most frequent values, breaking ties lexicographically."""
    return rank_top_n(
        aggregate_by_column(df, column, "n_rows"), [desc("n_rows"), column], limit
    )


def count_predictions_by_column(scored_df: DataFrame, column: str) -> DataFrame:
    """Count predictions of each class per column value, with a ``sort_no`` in lexicographic order of the values."""
    numbered_df = add_row_numbers(
        aggregate_by_column(scored_df, column, "readmitted", "not_readmitted"),
        [column],
        "sort_no",
    )
    return numbered_df.withColumn("sort_no", expr("int(sort_no + 1)"))


def count_medication_usage(
    scored_df: DataFrame, medications: Sequence[str] = PANEL_MEDICATIONS
) -> DataFrame:
    """Count the rows with a value other than 'No' for each medication, in a single scan."""
    usage_df = summarise_columns(
        scored_df, medications, {"n_rows": "count_if({column} != 'No')"}
    )
    return usage_df.withColumnRenamed("column_name", "medication")


def compute_headline_stats(scored_df: DataFrame) -> DataFrame:
    """Compute row counts, readmission rate and mean probability, with and without failed rows (counted as -1)."""

    def build_percentage_expr(column: str, condition: str = "true") -> str:
        return f"round(try_divide(100D * sum({column}) FILTER (WHERE {condition}), count_if({condition})), 2)"

    return scored_df.selectExpr(
        "count(*) AS n_rows",
        f"{build_percentage_expr('prediction')} AS readmission_rate",
        f"{build_percentage_expr('proba_1')} AS avg_proba",
        f"{_MEASURES['n_failed']} AS n_failed",
        f"{build_percentage_expr('prediction', IS_SCORED)} AS readmission_rate_ok",
        f"{build_percentage_expr('proba_1', IS_SCORED)} AS avg_proba_ok",
    )


def get_latest_readmissions(scored_df: DataFrame, limit: int = 20) -> DataFrame:
    """Return the latest predicted readmissions. Rows in a batch share a timestamp, so other columns break ties."""
    tiebreakers = ("patient_nbr", "encounter_id", "proba_1", *DEMOGRAPHICS)
    readmitted_df = scored_df.filter("prediction = 1").select(
        "scored_at", "prediction", *tiebreakers
    )
    return rank_top_n(
        readmitted_df, [desc("scored_at"), *tiebreakers], limit
    ).selectExpr(
        "rank_no",
        "patient_nbr",
        *DEMOGRAPHICS,
        "prediction",
        _ROUNDED_PROBABILITY,
        "scored_at",
    )


def get_readmissions_within(scored_df: DataFrame, hours: int) -> DataFrame:
    """Return all predicted readmissions within ``hours`` hours of the latest ``scored_at``."""
    start_time = latest_scored_at(scored_df) - expr(f"INTERVAL {hours} HOURS")
    recent_df = scored_df.filter("prediction = 1").filter(
        col("scored_at") >= start_time
    )
    return recent_df.selectExpr(
        "encounter_id", "patient_nbr", *DEMOGRAPHICS, _ROUNDED_PROBABILITY, "scored_at"
    )


def build_batch_series(scored_df: DataFrame) -> DataFrame:
    """Build a time series with one point per scoring batch. Each failed row lowers ``readmissions`` by one."""
    return scored_df.groupBy("scored_at").agg(
        F.sum("prediction").alias("readmissions"),
        count("*").alias("n_rows"),
        expr(f"count_if(prediction = {FAILED_PREDICTION}) AS n_failed"),
    )


def build_daily_series(scored_df: DataFrame, days: int) -> DataFrame:
    """Build a time series of the last ``days`` days up to the latest ``scored_at``, zero-filling empty days.

    The latest timestamp is collected first, so that the scan can skip the files and row groups of older days.
    """
    measures = ("n_rows", "readmitted", "not_readmitted")
    last_day = (
        scored_df.selectExpr("unix_micros(max(scored_at))").first()[0] or 0
    ) // DAY_MICROS
    recent_df = scored_df.filter(
        f"scored_at >= timestamp_micros({(last_day - days + 1) * DAY_MICROS})"
    )
    daily_df = recent_df.groupBy(expr(f"{utc_day('scored_at')} AS day")).agg(
        *measure_exprs(*measures)
    )
    latest_days_df = daily_df.orderBy(desc("day")).limit(days)
    calendar_df = latest_days_df.selectExpr(
        "max(day) AS last_day",
        f"map_from_entries(collect_list((day, struct({', '.join(measures)})))) AS totals",
    ).selectExpr("totals", f"explode(sequence({days - 1}, 0)) AS days_back", "last_day")
    return (
        calendar_df.filter("last_day IS NOT NULL")
        .selectExpr("date_sub(last_day, days_back) AS scored_day", "totals")
        .selectExpr(
            "scored_day",
            *(f"coalesce(totals[scored_day].{name}, 0) AS {name}" for name in measures),
        )
        .selectExpr(
            "*",
            "try_divide(100D * readmitted, readmitted + not_readmitted) AS readmission_rate",
        )
    )


def estimate_distinct_patients(
    scored_df: DataFrame, sketch_bits: int = 14
) -> DataFrame:
    """Estimate daily and cumulative distinct patient counts by merging one HyperLogLog sketch per day."""
    daily_df = scored_df.groupBy(expr(f"{utc_day('scored_at')} AS scored_day")).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg("patient_nbr", sketch_bits).alias("sketch"),
    )
    # An unpartitioned window is safe here: there is only one row per calendar day.
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("scored_day"))
    return daily_df.select(
        "scored_day",
        "n_rows",
        hll_sketch_estimate("sketch").alias("patients_on_day"),
        hll_sketch_estimate(cumulative_sketch).alias("patients_to_date"),
    )


def compute_ward_metrics(scored_df: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Compute the metrics for all count panels, per ``panel`` and ``bucket``, in a single scan.

    With ``ignore_case``, strings that differ only in case, accents or Unicode normalisation form are grouped
    together, as in most databases. Each bucket is labelled with its first variant in code point order.
    """
    buckets = [
        *(f"'{column}', {column}, ''" for column in (*DEMOGRAPHICS, "insulin")),
        "'diagnosis', diag_1, ''",
        *(f"'medication', '{name}', {name}" for name in PANEL_MEDICATIONS),
        "'total', 'all', ''",
    ]
    stack_expr = (
        f"stack({len(buckets)}, {', '.join(buckets)}) AS (panel, bucket, dosage)"
    )
    unpivoted_df = scored_df.selectExpr(
        "prediction", "proba_1", "time_in_hospital", stack_expr
    )
    filtered_df = unpivoted_df.filter("bucket IS NOT NULL AND dosage != 'No'")
    counts = ("n_rows", "readmitted", "not_readmitted")
    means = ("avg_stay", "readmission_rate", "avg_proba")
    if ignore_case:
        # Collated string comparisons are slow, so pre-aggregate by exact string value.
        variants_df = filtered_df.groupBy("panel", "bucket", "dosage").agg(
            *measure_exprs(*counts, *means)
        )
        metrics_df = (
            variants_df.filter(
                f"collate(dosage, '{CASE_INSENSITIVE_COLLATION}') != 'No'"
            )
            .groupBy(
                "panel", collate("bucket", CASE_INSENSITIVE_COLLATION).alias("value")
            )
            .agg(
                F.min("bucket").alias("bucket"),
                *(F.sum(name).alias(name) for name in counts),
                *(
                    expr(f"sum({name} * n_rows) / sum(n_rows) AS {name}")
                    for name in means
                ),
            )
            .drop("value")
        )
    else:
        metrics_df = filtered_df.groupBy("panel", "bucket").agg(
            *measure_exprs(*counts, *means)
        )
    # The top-N limit applies only to diagnoses; every other bucket gets its own window partition.
    rank_window = Window.partitionBy(
        "panel", expr("IF(panel = 'diagnosis', NULL, bucket)")
    )
    rank = row_number().over(rank_window.orderBy(desc("n_rows"), "bucket"))
    return (
        metrics_df.withColumn("_rank", rank)
        .filter(f"_rank <= {TOP_DIAGNOSES_LIMIT}")
        .drop("_rank")
    )

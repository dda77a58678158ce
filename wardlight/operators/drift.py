"""Feature drift between scored encounters and the model's training data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, expr

from wardlight.fields import COUNT_FEATURES, FEATURES
from wardlight.functions.literals import literal, to_sql_literals
from wardlight.functions.utc import utc_week


def _value_counts(df: DataFrame, *keys: str) -> DataFrame:
    values_sql = ", ".join(f"string({name})" for name in FEATURES)
    exploded_df = df.selectExpr(
        *keys, f"posexplode(array({values_sql})) AS (place, value)"
    )
    return exploded_df.groupBy(*keys, "place", "value").count()


def compute_weekly_drift(scored_df: DataFrame, baseline_df: DataFrame) -> DataFrame:
    """Compare each feature's distribution in each scoring week with its distribution in ``baseline_df``.

    ``n_unseen`` counts rows whose value is absent from the baseline. ``distance`` is the total variation
    distance between the two distributions, from 0 to 1. ``mean_shift`` applies only to count features
    and is measured in baseline standard deviations. Both are null if the baseline is empty.

    Both sides are aggregated before the join, so it has one row per week, feature and value.
    """
    stats_exprs = (f"array(avg({name}), stddev_pop({name}))" for name in COUNT_FEATURES)
    n_baseline, *baseline_stats = baseline_df.selectExpr(
        "count(*)", *stats_exprs
    ).first()
    shift_cases = " ".join(
        f"WHEN '{name}' THEN (mean - {literal(mean or 0.0)}) / {literal(stddev or 1.0)}"
        for name, (mean, stddev) in zip(COUNT_FEATURES, baseline_stats)
    )
    baseline_shares_df = _value_counts(baseline_df).selectExpr(
        "place", "value", f"try_divide(count, {n_baseline}) AS known_share"
    )

    weekly_df = scored_df.withColumn("week_start", expr(utc_week("scored_at")))
    # Safe to broadcast: there is only one row per calendar week.
    weekly_totals_df = broadcast(
        weekly_df.groupBy("week_start").agg(count("*").alias("n_rows"))
    )
    return (
        _value_counts(weekly_df, "week_start")
        .join(weekly_totals_df, "week_start")
        .join(baseline_shares_df, ["place", "value"], "left")
        .groupBy(
            "week_start",
            expr(f"array({to_sql_literals(FEATURES)})[place] AS feature"),
            "n_rows",
        )
        .agg(
            expr("sum(IF(known_share IS NULL, count, 0)) AS n_unseen"),
            # Both distributions sum to 1, so the positive differences add up to half the L1 distance.
            expr(
                "least(sum(greatest(count / n_rows - coalesce(known_share, 0), 0)), 1) AS distance"
            ),
            expr("sum(try_cast(value AS double) * count) / n_rows AS mean"),
        )
        .selectExpr(
            "* EXCEPT (distance, mean)",
            f"IF({n_baseline} > 0, distance, NULL) AS distance",
            f"IF({n_baseline} > 0, CASE feature {shift_cases} END, NULL) AS mean_shift",
        )
    )

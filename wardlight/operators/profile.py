"""Per-column summary statistics for data profiling."""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from wardlight.functions.literals import to_sql_literals
from wardlight.sources.tables import create_small_dataframe

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Each histogram pass narrows the search range by this many bits: one scan for counts, at most six for IDs.
_BUCKET_BITS = 12
_PROFILE_SCHEMA = """
    column_name string, n_values bigint, mean_value double, std_value double,
    min_value double, p25 double, p50 double, p75 double, max_value double
"""


def summarise_columns(
    df: DataFrame, columns: Sequence[str], agg_templates: Mapping[str, str]
) -> DataFrame:
    """Return one row of aggregates per column, identified by ``column_name``, in a single scan.

    ``agg_templates`` maps output names to SQL aggregate expressions with a ``{column}`` placeholder.
    """

    def build_summary_expr(column: str) -> str:
        fields = (
            f"'{name}', {template.format(column=column)}"
            for name, template in agg_templates.items()
        )
        return f"named_struct('column_name', '{column}', {', '.join(fields)})"

    summaries_df = df.selectExpr(
        f"array({', '.join(map(build_summary_expr, columns))}) AS summaries"
    )
    return summaries_df.selectExpr("inline_outer(summaries)")


def count_categories(
    df: DataFrame, features: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``n_rows`` and any extra aggregates per ``feature`` and ``category`` in a single scan.

    Grouping by feature index instead of feature name halves the cost.
    """
    exploded_df = df.selectExpr(
        "*", f"posexplode_outer(array({', '.join(features)})) AS (place, category)"
    )
    counts_df = exploded_df.groupBy("place", "category").agg(
        F.count("*").alias("n_rows"), *extra_aggs
    )
    return counts_df.selectExpr(
        f"array({to_sql_literals(features)})[place] AS feature", "* EXCEPT (place)"
    )


def compute_exact_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of integer columns.

    Spark's exact ``percentile`` collects a column's distinct values in a single task, which does not scale
    to ID columns. Instead, histograms are iteratively refined to find the two values around each
    quartile's position, so the data is never sorted and only counts are shuffled.
    """
    agg_templates = {
        "n": "count({column})",
        "mean": "avg({column})",
        "deviation": "stddev_samp({column})",
        "low": "bigint(min({column}))",
        "high": "bigint(max({column}))",
    }
    summaries = summarise_columns(df, columns, agg_templates).collect()
    searches = {
        (column, rank): (_ValueRange(column, low, high), rank)
        for column, n, _, _, low, high in summaries
        for quantile in (QUARTILES.values() if n else ())
        for rank in (math.floor(quantile * (n - 1)), math.ceil(quantile * (n - 1)))
    }
    while unresolved := {
        value_range
        for value_range, _ in searches.values()
        if value_range.low < value_range.high
    }:
        histograms = _compute_histograms(df, sorted(unresolved))
        for search_key, (value_range, rank) in searches.items():
            if value_range in histograms:
                searches[search_key] = _find_bucket_by_rank(
                    histograms[value_range], rank
                )

    def interpolate_quantile(column: str, position: float) -> float:
        lower, upper = (
            searches[column, round_func(position)][0].low
            for round_func in (math.floor, math.ceil)
        )
        return lower + position % 1 * (upper - lower)

    def build_profile_row(
        column: str, n: int, mean: float, stddev: float, low: int, high: int
    ) -> tuple:
        if not n:
            return column, n, *[None] * 7
        quartiles = (
            interpolate_quantile(column, quantile * (n - 1))
            for quantile in QUARTILES.values()
        )
        return column, n, mean, stddev, float(low), *quartiles, float(high)

    return create_small_dataframe(
        df.sparkSession,
        [build_profile_row(*summary) for summary in summaries],
        _PROFILE_SCHEMA,
    )


class _ValueRange(NamedTuple):
    """An inclusive range of a column's values, from ``low`` to ``high``."""

    column: str
    low: int
    high: int


def _compute_histograms(
    df: DataFrame, ranges: Sequence[_ValueRange]
) -> dict[_ValueRange, list[tuple[_ValueRange, int]]]:
    """Split each range into up to a few thousand buckets and return the non-empty ones, ascending, with counts."""
    values_sql = ", ".join(
        f"IF({name} BETWEEN {low} AND {high}, bigint({name}), NULL)"
        for name, low, high in ranges
    )
    shifts_sql = to_sql_literals(
        max((high - low).bit_length() - _BUCKET_BITS, 0) for _, low, high in ranges
    )
    buckets_df = (
        df.selectExpr(f"posexplode_outer(array({values_sql})) AS (span_no, value)")
        .filter("value IS NOT NULL")
        .groupBy(
            "span_no",
            expr(f"shiftright(value, array({shifts_sql})[span_no]) AS bucket"),
        )
        .agg(F.min("value"), F.max("value"), F.count("*"))
    )
    histograms = {value_range: [] for value_range in ranges}
    for range_index, _, low, high, count in sorted(buckets_df.collect()):
        histograms[ranges[range_index]].append(
            (_ValueRange(ranges[range_index].column, low, high), count)
        )
    return histograms


def _find_bucket_by_rank(
    histogram: Sequence[tuple[_ValueRange, int]], rank: int
) -> tuple[_ValueRange, int]:
    """Return the bucket containing the value at a zero-based rank, and that value's rank within the bucket."""
    for bucket, count in histogram:
        if rank < count:
            return bucket, rank
        rank -= count
    raise RuntimeError("the table changed while it was being profiled")


def approximate_quartiles(
    df: DataFrame, columns: Sequence[str], accuracy: int = 10_000
) -> DataFrame:
    """Estimate quartiles from mergeable sketches, with a relative rank error of at most 1 / ``accuracy``."""
    agg_template = f"percentile_approx(bigint({{column}}), array({to_sql_literals(QUARTILES.values())}), {accuracy})"
    summaries_df = summarise_columns(
        df, columns, {"n_values": "count({column})", "quartiles": agg_template}
    )
    quartile_exprs = (
        f"quartiles[{index}] AS {name}" for index, name in enumerate(QUARTILES)
    )
    return summaries_df.selectExpr("column_name", "n_values", *quartile_exprs)


def get_first_rows(feed_df: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first ``limit`` rows in source order."""
    return feed_df.orderBy("row_no").limit(limit)

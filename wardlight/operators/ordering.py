"""Row numbering and running aggregates that avoid processing a whole table or key in a single task.

A window function sorts each window partition in a single task. These helpers first range-partition
the rows into consecutive slices of bounded size. The slices are processed in parallel, and only one
summary row per slice is exchanged between them.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from wardlight.functions.literals import to_sql_literals
from wardlight.session import materialise

SLICE_COLUMN = "_slice"


def keep_greatest(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order`` values; nulls rank lowest.

    Spark also applies the one-row limit before the shuffle, so hot keys do not cause skew.
    """
    rank_window = Window.partitionBy(*keys).orderBy(
        *(expr(sort_expr).desc() for sort_expr in order)
    )
    return (
        rows.withColumn("_rank", row_number().over(rank_window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def rank_top_n(rows: DataFrame, order: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the top ``limit`` rows with their ``rank_no``. Only those rows are ranked in a single task."""
    top_df = rows.orderBy(*order).limit(limit)
    return top_df.withColumn("rank_no", row_number().over(Window.orderBy(*order)))


def sort_skewed(
    rows: DataFrame, order: Sequence[str], n_partitions: int | None = None
) -> DataFrame:
    """Sort rows globally, salting with the source partition ID so that equal values can span partitions."""
    sort_columns = (*order, "_origin")
    salted_df = rows.withColumn("_origin", spark_partition_id())
    partitioned_df = salted_df.repartitionByRange(
        *([n_partitions] if n_partitions else []), *sort_columns
    )
    return partitioned_df.sortWithinPartitions(*sort_columns).drop("_origin")


def assign_range_slices(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order``, which should be unique per row, and add the partition ID as ``SLICE_COLUMN``.

    Partition boundaries are sampled and differ between evaluations: use the result once, or
    materialise it.
    """
    return rows.repartitionByRange(*order).withColumn(
        SLICE_COLUMN, spark_partition_id()
    )


def add_row_numbers(
    rows: DataFrame, order: Sequence[str], output_column: str
) -> DataFrame:
    """Add consecutive zero-based row numbers in ascending ``order``."""
    id_columns = {
        SLICE_COLUMN: spark_partition_id(),
        output_column: monotonically_increasing_id(),
    }
    indexed_df = materialise(sort_skewed(rows, order).withColumns(id_columns))
    slice_stats = sorted(
        indexed_df.groupBy(SLICE_COLUMN).agg(F.min(output_column), count("*")).collect()
    )

    offsets = [0] * (slice_stats[-1][0] + 1 if slice_stats else 1)
    start_rows = accumulate((size for _, _, size in slice_stats), initial=0)
    for (slice_id, min_id, _), start_row in zip(slice_stats, start_rows):
        offsets[slice_id] = start_row - min_id
    return indexed_df.withColumn(
        output_column,
        expr(f"{output_column} + array({to_sql_literals(offsets)})[{SLICE_COLUMN}]"),
    ).drop(SLICE_COLUMN)


def add_running_aggregates(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, str],
    minima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running sums and minima per key; ``sums`` and ``minima`` map output columns to input columns.

    ``order`` must be unique within each key, and ``SLICE_COLUMN`` must increase with it. The input is read
    twice: each slice of a key is seeded with an extra row holding the aggregates of the preceding slices.
    """
    agg_specs = [(name, "sum", column) for name, column in sums.items()]
    agg_specs += [(name, "min", column) for name, column in (minima or {}).items()]

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_df = (
        sliced_df.groupBy(*keys, SLICE_COLUMN)
        .agg(
            *(
                expr(f"{agg_func}({column}) AS {column}")
                for _, agg_func, column in agg_specs
            )
        )
        .withColumns(
            {
                column: expr(f"{agg_func}({column})").over(preceding_window)
                for _, agg_func, column in agg_specs
            }
        )
        .withColumn("_is_opener", lit(True))
    )
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(
        desc("_is_opener"), *order
    )
    running_window = slice_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        sliced_df.unionByName(seed_df, allowMissingColumns=True)
        .withColumns(
            {
                name: expr(f"{agg_func}({column})").over(running_window)
                for name, agg_func, column in agg_specs
            }
        )
        .filter("_is_opener IS NULL")
        .drop("_is_opener", SLICE_COLUMN)
    )

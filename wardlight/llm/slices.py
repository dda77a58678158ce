"""Range partitioning of documents, with boundaries computed before the texts are shuffled.

Spark's built-in range partitioning does not expose its boundaries. Knowing them lets a task start from
the cumulative totals of the preceding ranges, or receive the first row of the next range.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, get, lit, spark_partition_id, when

from wardlight.functions.literals import array_literal
from wardlight.session import cached, cores


@dataclass(frozen=True)
class Slices:
    """The minimum ``row_key`` and total weight of each slice, in key order. No slice is empty."""

    first_keys: list[str]
    weights: list[int]

    @classmethod
    def cut(cls, df: DataFrame, weight: Column, slice_weight: int) -> "Slices":
        """Range-partition rows by ``row_key`` into slices with an average weight of at most ``slice_weight``."""
        with cached(df.select("row_key", weight.alias("weight"))) as keys:
            total = keys.agg(F.sum("weight")).first()[0] or 0
            partitioned_df = keys.repartitionByRange(
                max(cores(df.sparkSession), math.ceil(total / slice_weight)), "row_key"
            )
            summary = partitioned_df.groupBy(spark_partition_id()).agg(
                F.min("row_key"), F.sum("weight")
            )
            slices = sorted(summary.collect())
        return cls(
            [first_key for _, first_key, _ in slices],
            [weight for _, _, weight in slices],
        )

    def __len__(self) -> int:
        return max(len(self.first_keys), 1)

    def locate(self, df: DataFrame) -> DataFrame:
        """Add ``slice_no``, found by binary search, and ``opens_slice``, which flags a slice's first key."""
        first_keys = array_literal(self.first_keys, "array<string>")
        key = col("row_key")
        strides = lit([2**power for power in reversed(range(len(self).bit_length()))])

        def advance(index: Column, stride: Column) -> Column:
            return when(
                get(first_keys, index + stride) <= key, index + stride
            ).otherwise(index)

        assigned_df = df.withColumn("slice_no", aggregate(strides, lit(0), advance))
        return assigned_df.withColumn(
            "opens_slice", get(first_keys, col("slice_no")) == key
        )

    def arrange(self, assigned_df: DataFrame, *order: str) -> DataFrame:
        """Repartition using ``slice_no`` as the partition id, and sort each partition by ``order``."""
        return assigned_df.repartitionById(len(self), "slice_no").sortWithinPartitions(
            *order
        )

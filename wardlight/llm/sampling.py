"""Bounded-size sampling for classifier training."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardlight.functions.chance import uniform


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows, keeping those with the smallest pseudorandom values derived from ``key``."""
    n_rows = df.count()
    if n_rows <= max_rows:
        return df
    sort_key = expr(uniform("sample", 0, key))
    # Pre-filter so that only slightly more rows than the sample are sorted, regardless of the partition count.
    return (
        df.filter(sort_key < (max_rows + 6 * math.sqrt(max_rows) + 6) / n_rows)
        .orderBy(sort_key)
        .limit(max_rows)
    )

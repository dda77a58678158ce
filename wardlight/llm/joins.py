"""Join helpers for skewed keys and for joins where few rows match."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

# Maximum number of rows to broadcast, assuming about 100 bytes per row.
MOST_BROADCAST_ROWS = 300_000
# Keys in more than this fraction of the rows are salted. There are at most 1 / HOT_KEY_FRACTION such keys.
HOT_KEY_FRACTION = 0.001
# Maximum number of 64-bit words in the Bloom filter, one per row (about 130 MB as a broadcast table).
# The false positive rate is 1% at ten million keys and 20% at MAX_PREFILTER_KEYS.
SCREEN_ROWS = 2**21
MAX_PREFILTER_KEYS = 40_000_000


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    table_rows: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a narrow lookup ``table`` using an inner, left, left_semi or left_anti join.

    The table is broadcast if it is small. It is counted unless ``table_rows`` gives an upper bound.
    For larger tables, the hot keys of ``rows`` are found with a frequent-items sketch and salted to
    spread them across tasks. The table's rows for those keys are replicated for each salt value.
    """
    if (table.count() if table_rows is None else table_rows) <= MOST_BROADCAST_ROWS:
        return rows.join(broadcast(table), key, how)

    hash_expr = _key_hash_expr(rows, table, key)
    hot_hashes = (
        rows.selectExpr(f"{hash_expr} AS digest")
        .freqItems(["digest"], HOT_KEY_FRACTION)
        .first()[0]
    )
    is_hot = expr(
        f"{hash_expr} IN ({', '.join(f'{value}L' for value in hot_hashes) or 'NULL'})"
    )
    n_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_if_hot(salt: Column) -> Column:
        return when(is_hot, salt).otherwise(0)

    salted = rows.withColumn("_salt", salt_if_hot(spark_partition_id() % n_salts))
    replicated = table.withColumn(
        "_salt", explode(sequence(lit(0), salt_if_hot(lit(n_salts - 1))))
    )
    return salted.join(replicated.hint("merge"), [key, "_salt"], how).drop("_salt")


def sparse_lookup(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run a ``lookup`` optimised for rows that often have no match and are cheaper to rescan than to shuffle.

    When the table is too large to broadcast, a Bloom filter of its keys is often small enough. Only
    rows that pass the filter are shuffled, since the rest are guaranteed to have no match.
    """
    table_rows = table.count()
    if not MOST_BROADCAST_ROWS < table_rows <= MAX_PREFILTER_KEYS:
        return lookup(rows, table, key, how, table_rows)
    candidates, unmatched = prefilter_rows(
        rows, table, _key_hash_expr(rows, table, key)
    )
    joined = lookup(candidates, table, key, how, table_rows)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined
    )


def prefilter_rows(
    rows: DataFrame, table: DataFrame, hash_expr: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches for ``table``, without shuffling them.

    ``hash_expr`` is a SQL expression for a 64-bit hash, valid on both sides. Each hash sets three bits
    in one word of a Bloom filter.
    """
    word_idx = pmod(expr(hash_expr), SCREEN_ROWS)
    # Shifts use only the lowest six bits of the shift distance.
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftrightunsigned({hash_expr}, {shift})))"
            for shift in (40, 46, 52)
        )
    )
    bloom = broadcast(
        table.groupBy(word_idx.alias("_row_no")).agg(bit_or(mask).alias("_set_bits"))
    )
    might_match = (word_idx == col("_row_no")) & (
        mask.bitwiseAND(col("_set_bits")) == mask
    )
    return rows.join(bloom, might_match, "left_semi"), rows.join(
        bloom, might_match, "left_anti"
    )


def _key_hash_expr(rows: DataFrame, table: DataFrame, key: str) -> str:
    """Return SQL that hashes the join key identically on both sides, even if one stores it in a narrower type."""
    common_type = rows.select(key).union(table.select(key)).schema[0].dataType
    return f"xxhash64(CAST({key} AS {common_type.simpleString()}))"

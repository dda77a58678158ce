"""Temporary tables that survive executor loss and are deleted when the job that wrote them ends."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from wardlight.session import overridden, new_scratch_path

Materialiser = Callable[[DataFrame], DataFrame]

# A task holds several copies of each Arrow batch it sends to Python. By default a batch has up to 64 MB of text.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "6m"}


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Materialiser]:
    """Yield a function that writes a DataFrame as Parquet to a new shared directory and reads it back.

    Unlike checkpoints, these tables support column pruning and row counts from Parquet footers. The
    randomly named directory is deleted on exit, so materialise any results needed afterwards.
    The Arrow batch size is reduced while the context is active.
    """
    scratch_dir = new_scratch_path(spark, purpose)
    table_ids = count()

    def materialise_table(df: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/{next(table_ids)}"
        df.write.parquet(path, compression="zstd")
        return spark.read.schema(df.schema).parquet(path)

    try:
        with overridden(spark, _SMALL_ARROW_BATCH_CONF):
            yield materialise_table
    finally:
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(scratch_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )

"""Parquet tables that stay consistent when a job is retried or interrupted."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlight.operators.ordering import keep_greatest
from wardlight.sources.files import Folder, JsonStateStore, VersionedDirectory
from wardlight.sources.tables import parse_schema, read_files, create_small_dataframe

MergeFunction = Callable[[DataFrame], DataFrame]

_BATCH_PREFIX = "batch_id="
_SEGMENT_PREFIX = "through="


@dataclass(frozen=True)
class WriterProgress:
    """A stream's checkpoint location, unique writer ID and last started batch ID."""

    checkpoint: str
    writer_id: int
    last_batch_id: int

    def require_own(
        self, table_name: str, writer_id: int | None, last_batch_id: int
    ) -> None:
        """Raise if the table has another writer's batches, since it would skip new batches with the same IDs."""
        if last_batch_id > self.last_batch_id or (
            last_batch_id >= 0 and writer_id not in (None, self.writer_id)
        ):
            raise ValueError(
                f"{table_name} holds batches that weren't written under the progress in {self.checkpoint}; "
                "go on with the progress folder that wrote them, or write to a new table"
            )


class BatchSink(Protocol):
    """An idempotent sink that writes each batch ID once, even if the batch is replayed."""

    def claim(self, progress: WriterProgress) -> None: ...

    def append(self, df: DataFrame, batch_id: int) -> bool: ...

    def read(self) -> DataFrame: ...


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the current version of the table at ``path`` and read it back."""
    spark = df.sparkSession
    return read_files(
        spark, VersionedDirectory(spark, path).replace(df.write.parquet), df.schema
    )


class BatchTable:
    """An append-only Parquet table, partitioned by ``batch_id``, that any Parquet reader can open."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str | StructType
    ) -> None:
        self.spark = spark
        self.schema = parse_schema(schema)
        self.folder = Folder(spark, path)

    def batch_ids(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return self.folder.numbers(_BATCH_PREFIX)

    def next_batch_id(self) -> int:
        """Return the highest committed batch ID plus one, or 0 if there are no batches."""
        return max(self.batch_ids(), default=-1) + 1

    def holds(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return self.folder.holds(f"{_BATCH_PREFIX}{batch_id}")

    def claim(self, progress: WriterProgress) -> None:
        """Register a stream as the table's writer. Raise if the table has another writer's batches."""
        writer_store = JsonStateStore(self.spark, f"{self.folder.path}/_writer")
        writer_id = (writer_store.read() or {}).get("writer_id")
        progress.require_own(self.folder.path, writer_id, self.next_batch_id() - 1)
        if writer_id != progress.writer_id:
            writer_store.write({"writer_id": progress.writer_id})

    def append(self, df: DataFrame, batch_id: int) -> bool:
        """Append a batch, matching columns by name. Return False if it was already committed."""
        batch_df = df.selectExpr(*self.schema.names)
        return self.folder.write_once(
            f"{_BATCH_PREFIX}{batch_id}", batch_df.write.parquet
        )

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (default: all). The result is a snapshot, unaffected by later appends."""
        paths = self._all_paths() if batch_ids is None else self._paths_of(batch_ids)
        if not paths:
            return create_small_dataframe(self.spark, [], self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("recursiveFileLookup", "true")
            .parquet(*paths)
        )

    def _all_paths(self) -> list[str]:
        return [self.folder.path] if self.folder.exists() else []

    def _paths_of(self, batch_ids: Sequence[int]) -> list[str]:
        return [
            f"{self.folder.path}/{_BATCH_PREFIX}{batch_id}" for batch_id in batch_ids
        ]


class CompactableTable(BatchTable):
    """A ``BatchTable`` with increasing batch IDs whose small batches can be compacted while a stream appends.

    Each compaction adds one segment, ``_merged/through=n``, containing the uncompacted batches up to
    ID n, so a row is rewritten only once. Other Parquet readers see the batches but not the segments.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str | StructType
    ) -> None:
        super().__init__(spark, path, schema)
        self._segments = Folder(spark, f"{self.folder.path}/_merged")

    def last_merged(self) -> int:
        """Return the ID of the last compacted batch, or -1 if there is none."""
        return max(self._segments.numbers(_SEGMENT_PREFIX), default=-1)

    def append(self, df: DataFrame, batch_id: int) -> bool:
        """Append a batch, or return False if already committed. Raise if a segment would hide it from reads."""
        if batch_id <= self.last_merged() and not self.holds(batch_id):
            raise ValueError(
                f"batch {batch_id} comes after {self.folder.path} was compacted beyond it"
            )
        return super().append(df, batch_id)

    def compact(self, order: Sequence[str]) -> bool:
        """Compact new batches, merging schemas and sorting for data skipping. Return False if there are none."""
        batch_ids = self._batches_after(self.last_merged())
        if not batch_ids:
            return False
        df = self.spark.read.parquet(
            *self._paths_of(batch_ids), recursiveFileLookup=True, mergeSchema=True
        )
        return self._segments.write_once(
            f"{_SEGMENT_PREFIX}{batch_ids[-1]}", df.orderBy(*order).write.parquet
        )

    def superseded(self) -> list[str]:
        """Return the batch directories that are safe to delete.

        The last compacted batch is excluded because it marks the stream's progress.
        """
        last_compacted_id = self.last_merged()
        return self._paths_of(
            [batch_id for batch_id in self.batch_ids() if batch_id < last_compacted_id]
        )

    def _batches_after(self, after_id: int) -> list[int]:
        return [batch_id for batch_id in self.batch_ids() if batch_id > after_id]

    def _all_paths(self) -> list[str]:
        segment_end_ids = self._segments.numbers(_SEGMENT_PREFIX)
        if not segment_end_ids:
            return super()._all_paths()
        segment_paths = [
            f"{self._segments.path}/{_SEGMENT_PREFIX}{end_id}"
            for end_id in segment_end_ids
        ]
        return segment_paths + self._paths_of(self._batches_after(segment_end_ids[-1]))


def keep_max_per_key(keys: Sequence[str], order: Sequence[str]) -> MergeFunction:
    """Return a merge function that keeps the maximum row by ``order`` for each key.

    The result is unaffected by arrival order or duplicates.
    """
    return partial(keep_greatest, keys=keys, order=order)


class UpsertTable:
    """A merge-on-read table. ``merge`` reduces rows to one per key and must accept its own output as input.

    An upsert writes only its own batch, reduced by key. Every ``compact_every`` batches in a tier are
    compacted into one batch in the next tier. A row is therefore rewritten only once per tier,
    regardless of table size, and a read merges a few batches from each tier.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        merge: MergeFunction,
        compact_every: int = 32,
    ) -> None:
        self.changes = BatchTable(spark, f"{path}/changes", schema)
        self._folder = Folder(spark, path)
        self.merge = merge
        self.compact_every = compact_every

    def claim(self, progress: WriterProgress) -> None:
        """Register a stream as the table's writer. Raise if the table has another writer's batches."""
        self.changes.claim(progress)

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> bool:
        """Insert new keys and update existing ones. Return False if the batch was already committed."""
        return self.upsert_reduced(self.merge(df), batch_id)

    def upsert_reduced(self, df: DataFrame, batch_id: int | None = None) -> bool:
        """Upsert rows that are already unique by key, avoiding a shuffle."""
        batch_id = self.changes.next_batch_id() if batch_id is None else batch_id
        is_new = self.changes.append(df, batch_id)
        for tier_index, (tier, batch_ids) in enumerate(self._current_batches()):
            if len(batch_ids) >= self.compact_every:
                self._tier(tier_index + 1).append(
                    self.merge(tier.read(batch_ids)), batch_ids[-1]
                )
        return is_new

    def _tier(self, tier_index: int) -> BatchTable:
        path = f"{self._folder.path}/tier={tier_index}"
        return (
            BatchTable(self.changes.spark, path, self.changes.schema)
            if tier_index
            else self.changes
        )

    def _current_batches(self) -> list[tuple[BatchTable, list[int]]]:
        """Return each tier with the IDs of its batches not yet compacted into a higher tier.

        A compacted batch takes the ID of its last input batch.
        """
        batches_by_tier, max_covered_id = [], -1
        for tier_index in range(max(self._folder.numbers("tier="), default=0), -1, -1):
            tier = self._tier(tier_index)
            batch_ids = [
                batch_id for batch_id in tier.batch_ids() if batch_id > max_covered_id
            ]
            batches_by_tier.insert(0, (tier, batch_ids))
            max_covered_id = max(batch_ids, default=max_covered_id)
        return batches_by_tier

    def read(self, key_filter: MergeFunction | None = None) -> DataFrame:
        """Return the current row for each key, applying the optional ``key_filter`` before merging."""
        batches_by_tier = self._current_batches()
        df = reduce(
            DataFrame.unionByName,
            (tier.read(batch_ids) for tier, batch_ids in batches_by_tier),
        )
        if key_filter:
            df = key_filter(df)
        return (
            self.merge(df)
            if sum(len(batch_ids) for _, batch_ids in batches_by_tier) > 1
            else df
        )

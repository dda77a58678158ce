"""Balance shards by byte size using a fixed set of virtual slots.

Each record is assigned to a slot by a stable hash. A small map assigns each slot to a shard, so balancing
needs only the byte count per slot, and rebalancing moves a few whole slots while leaving all other records
in place. Every update to the map is stored as a new version.

The hash covers both the id and the text. Duplicate texts therefore spread across all shards, which avoids
skew however many duplicates there are; only duplicate rows are guaranteed to share a slot.
"""

import heapq
import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    lit,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

from wardlight.functions.literals import array_literal
from wardlight.llm.documents import text_or_empty
from wardlight.session import materialise
from wardlight.sources.files import VersionedDirectory

N_SLOTS = 8192
# Per-record overhead in bytes, excluding the text.
RECORD_BYTES = 16


def virtual_slot(n_slots: int) -> Column:
    """Hash a document's id and text to a virtual slot."""
    return pmod(xxhash64(col("doc_id").cast("bigint"), text_or_empty()), n_slots).cast(
        "int"
    )


@dataclass(frozen=True)
class SlotMap:
    """Mapping from virtual slots to shards."""

    n_shards: int
    shard_of_slot: list[int]

    @classmethod
    def balanced(cls, slot_bytes: Sequence[int], n_shards: int) -> "SlotMap":
        """Build an initial balanced map. Empty slots are assigned round-robin to spread future records."""
        assignments = [
            None if size else slot % n_shards for slot, size in enumerate(slot_bytes)
        ]
        return cls._completed(assignments, slot_bytes, n_shards)

    def rebalanced(
        self, slot_bytes: Sequence[int], n_shards: int, tolerance: float
    ) -> "SlotMap":
        """Rebalance for new slot sizes or a new shard count, moving only each shard's excess load.

        Nothing moves if all shards are within ``tolerance`` of the mean, or if the balance would not improve.
        """
        mean = sum(slot_bytes) / n_shards
        loads = self.loads(slot_bytes)
        if n_shards == self.n_shards and all(
            abs(load - mean) <= tolerance * mean for load in loads
        ):
            return self
        assignments: list[int | None] = list(self.shard_of_slot)
        for slot in _slots_by_size_desc(slot_bytes):
            shard = self.shard_of_slot[slot]
            size = slot_bytes[slot]
            if not size:
                assignments[slot] = slot % n_shards
            elif shard >= n_shards or loads[shard] - size / 2 > mean:
                assignments[slot], loads[shard] = None, loads[shard] - size
        new_map = self._completed(assignments, slot_bytes, n_shards)
        if n_shards != self.n_shards:
            return new_map
        return min(
            self,
            new_map,
            key=lambda slot_map: sum(load**2 for load in slot_map.loads(slot_bytes)),
        )

    @classmethod
    def _completed(
        cls, assignments: list[int | None], slot_bytes: Sequence[int], n_shards: int
    ) -> "SlotMap":
        """Greedily assign each unassigned slot, largest first, to the least loaded shard."""
        load_heap = [[0, shard] for shard in range(n_shards)]
        for shard, size in zip(assignments, slot_bytes, strict=True):
            if shard is not None:
                load_heap[shard][0] += size
        heapq.heapify(load_heap)
        for slot in _slots_by_size_desc(slot_bytes):
            if assignments[slot] is None:
                load, assignments[slot] = load_heap[0]
                heapq.heapreplace(
                    load_heap, [load + slot_bytes[slot], assignments[slot]]
                )
        return cls(n_shards, assignments)

    def loads(self, slot_bytes: Sequence[int]) -> list[int]:
        """Return the total bytes per shard."""
        loads = [0] * self.n_shards
        for shard, size in zip(self.shard_of_slot, slot_bytes, strict=True):
            loads[shard] += size
        return loads

    def shard(self, slot: Column) -> Column:
        """Look up the shard for a virtual slot."""
        return array_literal(self.shard_of_slot, "array<int>")[slot]


def _slots_by_size_desc(slot_bytes: Sequence[int]) -> list[int]:
    return sorted(range(len(slot_bytes)), key=lambda slot: -slot_bytes[slot])


class SlotMapStore:
    """Stores every slot map version as a JSON file, so readers of older shards can keep using their version."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._versions = VersionedDirectory(spark, path)

    def latest_version(self) -> int:
        """Return the latest version number, or 0 if the store is empty."""
        return max(self._versions.folder.numbers("version="), default=0)

    def read(self, version: int | None = None) -> SlotMap | None:
        """Read the given version (the latest by default), or return None if the store is empty."""
        version = version or self.latest_version()
        return (
            SlotMap(**json.loads(self._versions.folder.read_text(f"version={version}")))
            if version
            else None
        )

    def write(self, slot_map: SlotMap) -> None:
        """Store a map as the next version."""
        if not self._versions.folder.write_text(
            self._versions.next_name(), json.dumps(vars(slot_map))
        ):
            raise OSError(
                f"another job has just edited the slot map in {self._versions.folder.path}"
            )


def assign_shards(
    documents: DataFrame,
    store: SlotMapStore,
    n_shards: int,
    n_slots: int = N_SLOTS,
    tolerance: float = 0.01,
) -> DataFrame:
    """Update the stored slot map for these documents and return each row's shard assignment.

    Returns ``doc_id``, ``size`` (the text's UTF-8 bytes plus ``RECORD_BYTES``), ``text_crc32``,
    ``virtual_slot``, ``shard``, ``position`` (zero-based and contiguous within the shard) and ``map_version``.
    Null text counts as zero bytes, and duplicate rows get adjacent positions. ``n_slots`` applies only
    to the first version; use at least 100 times the maximum expected shard count.
    """
    current = store.read()
    n_slots = len(current.shard_of_slot) if current else n_slots
    if not 0 < n_shards <= n_slots:
        raise ValueError(
            f"the number of shards must lie between 1 and the {n_slots} slots"
        )
    records = materialise(
        documents.select(
            "doc_id",
            (octet_length(text_or_empty()).cast("bigint") + RECORD_BYTES).alias("size"),
            crc32(text_or_empty()).alias("text_crc32"),
            virtual_slot(n_slots).alias("virtual_slot"),
        )
    )
    slot_bytes = [0] * n_slots
    slot_rows = [0] * n_slots
    for slot, n_bytes, n_rows in (
        records.groupBy("virtual_slot").agg(F.sum("size"), count("*")).collect()
    ):
        slot_bytes[slot], slot_rows[slot] = n_bytes, n_rows

    slot_map = (
        current.rebalanced(slot_bytes, n_shards, tolerance)
        if current
        else SlotMap.balanced(slot_bytes, n_shards)
    )
    if slot_map != current:
        store.write(slot_map)

    # Slots are contiguous within a shard, so numbering rows per slot avoids sorting an entire shard.
    shard_rows, slot_offsets = [0] * n_shards, []
    for shard, n_rows in zip(slot_map.shard_of_slot, slot_rows):
        slot_offsets.append(shard_rows[shard])
        shard_rows[shard] += n_rows
    slot = col("virtual_slot")
    position_in_slot = (
        row_number().over(Window.partitionBy(slot).orderBy("doc_id", "text_crc32")) - 1
    )
    return records.withColumns(
        {
            "shard": slot_map.shard(slot),
            "position": array_literal(slot_offsets, "array<bigint>")[slot]
            + position_in_slot,
            "map_version": lit(store.latest_version()),
        }
    )


def write_shards(documents: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write documents as Parquet, partitioned by ``shard`` and sorted by ``virtual_slot``.

    Both columns are added, replacing any with the same names. Large shards are written by multiple tasks.
    """
    slot = virtual_slot(len(slot_map.shard_of_slot))
    df = documents.withColumns({"virtual_slot": slot, "shard": slot_map.shard(slot)})
    df.orderBy(
        "shard", "virtual_slot", "doc_id", crc32(text_or_empty())
    ).write.partitionBy("shard").parquet(path)

"""Batched invertible Bloom lookup tables (Goodrich and Mitzenmacher, 2011).

A table has ``N_HASHES`` rows of cells, and each entry is added to one cell per row. Entries and cells
share the same five unsigned 32-bit fields, which wrap on overflow. Subtracting two tables therefore
cancels any number of shared entries and leaves a table of their symmetric difference.
"""

from dataclasses import dataclass

import numpy as np

from wardlight.functions.arrow import register_modules_by_value
from wardlight.llm.arrays import mix64

register_modules_by_value(__name__)

N_HASHES = 3
CELL_FIELDS = COUNT, SIZE, DIGEST_LOW, DIGEST_HIGH, CHECKSUM = range(5)


@dataclass(frozen=True)
class Entries:
    """Parallel arrays of each entry's table index, 64-bit digest, size and sign (1 to add, -1 to subtract)."""

    owners: np.ndarray
    digests: np.ndarray
    sizes: np.ndarray
    signs: np.ndarray

    @classmethod
    def join(cls, parts: list["Entries"]) -> "Entries":
        """Concatenate entries and sort them by table index, then digest."""
        combined = cls(
            *(
                np.concatenate(arrays)
                for arrays in zip(*(vars(part).values() for part in parts))
            )
        )
        return combined[np.lexsort([combined.digests.view(np.int64), combined.owners])]

    def __getitem__(self, indexer: np.ndarray) -> "Entries":
        return Entries(*(values[indexer] for values in vars(self).values()))


def build_tables(entries: Entries, n_tables: int, width: int) -> np.ndarray:
    """Build ``n_tables`` tables from ``entries``, with ``width`` cells per row."""
    tables = np.zeros((n_tables, N_HASHES, width, len(CELL_FIELDS)), np.uint32)
    _update_cells(np.add, tables, entries)
    return tables


def total_sizes(tables: np.ndarray) -> np.ndarray:
    """Return the total entry size per table. Each row holds every entry once, so only the first is summed."""
    return tables[:, 0, :, SIZE].sum(axis=1, dtype=np.int64)


def peel(tables: np.ndarray) -> tuple[Entries, np.ndarray]:
    """Decode tables by repeatedly removing entries from pure (single-entry) cells.

    Returns the entries of the fully decoded tables and a boolean mask of those tables. Decoding
    succeeds with high probability when a table has at least about 1.5 cells per entry.
    """
    remaining, recovered = tables.copy(), []
    # Each productive pass permanently empties a cell, which bounds the iterations even for a corrupt table.
    for _ in range(N_HASHES * tables.shape[2]):
        for hash_idx in range(N_HASHES):
            recovered.append(_pure_cell_entries(remaining[:, hash_idx]))
            _update_cells(np.subtract, remaining, recovered[-1])
        if not any(len(entries.owners) for entries in recovered[-N_HASHES:]):
            break
    is_decoded = ~remaining.any(axis=(1, 2, 3))
    entries = Entries.join(recovered)
    return entries[is_decoded[entries.owners]], is_decoded


def _pure_cell_entries(rows: np.ndarray) -> Entries:
    counts = rows[:, :, COUNT].astype(np.int32)
    table_idx, cell_idx = np.nonzero(np.abs(counts) == 1)
    signs = counts[table_idx, cell_idx].astype(np.int64)
    cells = (rows[table_idx, cell_idx] * signs.astype(np.uint32)[:, None]).astype(
        np.uint64
    )
    digests = cells[:, DIGEST_HIGH] << np.uint64(32) | cells[:, DIGEST_LOW]
    # Two additions and a subtraction also give a count of 1, so verify the checksum.
    return Entries(table_idx, digests, cells[:, SIZE].astype(np.int64), signs)[
        cells[:, CHECKSUM] == _checksum(digests)
    ]


def _checksum(digests: np.ndarray) -> np.ndarray:
    return mix64(~digests) >> np.uint64(32)


def _update_cells(operation: np.ufunc, tables: np.ndarray, entries: Entries) -> None:
    digests, width = entries.digests, tables.shape[2]
    fields = [
        np.ones_like(digests),
        entries.sizes,
        digests,
        digests >> np.uint64(32),
        _checksum(digests),
    ]
    cells = (
        np.column_stack([field.astype(np.uint32) for field in fields])
        * entries.signs.astype(np.uint32)[:, None]
    )
    for hash_idx in range(N_HASHES):
        # Salt the hash with the width so that colliding entries are redistributed in a larger table.
        cell_idx = (
            mix64(digests + np.uint64(width * N_HASHES + hash_idx)) % np.uint64(width)
        ).astype(np.intp)
        cell_offsets = (
            (entries.owners * N_HASHES + hash_idx) * width + cell_idx
        ) * len(CELL_FIELDS)
        operation.at(
            tables.reshape(-1),
            np.add.outer(cell_offsets, CELL_FIELDS).ravel(),
            cells.ravel(),
        )

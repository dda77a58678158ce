"""Subtractable document fingerprints for finding the paragraphs that differ between two versions.

A fingerprint is a base64-encoded invertible Bloom lookup table (IBLT) of a text's paragraphs. It has
a fixed size, but subtracting two fingerprints recovers the hashes of the differing paragraphs if there
are few of them. If there are too many, peeling fails detectably and the tables are rebuilt with more cells.

A paragraph is a non-blank line. Duplicates are counted separately and order is ignored. The similarity
(``likeness``) of two texts is the Jaccard similarity of their paragraphs, weighted by character count.
Texts without paragraphs, including nulls, share the same fingerprint and have a similarity of 1.
"""

import base64
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from wardlight.functions.arrow import register_modules_by_value
from wardlight.llm.arrays import offsets, chunk_slices
from wardlight.llm.bloom_tables import (
    CELL_FIELDS,
    N_HASHES,
    Entries,
    build_tables,
    peel,
    total_sizes,
)
from wardlight.llm.documents import select_keyed_texts
from wardlight.llm.joins import sparse_lookup
from wardlight.operators.ordering import keep_greatest
from wardlight.session import materialise

register_modules_by_value(__name__)

# 24 cells (640 base64 characters), usually enough to decode ten differing paragraphs.
DEFAULT_WIDTH = 8
DIFF_SCHEMA = "likeness double, removed array<bigint>, added array<bigint>, n_cells int"
_BATCH_BYTES = 2**22


def fingerprint(text: Column | str, width: int = DEFAULT_WIDTH) -> Column:
    """Compute a text's fingerprint, with ``width`` cells in each of the IBLT's three rows."""

    @arrow_udf("string")
    def compute_fingerprints(column: pa.Array) -> pa.Array:
        chunks = (
            build_tables(hash_paragraphs(texts), len(texts), width)
            for (texts,) in _iter_text_chunks(column)
        )
        return pa.array(
            [
                base64.b64encode(table.astype("<u4"))
                for tables in chunks
                for table in tables
            ],
            pa.string(),
        )

    return compute_fingerprints(text)


def compare_fingerprints(old: Column | str, new: Column | str) -> Column:
    """Diff two fingerprints of equal width and return a ``DIFF_SCHEMA`` struct.

    The result is null if either input is null or the difference is too large to decode.
    """

    @arrow_udf(DIFF_SCHEMA)
    def diff_fingerprints(old_batch: pa.Array, new_batch: pa.Array) -> pa.Array:
        both_valid = pc.and_(old_batch.is_valid(), new_batch.is_valid()).to_numpy(
            zero_copy_only=False
        )
        old_tables, new_tables = np.split(
            _parse_fingerprints(old_batch.to_pylist() + new_batch.to_pylist()), 2
        )
        diff_entries, is_decoded = peel(old_tables - new_tables)
        widths = np.where(both_valid & is_decoded, old_tables.shape[2], 0)
        return _build_diff(diff_entries, total_sizes(old_tables), widths)

    return diff_fingerprints(old, new)


def compare_texts(
    old: Column | str, new: Column | str, width: int = DEFAULT_WIDTH
) -> Column:
    """Diff two texts into a ``DIFF_SCHEMA`` struct, doubling the fingerprint ``width`` until peeling succeeds."""

    @arrow_udf(DIFF_SCHEMA)
    def diff_texts(old_batch: pa.Array, new_batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _reconcile(*texts, width)
                for texts in _iter_text_chunks(old_batch, new_batch)
            ]
        )

    return diff_texts(old, new)


def diff_versions(
    old_df: DataFrame, new_df: DataFrame, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Diff two versions of a corpus, returning one row per ``doc_id`` in either with the ``DIFF_SCHEMA`` fields.

    Only fingerprints are shuffled, plus the texts of documents whose diff is too large to decode.
    A document missing from one version is treated as empty in that version. Duplicate ids are resolved
    by keeping the row with the greatest ``row_key``. Rows with a null id can't be matched and are dropped.
    """
    versions = {
        "old": select_keyed_texts(old_df).dropna(),
        "new": select_keyed_texts(new_df).dropna(),
    }

    def join_versions(value: Column, doc_ids: DataFrame | None = None) -> DataFrame:
        sides = []
        for name, df in versions.items():
            filtered = (
                df
                if doc_ids is None
                else sparse_lookup(df, doc_ids, "doc_id", "left_semi")
            )
            projected = filtered.select("doc_id", "row_key", value.alias(name))
            sides.append(
                keep_greatest(projected, ["doc_id"], ["row_key"]).drop("row_key")
            )
        return sides[0].join(sides[1], "doc_id", "full")

    fingerprints = join_versions(fingerprint("text", width))
    first_pass = materialise(
        fingerprints.select(
            "doc_id", compare_fingerprints("old", "new").alias("difference")
        )
    )
    failed = join_versions(
        col("text"), first_pass.filter("difference IS NULL").select("doc_id")
    )
    retried = failed.select(
        "doc_id", compare_texts("old", "new", 2 * width).alias("difference")
    )
    return (
        first_pass.filter("difference IS NOT NULL")
        .union(retried)
        .select("doc_id", "difference.*")
    )


def hash_paragraphs(texts: list[str]) -> Entries:
    """Return the hash and length of every paragraph. The hash is XXH3, seeded with the number of prior occurrences."""
    text_ids, hashes, sizes = [], [], []
    for text_id, text in enumerate(texts):
        occurrences: dict[str, int] = {}
        for paragraph in filter(str.strip, text.split("\n")):
            occurrences[paragraph] = seed = occurrences.get(paragraph, -1) + 1
            text_ids.append(text_id)
            hashes.append(xxhash.xxh3_64_intdigest(paragraph.encode(), seed))
            sizes.append(len(paragraph))
    return Entries(
        np.array(text_ids, int),
        np.array(hashes, np.uint64),
        np.array(sizes, int),
        np.ones(len(sizes), int),
    )


def _iter_text_chunks(*columns: pa.Array) -> Iterator[list[list[str]]]:
    filled = [column.fill_null("") for column in columns]
    for chunk in chunk_slices(
        sum(pc.binary_length(column).to_numpy() for column in filled), _BATCH_BYTES
    ):
        yield [column[chunk].to_pylist() for column in filled]


def _parse_fingerprints(fingerprints: list[str | None]) -> np.ndarray:
    decoded = [base64.b64decode(encoded or "") for encoded in fingerprints]
    lengths = {len(cells) for cells in decoded if cells} or {
        4 * N_HASHES * len(CELL_FIELDS)
    }
    if len(lengths) > 1:
        raise ValueError("fingerprints of different widths can't be compared")
    empty_table = bytes(lengths.pop())
    cells = np.frombuffer(b"".join(cells or empty_table for cells in decoded), "<u4")
    return cells.reshape(len(decoded), N_HASHES, -1, len(CELL_FIELDS))


def _reconcile(old_texts: list[str], new_texts: list[str], width: int) -> pa.Array:
    old = hash_paragraphs(old_texts)
    new = hash_paragraphs(new_texts)
    n_texts = len(old_texts)
    widths, diff_parts = np.zeros(n_texts, int), []

    def build_pending_tables(entries: Entries) -> np.ndarray:
        subset = entries[widths[entries.owners] == 0]
        return build_tables(
            replace(subset, owners=np.searchsorted(pending, subset.owners)),
            len(pending),
            width,
        )

    while len(pending := np.flatnonzero(widths == 0)):
        diff_entries, is_decoded = peel(
            build_pending_tables(old) - build_pending_tables(new)
        )
        diff_parts.append(replace(diff_entries, owners=pending[diff_entries.owners]))
        widths[pending[is_decoded]] = width
        width *= 2
    return _build_diff(
        Entries.join(diff_parts), np.bincount(old.owners, old.sizes, n_texts), widths
    )


def _build_diff(
    diff_entries: Entries, old_sizes: np.ndarray, widths: np.ndarray
) -> pa.Array:
    """Build a ``DIFF_SCHEMA`` struct for each pair of tables, or null where decoding failed (width 0)."""
    removed = diff_entries[diff_entries.signs > 0]
    added = diff_entries[diff_entries.signs < 0]
    intersection_sizes = old_sizes - np.bincount(
        removed.owners, removed.sizes, len(widths)
    )
    union_sizes = old_sizes + np.bincount(added.owners, added.sizes, len(widths))

    def to_digest_lists(entries: Entries) -> pa.Array:
        counts = np.bincount(entries.owners, minlength=len(widths))
        return pa.ListArray.from_arrays(offsets(counts), entries.digests.view(np.int64))

    fields = {
        "likeness": np.divide(
            intersection_sizes,
            union_sizes,
            out=np.ones(len(widths)),
            where=union_sizes > 0,
        ),
        "removed": to_digest_lists(removed),
        "added": to_digest_lists(added),
        "n_cells": (N_HASHES * widths).astype(np.int32),
    }
    return pa.StructArray.from_arrays(
        list(fields.values()), list(fields), mask=pa.array(widths == 0)
    )

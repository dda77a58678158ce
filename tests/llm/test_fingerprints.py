"""Tests that diffs decoded from fingerprints match diffs computed directly from the paragraphs."""

import random
from collections import Counter

import pytest
import xxhash

from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, documents
from wardlight.llm.fingerprints import (
    compare_fingerprints,
    compare_texts,
    diff_versions,
    fingerprint,
)
from wardlight.sources.tables import create_small_dataframe


def paragraph_sizes(text):
    counts = Counter(line for line in (text or "").split("\n") if line.strip())
    digests = (
        (xxhash.xxh3_64_digest(line.encode(), n), line)
        for line, count in counts.items()
        for n in range(count)
    )
    return {int.from_bytes(digest, signed=True): len(line) for digest, line in digests}


def reference_diff(old_text, new_text):
    old = paragraph_sizes(old_text)
    new = paragraph_sizes(new_text)
    overlap = sum(old[digest] for digest in old.keys() & new)
    union = sum((old | new).values())
    return (
        pytest.approx(overlap / union if union else 1),
        sorted(old.keys() - new),
        sorted(new.keys() - old),
    )


def make_text_pairs_df(spark, pairs):
    return create_small_dataframe(spark, pairs, "old string, new string")


def test_peeling_decoder_with_retries_recovers_all_diffs(spark):
    rng = random.Random(1)

    def make_text():
        return "\n".join(
            f"line {rng.randrange(60)}" * rng.randrange(3)
            for _ in range(rng.randrange(80))
        )

    edge_cases = [text for _, text in EDGE_CASE_ROWS]
    pairs = (
        [(make_text(), make_text()) for _ in range(200)]
        + list(zip(edge_cases, edge_cases[1:]))
        + [("a\nb\na", "b\na"), ("a\nb", "b\na")]
    )
    rows = (
        make_text_pairs_df(spark, pairs)
        .select("old", "new", compare_texts("old", "new"))
        .collect()
    )
    assert len(rows) == len(pairs)
    assert all(diff[:3] == reference_diff(old, new) for old, new, diff in rows)
    assert len({diff.n_cells for *_, diff in rows}) > 3


def test_fixed_size_fingerprints_recover_small_edit_in_long_text(spark):
    edited = LONG_TEXT.replace("\n", " and more\n", 2)
    pairs_df = make_text_pairs_df(
        spark, [(LONG_TEXT, edited), (LONG_TEXT, "other"), (None, ""), (edited, edited)]
    )
    fingerprints_df = pairs_df.select(
        fingerprint("old").alias("old"), fingerprint("new").alias("new")
    )
    small_edit, rewritten, empty, equal = fingerprints_df.withColumn(
        "found", compare_fingerprints("old", "new")
    ).collect()
    assert (
        small_edit.found[:3] == reference_diff(LONG_TEXT, edited)
        and len(small_edit.found.added) == 2
    )
    assert rewritten.found is None
    assert (empty.old, equal.old) == (
        empty.new,
        equal.new,
    ) and empty.found.likeness == equal.found.likeness == 1
    assert len(empty.old) == len(equal.old) == 640


def test_diff_versions_compares_documents_by_id(spark, odd_documents, no_documents):
    new = {
        1: "now filled",
        6: LONG_TEXT[:5000],
        7: EDGE_CASE_ROWS[6][1],
        9: "added",
        None: "can't be matched",
    }
    actual = {
        row.doc_id: row[1:4]
        for row in diff_versions(odd_documents, documents(spark, new.items())).collect()
    }
    old = dict(EDGE_CASE_ROWS)
    assert actual.pop(8) in [
        reference_diff(text, None) for doc_id, text in EDGE_CASE_ROWS if doc_id == 8
    ]
    assert actual == {
        key: reference_diff(old.get(key), new.get(key))
        for key in (old.keys() | new) - {None, 8}
    }
    assert diff_versions(no_documents, no_documents).isEmpty()

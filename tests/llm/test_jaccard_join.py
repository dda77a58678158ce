"""Tests that the Jaccard join finds the same links and duplicate classes as a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_rows,
    make_documents_df,
    split_words,
)
from wardlight.llm.jaccard_join import jaccard_join
from wardlight.llm.minhash import SimilarityConfig, exact_jaccard, prune_candidate_pairs
from wardlight.llm.queries import near_duplicate_classes


def brute_force_jaccard_join(rows):
    """Return a Counter of (doc_id, class_id, n_links) tuples computed by comparing all pairs of rows."""
    shingles = []
    for _, text in rows:
        words = split_words(text)
        shingles.append(
            set(zip(*(words[start:] for start in range(5))))
            or {tuple(words) or text or ""}
        )
    classes = [{i} for i in range(len(rows))]
    n_links = Counter()
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if 5 * overlap >= 4 * (len(shingles[a]) + len(shingles[b]) - overlap):
            n_links.update([a, b])
            for member in (merged := classes[a] | classes[b]):
                classes[member] = merged
    ids = [
        [rows[member][0] for member in members if rows[member][0] is not None]
        for members in classes
    ]
    return Counter(
        (doc_id, min(ids[i], default=None), n_links[i])
        for i, (doc_id, _) in enumerate(rows)
    )


def run_jaccard_join(docs):
    return Counter(
        map(tuple, jaccard_join(docs).select("doc_id", "class_id", "n_links").collect())
    )


def apply_random_edits(text, seed, n_edits):
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def test_link_counts_are_exact_across_tiles_for_large_near_duplicate_group(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("wardlight.llm.jaccard_join.BLOCK_NODES", 16)
    near_duplicates = [
        apply_random_edits(generate_text("hot", 150), seed, seed % 4)
        for seed in range(120)
    ]
    chain_words = generate_text("chain", 200).split()
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 40, 8)]
    rows = list(
        enumerate(
            [
                *near_duplicates,
                *near_duplicates[:30],
                *chain,
                *(generate_text(seed, 50) for seed in range(100)),
            ]
        )
    )
    expected = brute_force_jaccard_join(rows)
    assert len({n_links for *_, n_links in expected}) > 10
    assert run_jaccard_join(documents(spark, rows)) == expected


def test_cross_block_links_are_preserved_without_link_counting(spark, monkeypatch):
    monkeypatch.setattr("wardlight.llm.jaccard_join.BLOCK_NODES", 8)
    near_duplicates = [
        apply_random_edits(generate_text("hot", 300), seed, 2 + seed % 5)
        for seed in range(60)
    ]
    # Each outlier is similar to its source text and to almost no other.
    outliers = [
        apply_random_edits(text, 100 + seed, 6)
        for seed, text in enumerate(near_duplicates)
    ]
    rows = list(enumerate([*outliers, *near_duplicates, *near_duplicates[:5]]))
    expected = {
        doc_id: class_id for doc_id, class_id, _ in brute_force_jaccard_join(rows)
    }
    assert 1 < len(set(expected.values())) < 40
    joined_df = jaccard_join(documents(spark, rows), count_links=False)
    assert dict(joined_df.select("doc_id", "class_id").collect()) == expected


def test_handles_edge_case_rows_and_threshold_boundary(spark, no_documents):
    words = [f"w{i}" for i in range(104)]
    at_threshold = [(20, " ".join(words)), (21, " ".join(words[:84]).upper())]
    below_threshold = [(22, " ".join(words[::-1])), (23, " ".join(words[::-1][:83]))]
    short_texts = [
        (24, "Two words"),
        (25, "two, words!"),
        (26, "two other words"),
        (27, "!?"),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        (None, apply_random_edits(LONG_TEXT, 0, 900)),
        *at_threshold,
        *below_threshold,
        *short_texts,
    ]
    expected = brute_force_jaccard_join(rows)
    assert {
        (21, 20, 1),
        (23, 23, 0),
        (25, 24, 1),
        (27, 27, 0),
        (None, 6, 1),
        (None, 1, 2),
        (7, 7, 2),
    } <= set(expected)
    assert run_jaccard_join(make_documents_df(spark, rows)) == expected
    assert not run_jaccard_join(no_documents)


def test_matches_brute_force_on_sample_documents(spark, tiny):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows(tiny, "documents")]
    assert Counter(
        map(tuple, near_duplicate_classes(spark, tiny).collect())
    ) == brute_force_jaccard_join(rows)


def test_posterior_matches_numerically_integrated_likelihood():
    grid = (np.arange(100_000) + 0.5) / 100_000
    for n_matches, n_compared in [(20, 32), (26, 32), (32, 32), (110, 160)]:
        likelihood = grid**n_matches * (1 - grid) ** (n_compared - n_matches)
        integral = likelihood[grid >= 0.8].sum() / likelihood.sum()
        assert SimilarityConfig().chance_of_being_alike(
            n_matches, n_compared
        ) == pytest.approx(integral, rel=1e-4)


@pytest.mark.parametrize("common, survivors", [(80, range(2000, 2001)), (45, range(3))])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(common, survivors):
    config = SimilarityConfig()
    n_exclusive = (100 - common) // 2
    unions = np.random.default_rng(common).integers(
        2**64, size=(2000, 100), dtype=np.uint64
    )
    shingles = [*unions[:, : common + n_exclusive], *unions[:, n_exclusive:]]
    left = np.arange(2000)
    right = np.arange(2000, 4000)
    assert (exact_jaccard(shingles, left, right) == common / 100).all()
    assert (
        len(
            prune_candidate_pairs(
                config.signatures(shingles), left, right, config.looks()
            )[0]
        )
        in survivors
    )


def test_rejects_lsh_bands_with_insufficient_recall():
    with pytest.raises(ValueError, match="would miss pairs"):
        SimilarityConfig(threshold=0.5)
    assert SimilarityConfig(threshold=0.5, bands=80, band_values=2).n_values == 160

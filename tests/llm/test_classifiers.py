"""Tests for the quality and toxicity classifiers. The low-quality and toxic examples are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    assert_edge_case_rows_preserved,
    documents,
    labels,
    generate_text,
    read_sample_rows,
)
from tests.support import append_input_rows, pairwise_auc, get_physical_plan
from wardlight.llm import quality, queries
from wardlight.llm.quality import (
    FourierFeatures,
    extract_statistics,
    fit_quality,
    isotonic_curve,
    text_statistics,
)
from wardlight.llm.toxicity import N_SLOTS, FtrlParams, features, fit_toxicity
from wardlight.session import materialise


def scores_by_id(scored_df):
    return scored_df.toArrow().sort_by("doc_id")["score"].to_numpy()


def test_text_statistics_match_hand_computed_values():
    actual = [
        dict(zip(quality.STATISTICS, row))
        for row in text_statistics(["Go go go go\n7!", ""])
    ]
    char_counts = {
        "letter": 7,
        "capital": 1,
        "digit": 1,
        "space": 3,
        "line_break": 1,
        "emphasis": 1,
    }
    assert actual[0] == pytest.approx(
        {
            f"{kind}_share": char_counts.get(kind, 0) / 14
            for kind in quality.CHARACTER_KINDS
        }
        | {
            "log_words": np.log(6),
            "log_word_length": np.log(2.8),
            "repeated_trigram_share": 0.2,
        }
        | dict.fromkeys(
            ["top_word_share", "doubled_word_share", "repeated_word_share"], 0.6
        )
    )
    assert not any(actual[1].values())


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    mapped = FourierFeatures.draw(np.full(3, 2.0), 20_000, seed=1)(points)[:, 1:]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8)
    assert np.abs(mapped @ mapped.T - kernel).max() < 0.03


def test_normal_equations_summed_across_partitions_give_ridge_solution(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(300, 2))
    targets = rng.integers(2, size=300)
    table = pa.table(
        {
            "statistics": list(points),
            "label": targets,
            "fold": np.arange(300) % quality.N_FOLDS,
        }
    )
    feature_map = FourierFeatures.draw(np.ones(2), 12, seed=3)
    equations = quality.normal_equations(
        spark.createDataFrame(table).repartition(5), feature_map
    ).sum(axis=0)
    padded = np.vstack([feature_map(points), np.sqrt(0.5) * np.eye(13)])
    assert quality.solve_ridge(equations, 0.5) == pytest.approx(
        np.linalg.lstsq(padded, np.r_[targets, [0] * 13])[0]
    )


def test_calibration_curve_matches_isotonic_regression():
    rng = np.random.default_rng(4)
    counts = rng.integers(1, 9, size=30)
    positives = rng.binomial(counts, np.linspace(0, 1, 30))

    def positive_rate(first, last):
        return positives[first : last + 1].sum() / counts[first : last + 1].sum()

    expected = [
        max(min(positive_rate(a, b) for b in range(i, 30)) for a in range(i + 1))
        for i in range(30)
    ]
    assert isotonic_curve(np.arange(30), counts, positives)[1] == pytest.approx(
        expected
    )


def test_quality_model_learns_non_monotonic_relationship_and_is_calibrated(spark):
    def make_text(doc_id):
        clean = generate_text(doc_id, 60)
        return [clean, clean, " ".join(clean[:200]), clean.replace(" ", "")][doc_id % 4]

    is_good = np.arange(1600) % 4 < 2
    noisy_labels = is_good ^ (np.random.default_rng(5).random(1600) < 0.1)
    stats_df = materialise(
        extract_statistics(documents(spark, map(make_text, range(1600))))
    )
    model = fit_quality(
        stats_df, labels(spark, enumerate(noisy_labels[:1200].astype(int).tolist()))
    )
    held_out_scores = scores_by_id(model.score(stats_df))[1200:]
    assert ((held_out_scores >= 0.5) == is_good[1200:]).mean() > 0.98
    assert held_out_scores[is_good[1200:]].mean() == pytest.approx(0.9, abs=0.04)


def test_ftrl_matches_per_coordinate_reference_update():
    ftrl = FtrlParams(alpha=2, beta=0.5, l1=0.05, l2=0.1)
    texts = [generate_text(i, 12, "a bo") for i in range(40)]
    state = np.zeros((2, N_SLOTS), np.float32)
    z = {}
    n = {}
    ftrl.learn(state, texts, [i % 2 for i in range(40)])

    def compute_weight(slot):
        if abs(z.setdefault(slot, 0.0)) <= ftrl.l1:
            return 0.0
        return (np.sign(z[slot]) * ftrl.l1 - z[slot]) / (
            (ftrl.beta + n[slot] ** 0.5) / ftrl.alpha + ftrl.l2
        )

    for i, text in enumerate(texts):
        active = [
            (slot, float(value), compute_weight(slot))
            for _, slot, value in zip(*features([text]))
        ]
        error = 1 / (1 + np.exp(-sum(value * w for _, value, w in active))) - i % 2
        for slot, value, w in active:
            prev_n = n.get(slot, 0.0)
            n[slot] = prev_n + (error * value) ** 2
            z[slot] += error * value - (n[slot] ** 0.5 - prev_n**0.5) / ftrl.alpha * w
    assert state[0, list(z)] == pytest.approx(list(z.values()), abs=1e-4)


def test_sharded_training_learns_toxic_words_and_skip_grams_with_sparse_weights(spark):
    def make_text(doc_id):
        filler = f"w{random.Random(doc_id).random():.6f}".replace(".", "")
        phrases = ["grobble snarfy", f"you {filler} toad", f"toad {filler} you", ""]
        return f"{generate_text(doc_id, 8)} {phrases[doc_id % 4]} {generate_text(-doc_id, 8)}"

    docs = documents(spark, map(make_text, range(4000)))
    is_toxic = np.arange(4000) % 4 < 2
    train_labels = labels(spark, enumerate(is_toxic[:3600].astype(int).tolist()))
    model = fit_toxicity(
        docs, train_labels, FtrlParams(max_examples=3000, shard_examples=1000)
    )
    assert ((scores_by_id(model.score(docs)) >= 0.5) == is_toxic)[3600:].mean() > 0.98
    assert len(model.slots) < 1000 and "Exchange" not in get_physical_plan(
        model.keep_harmless(docs, 0.5)
    )


def test_detects_toxic_stem_with_unseen_suffix(spark):
    def make_text(doc_id):
        stem = "grobbel" if doc_id % 4 == 0 else "plimsor"
        return (
            f"{generate_text(doc_id, 10)} {stem}{doc_id} {generate_text(-doc_id, 10)}"
        )

    docs = documents(spark, map(make_text, range(1000)))
    is_toxic = np.arange(1000) % 4 == 0
    model = fit_toxicity(
        docs, labels(spark, enumerate(is_toxic[:800].astype(int).tolist()))
    )
    assert ((scores_by_id(model.score(docs)) >= 0.5) == is_toxic)[800:].all()


def quality_scores(rows, known):
    stats_df = materialise(extract_statistics(rows))
    return fit_quality(stats_df, known, n_features=16).score(stats_df).collect()


def toxicity_scores(rows, known):
    return fit_toxicity(rows, known, FtrlParams(epochs=1)).score(rows).collect()


@pytest.mark.parametrize(
    "score, without_labels", [(quality_scores, 0.5), (toxicity_scores, 0.0)]
)
def test_handles_edge_case_and_empty_documents_and_labels(
    spark, odd_documents, no_documents, score, without_labels
):
    edge_case_labels = labels(
        spark,
        [(1, 0), (2, 0), (6, 0), (7, 0), (7, 1), (8, None), (None, 1), (3, 5), (99, 1)],
    )
    rows = score(odd_documents, edge_case_labels)
    assert_edge_case_rows_preserved(rows)
    assert all(0 <= row.score <= 1 for row in rows)
    assert len({row.score for row in rows if row.doc_id in (1, 2)}) == 1
    assert {row.score for row in score(odd_documents, labels(spark, []))} == {
        without_labels
    }
    assert score(no_documents, edge_case_labels) == []


@pytest.mark.parametrize(
    "query, kind, modulus, remainder, threshold, least_auc",
    [
        (queries.quality_scores, "quality", 3, 1, 0.5, 0.97),
        (queries.toxicity_scores, "toxic", 4, 2, 0.3, 0.8),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, small, data, query, kind, modulus, remainder, threshold, least_auc
):
    result = query(spark, small).toArrow().sort_by("doc_id").to_pandas()
    assert result.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % modulus == remainder for doc_id in result.doc_id
    ]
    assert (result.predicted == (result.score >= threshold)).all()
    labels_pdf = pq.read_table(f"{small}/labels.parquet").to_pandas()
    held_out_pdf = result[result.held_out].merge(labels_pdf)
    assert (
        pairwise_auc(held_out_pdf[kind].to_numpy(), held_out_pdf.score.to_numpy())
        > least_auc
    )

    labels_pdf.loc[labels_pdf.doc_id.isin(held_out_pdf.doc_id), kind] ^= 1
    append_input_rows(data, "labels", pa.Table.from_pandas(labels_pdf))
    append_input_rows(
        data,
        "documents",
        pa.Table.from_pylist(read_sample_rows(small, "documents")[::-1]),
    )
    assert scores_by_id(query(spark, data)) == pytest.approx(
        result.score.to_numpy(), abs=1e-6
    )

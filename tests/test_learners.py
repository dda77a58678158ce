"""Tests for the candidate models: correctness, held-out quality, tree constraints and distributed training."""

import gc
import os
import pickle
from dataclasses import replace

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor

from tests.support import (
    append_input_rows,
    copy_model_tables,
    encounter,
    make_message,
    pairwise_auc,
    run_sql,
    collect_sorted_tuples,
    make_vectors_df,
)
from wardlight.fields import FEATURES
from wardlight.functions.arrow import gc_freeze_libraries
from wardlight.learning import boosting
from wardlight.learning.candidates import CANDIDATES, DEPTHWISE_PARAMS, LEAFWISE_PARAMS
from wardlight.learning.histogram_trees import Bins, Block, fit_trees
from wardlight.plans import models, streams, training
from wardlight.plans.training_sql import TRAINING_MATRIX
from wardlight.session import materialise


def to_pandas_by_row_no(table):
    return table.to_pandas().set_index("row_no").sort_index()


def fit_reference_logistic(matrix):
    """Fit L2-regularised logistic regression in memory. Return the weights (intercept last) and probabilities."""
    features = matrix[list(FEATURES)].to_numpy()
    labels = matrix.readmitted.to_numpy()
    stddevs = np.where(np.ptp(features, axis=0) > 0, features.std(axis=0), 1)
    design = np.c_[(features - features.mean(axis=0)) / stddevs, np.ones(len(features))]
    weights = np.zeros(len(FEATURES) + 1)
    penalty = np.diag([1.0] * len(FEATURES) + [0.0])
    for _ in range(30):
        predicted = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T * (predicted * (1 - predicted)) @ design + penalty
        weights -= np.linalg.solve(
            hessian, design.T @ (predicted - labels) + penalty @ weights
        )
    return weights, predicted


def test_odds_ratios_match_reference_logistic_regression(spark, small):
    weights, _ = fit_reference_logistic(
        to_pandas_by_row_no(run_sql(small, TRAINING_MATRIX))
    )
    expected = dict(zip([*FEATURES, "intercept"], np.exp(weights)))
    assert dict(training.logistic_odds_ratios(spark, small).collect()) == pytest.approx(
        expected, rel=1e-6
    )


def test_single_class_input_yields_no_odds_ratios_or_neighbours(spark, tiny, data):
    copy_model_tables(data, tiny)
    append_input_rows(
        data,
        "encounter_history",
        [encounter(row_no=n, readmitted="NO") for n in range(3)],
    )
    assert training.logistic_odds_ratios(spark, data).isEmpty()
    assert training.minority_neighbours(spark, data).isEmpty()


def test_stream_scoring_uses_training_scaling_and_encoding(spark, tiny, data):
    overrides = [{"time_in_hospital": n, "race": "AB"[n % 2]} for n in range(12)]
    labels = ["NO"] * 5 + ["<30", "NO"] + ["<30"] * 5
    copy_model_tables(data, tiny)
    history = [
        encounter(row_no=n, readmitted=labels[n], **overrides[n]) for n in range(12)
    ]
    append_input_rows(data, "encounter_history", history)
    messages = [
        make_message(0, **overrides[0]),
        make_message(1, **overrides[11]),
        make_message(2, race="C"),
    ]
    append_input_rows(
        data,
        "encounter_messages",
        [*messages, make_message(3, discharge_disposition_id=11)],
    )

    _, predicted = fit_reference_logistic(
        to_pandas_by_row_no(run_sql(data, TRAINING_MATRIX))
    )
    assert collect_sorted_tuples(streams.deploy_and_score_stream(spark, data)) == [
        (0, pytest.approx(predicted[0]), 0, "ok"),
        (1, pytest.approx(predicted[11]), 1, "ok"),
        (2, -1, -1, "unseen_category"),
    ]


def fit_boosted_model(spark, settings, features, labels, n_tasks=2):
    train_df = make_vectors_df(
        spark, features, row_no=np.arange(len(features)), readmitted=np.int32(labels)
    )
    return boosting.boost(settings, materialise(train_df.repartition(n_tasks)))


def predict_probabilities(spark, model, features):
    predictions_df = model.predict(
        make_vectors_df(spark, features, id=np.arange(len(features)))
    )
    return predictions_df.toArrow().sort_by("id")["proba_1"].to_numpy()


def tree_depth(splits):
    depths = [0]
    for leaf, _, _ in splits:
        depths[leaf] += 1
        depths.append(depths[leaf])
    return max(depths)


def fit_reference_booster(settings, features, labels, base_log_odds):
    """Fit gradient-boosted trees in memory with sequential exact greedy splits. Return the probabilities."""
    log_odds = np.full(len(labels), base_log_odds)
    for _ in range(settings.n_trees):
        predicted = 1 / (1 + np.exp(-log_odds))
        gradient, hessian = predicted - labels, predicted * (1 - predicted)

        def score(rows):
            return gradient[rows].sum() ** 2 / (hessian[rows].sum() + 1)

        def find_best_split(rows, depth):
            candidate_splits = [(0, None, None)]
            for column in features.T if depth < settings.most_depth else ():
                for threshold in np.unique(column[rows]):
                    left = rows[column[rows] <= threshold]
                    right = rows[column[rows] > threshold]
                    if min(hessian[left].sum(), hessian[right].sum()) >= 1:
                        candidate_splits.append(
                            (score(left) + score(right) - score(rows), left, right)
                        )
            return *max(candidate_splits, key=lambda split: split[0]), rows, depth

        leaves = [find_best_split(np.arange(len(labels)), 0)]
        while len(leaves) < settings.most_leaves and leaves[-1][0] > 1e-6:
            _, left, right, _, depth = leaves.pop()
            leaves = sorted(
                [
                    *leaves,
                    find_best_split(left, depth + 1),
                    find_best_split(right, depth + 1),
                ],
                key=lambda leaf: leaf[0],
            )
        for *_, rows, _ in leaves:
            log_odds[rows] -= 0.1 * gradient[rows].sum() / (hessian[rows].sum() + 1)
    return 1 / (1 + np.exp(-log_odds))


@pytest.mark.parametrize("n_tasks", [1, 4])
@pytest.mark.parametrize(
    "settings", [LEAFWISE_PARAMS, DEPTHWISE_PARAMS], ids=["leafwise", "depthwise"]
)
def test_boosting_matches_sequential_reference(spark, monkeypatch, settings, n_tasks):
    monkeypatch.setattr(boosting, "LEAST_ROWS_PER_TASK", 100)
    rng = np.random.default_rng(6)
    features = (
        np.c_[
            rng.integers(12, size=(2000, 3)),
            rng.choice(3, size=2000, p=[0.1, 0.8, 0.1]),
        ]
        * 1.0
    )
    labels = rng.random(2000) < 0.1 + 0.5 * (features[:, 3] == 2) + 0.3 * (
        features[:, 0] > features[:, 1]
    )
    unsampled_settings = replace(settings, n_trees=10, feature_share=1.0, row_share=1.0)
    model = fit_boosted_model(spark, unsampled_settings, features, labels, n_tasks)
    assert predict_probabilities(spark, model, features) == pytest.approx(
        fit_reference_booster(unsampled_settings, features, labels, model.base)
    )


def test_subsampled_trees_are_independent_of_partitioning(spark, monkeypatch):
    # Five tasks with a fan-in of two force an intermediate aggregation step.
    monkeypatch.setattr(boosting, "_FAN_IN", 2)
    monkeypatch.setattr(boosting, "LEAST_ROWS_PER_TASK", 100)
    features = np.random.default_rng(8).normal(size=(1500, 5))
    settings = replace(DEPTHWISE_PARAMS, n_trees=2, most_depth=3)
    single_task_model, multi_task_model = (
        fit_boosted_model(spark, settings, features, features.sum(axis=1) > 1, n_tasks)
        for n_tasks in (1, 5)
    )
    assert single_task_model == multi_task_model


def test_boosting_isolates_rare_category_between_common_codes(spark):
    codes = np.random.default_rng(9).choice(
        [0.0, 1.0, 3.0, 4.0], size=100_000, p=[0.03, 0.9, 0.05, 0.02]
    )
    codes[:30] = 2
    labels = (codes == 2) | (np.arange(100_000) % 8 == 0)
    model = fit_boosted_model(
        spark, replace(DEPTHWISE_PARAMS, n_trees=30), codes[:, None], labels
    )
    proba_below, proba_rare, proba_above = predict_probabilities(
        spark, model, np.array([[1.0], [2.0], [3.0]])
    )
    assert proba_rare > 0.5 and max(proba_below, proba_above) < 0.2


def test_bins_are_exact_for_low_cardinality_and_quantile_based_otherwise(spark):
    high_cardinality = np.r_[np.arange(2560.0), np.full(5000, 99.0)]
    low_cardinality = np.r_[np.arange(256.0), np.zeros(7304)]
    quantile_edges, exact_edges = boosting.compute_bins(
        make_vectors_df(spark, np.c_[high_cardinality, low_cardinality]),
        len(high_cardinality),
    ).edges
    assert exact_edges == list(range(256))
    assert (
        quantile_edges[-1] == 2559
        and len(quantile_edges) > 250
        and max(np.diff(quantile_edges)) <= 20
    )


@pytest.mark.parametrize(
    "settings", [LEAFWISE_PARAMS, DEPTHWISE_PARAMS], ids=["leafwise", "depthwise"]
)
def test_boosting_learns_rare_interaction_within_tree_constraints(spark, settings):
    rng = np.random.default_rng(7)
    features = np.c_[rng.normal(size=(9000, 9)), np.zeros(9000)]
    true_labels = features[:, 0] * features[:, 1] > 1.7
    noisy_labels = true_labels ^ (rng.random(9000) < 0.01)
    model = fit_boosted_model(spark, settings, features[:6000], noisy_labels[:6000])

    assert len(model.trees) == 100
    for splits, leaf_values in model.trees:
        assert (
            len(leaf_values) <= settings.most_leaves
            and tree_depth(splits) <= settings.most_depth
        )
        assert len({feature for _, feature, _ in splits}) <= 10 * settings.feature_share
    predicted = predict_probabilities(spark, model, features)
    assert abs(predicted[:6000].mean() - noisy_labels[:6000].mean()) < 0.005
    assert pairwise_auc(true_labels[6000:], predicted[6000:]) > 0.99


def test_boosting_stops_early_without_improvement(spark):
    model = fit_boosted_model(spark, LEAFWISE_PARAMS, np.ones((200, 3)), [0, 1] * 100)
    assert len(model.trees) < 50
    assert predict_probabilities(spark, model, np.ones((1, 3))) == pytest.approx(
        [0.5], abs=0.02
    )


def test_boosting_reuses_and_unpersists_cached_blocks(spark, monkeypatch):
    monkeypatch.setattr(boosting, "LEAST_ROWS_PER_TASK", 100)
    monkeypatch.setattr(boosting, "_TREES_PER_CHECKPOINT", 8)
    materialised_dfs = []
    monkeypatch.setattr(
        boosting,
        "materialise",
        lambda df: materialised_dfs.append(df) or materialise(df),
    )
    rng = np.random.default_rng(10)
    features = rng.normal(size=(900, 4)) * (rng.random((900, 4)) < [1, 0.2, 0.1, 0])
    settings = replace(DEPTHWISE_PARAMS, n_trees=9, most_depth=2)
    labels = features.sum(axis=1) > 0.5
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())

    single_task_model = fit_boosted_model(spark, settings, features, labels, n_tasks=1)
    n_materialised = len(materialised_dfs)
    assert (
        fit_boosted_model(spark, settings, features, labels, n_tasks=3)
        == single_task_model
    )
    assert len(materialised_dfs) == 2 * n_materialised
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_batched_value_ranking_yields_exact_quantiles(spark, monkeypatch):
    monkeypatch.setattr(boosting, "_ROWS_PER_SLICE", 500)
    rng = np.random.default_rng(11)
    features = np.c_[
        rng.normal(size=4000) * (rng.random(4000) < 0.6), rng.integers(40, size=4000)
    ]
    vectors_df = make_vectors_df(spark, features).repartition(3)
    values, counts = np.unique(features[:, 0], return_counts=True)
    cumulative_weights = np.minimum(counts, 16).cumsum()
    upper_edge_by_bin = dict(
        zip((cumulative_weights - 1) * 256 // cumulative_weights[-1], values)
    )
    assert boosting.compute_bins(vectors_df, 4000).edges == [
        list(upper_edge_by_bin.values()),
        list(range(40)),
    ]
    assert 2 < boosting._cumulative_value_weights(vectors_df, 16).count() < 30


@pytest.fixture
def fetched_sums(monkeypatch):
    """Allow small inputs to span many tasks and record the aggregates collected to the driver on each pass."""
    collected, original_collect = [], RDD.collect
    monkeypatch.setattr(boosting, "LEAST_ROWS_PER_TASK", 100)
    monkeypatch.setattr(
        RDD,
        "collect",
        lambda rdd: collected.append(original_collect(rdd)) or collected[-1],
    )
    return collected


def test_task_histograms_are_merged_before_collect(spark, fetched_sums):
    features = np.random.default_rng(12).normal(size=(1500, 3))
    settings = replace(LEAFWISE_PARAMS, n_trees=1, most_leaves=4)
    labels = features.sum(axis=1) > 0
    model = fit_boosted_model(spark, settings, features, labels, n_tasks=12)
    assert {len(sums) for sums in fetched_sums} == {1}
    assert model == fit_boosted_model(spark, settings, features, labels, n_tasks=1)


def test_empty_histogram_bins_are_not_collected(spark, fetched_sums):
    values = np.arange(2560.0) % 256
    labels = np.random.default_rng(13).random(2560) < values / 256
    fit_boosted_model(
        spark, replace(DEPTHWISE_PARAMS, n_trees=1), values[:, None], labels
    )
    assert len(fetched_sums) == DEPTHWISE_PARAMS.most_depth
    # With a single feature, each bin belongs to one leaf, so a pass fills at most one histogram across all leaves.
    assert (
        max(
            len(pickle.dumps(partial_sum))
            for sums in fetched_sums
            for partial_sum in sums
        )
        < 256 * 16 + 1000
    )


def test_tasks_per_pass_are_capped_at_core_count(spark, monkeypatch, fetched_sums):
    monkeypatch.setattr(boosting, "cores", lambda _: 3)
    features = np.random.default_rng(14).normal(size=(2400, 3))
    settings = replace(DEPTHWISE_PARAMS, n_trees=1, most_depth=2)
    labels = features.sum(axis=1) > 0
    model = fit_boosted_model(spark, settings, features, labels, n_tasks=18)
    assert {len(sums) for sums in fetched_sums} == {3}
    assert model == fit_boosted_model(spark, settings, features, labels, n_tasks=1)


def test_random_forest_caches_node_ids_without_changing_trees(spark):
    features = np.random.default_rng(15).normal(size=(200, 4))
    train_df = materialise(
        make_vectors_df(
            spark, features, readmitted=np.int32(features.sum(axis=1) > 0)
        ).repartition(2)
    )
    model = CANDIDATES["random_forest"].fit(train_df).model
    reference_model = RandomForestRegressor(
        numTrees=50,
        maxDepth=10,
        minInstancesPerNode=5,
        featureSubsetStrategy="sqrt",
        seed=42,
    ).fit(
        train_df.select(array_to_vector("vector"), "readmitted").toDF(
            "features", "label"
        )
    )
    assert model.getCacheNodeIds()
    assert (
        model.toDebugString.splitlines()[1:]
        == reference_model.toDebugString.splitlines()[1:]
    )


def test_deep_tree_needs_fewer_passes_than_its_depth(spark, fetched_sums):
    features = (
        np.random.default_rng(16).random((4000, 10)) < np.geomspace(0.3, 0.02, 10)
    ) * 1.0
    settings = replace(LEAFWISE_PARAMS, n_trees=1)
    labels = features.any(axis=1)
    model = fit_boosted_model(spark, settings, features, labels)
    ((splits, _),) = model.trees
    assert len(fetched_sums) <= 2 / 3 * tree_depth(splits)
    assert model == fit_boosted_model(spark, settings, features, labels, n_tasks=1)


@pytest.mark.parametrize(
    "settings",
    [LEAFWISE_PARAMS, DEPTHWISE_PARAMS, replace(LEAFWISE_PARAMS, most_leaves=256)],
)
@pytest.mark.parametrize("is_misleading", [False, True])
def test_speculative_splits_do_not_change_trees(settings, is_misleading):
    rng = np.random.default_rng(17)
    bins = Bins([range(20)] * 5)
    columns = rng.integers(20, size=(5, 6000), dtype=np.uint8)
    sampling_keys = rng.integers(2**32, size=6000, dtype="u4")
    labels = np.uint8(rng.random(6000) < columns[:3].mean(axis=0) / 20)

    def make_histogram_fn(labels, step=1):
        block = Block.of(columns[:, ::step], labels[::step], sampling_keys[::step], 0.0)
        return lambda request: block.tally(bins.widths, request) * step

    five_tree_settings = replace(settings, n_trees=5)
    estimate_histograms = make_histogram_fn(
        rng.permutation(labels) if is_misleading else labels, 3
    )
    assert fit_trees(
        five_tree_settings, bins, make_histogram_fn(labels), estimate_histograms
    ) == fit_trees(five_tree_settings, bins, make_histogram_fn(labels))


def test_gc_freeze_runs_once_per_worker(monkeypatch):
    freeze_calls = []
    monkeypatch.setattr(os, "environ", dict(os.environ))
    monkeypatch.setattr(gc, "freeze", lambda: freeze_calls.append(True))
    gc_freeze_libraries()
    gc_freeze_libraries()
    assert freeze_calls == [True]

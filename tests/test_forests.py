"""Tests that scoring with pretrained forests of various sizes matches a reference tree traversal."""

import random

import pytest

from tests.support import append_input_rows, encounter, make_input_df, make_message
from wardlight.fields import CATEGORICAL_FEATURES, COUNT_FEATURES
from wardlight.functions.diagnosis import DiagnosisGroups
from wardlight.operators.cleaning import clean_for_scoring
from wardlight.operators.scoring import Forest
from wardlight.plans.inputs import read_message_stream
from wardlight.sources.stored import BatchTable
from wardlight.streaming.encounters import score_stream_to_table
from wardlight.streaming.runner import StreamRun

CATEGORIES = [
    "No",
    "Up",
    "Down",
    "White",
    "Female",
    "[50-60)",
    "circulatory",
    "endocrine",
    "supplemental",
]


def random_forest(n_trees, depth, leaf_chance):
    rng, nodes = random.Random(depth), {}
    queue = [(tree_no, 1) for tree_no in range(n_trees)]
    for tree_no, node_no in queue:
        is_leaf = node_no >= 2 ** depth or rng.random() < leaf_chance
        nodes[tree_no, node_no] = {
            "tree_no": tree_no,
            "node_no": node_no,
            "is_leaf": is_leaf,
            "feature": "" if is_leaf else rng.choice([*COUNT_FEATURES, "insulin"]),
            "threshold": rng.randrange(5) / 2,
            "leaf_proba": rng.randrange(1025) / 1024,
        }
        queue += [] if is_leaf else [(tree_no, 2 * node_no), (tree_no, 2 * node_no + 1)]
    return nodes


def reference_forest_predict(nodes, n_trees, features):
    if features["insulin"] not in CATEGORIES:
        return -1
    features = features | {"insulin": CATEGORIES.index(features["insulin"])}
    total = 0
    for tree_no in range(n_trees):
        node = nodes[tree_no, 1]
        while not node["is_leaf"]:
            node = nodes[
                tree_no,
                2 * node["node_no"] + (features[node["feature"]] > node["threshold"]),
            ]
        total += node["leaf_proba"]
    return total / n_trees


@pytest.mark.parametrize(
    "n_trees, depth, leaf_chance", [(50, 10, 0), (300, 7, 0.2), (7, 5, 0.2)]
)
def test_batch_and_streaming_scores_match_reference(
    spark, data, work, n_trees, depth, leaf_chance
):
    nodes = random_forest(n_trees, depth, leaf_chance)
    rng = random.Random(1)
    encoder_rows = [
        {"feature": name, "categories": CATEGORIES} for name in CATEGORICAL_FEATURES
    ]
    forest = Forest.from_tables(
        make_input_df(spark, "model_encoder", encoder_rows),
        make_input_df(spark, "model_nodes", nodes.values()),
    )
    feature_rows = [
        {name: rng.randrange(4) for name in COUNT_FEATURES}
        | {"insulin": rng.choice(["No", "Up", "Down", "?"])}
        for _ in range(200)
    ]
    expected = {
        i: reference_forest_predict(nodes, n_trees, features)
        for i, features in enumerate(feature_rows)
    }

    feed_df = make_input_df(
        spark,
        "encounter_feed",
        [encounter(row_no=i, **features) for i, features in enumerate(feature_rows)],
    )
    scored_df = forest.score(
        clean_for_scoring(feed_df.repartition(2), DiagnosisGroups(), ["row_no"])
    )
    assert dict(scored_df.select("row_no", "proba_1").collect()) == expected

    append_input_rows(
        data,
        "encounter_messages",
        [make_message(i, **features) for i, features in enumerate(feature_rows)],
    )
    table = BatchTable(spark, f"{work}/scores", "message_id bigint, proba_1 double")
    run = StreamRun(f"{work}/progress")
    assert (
        dict(
            score_stream_to_table(
                read_message_stream(spark, data), DiagnosisGroups(), forest, table, run
            ).collect()
        )
        == expected
    )

"""Batch and streaming scoring of cleaned encounters, executed entirely in the JVM."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    avg,
    col,
    count,
    forall,
    isnotnull,
    lit,
    sequence,
    when,
)

from wardlight.fields import CATEGORICAL_FEATURES, FEATURES
from wardlight.functions.literals import array_literal, literal, lookup_expr
from wardlight.sources.tables import collect_bounded, read_table

# A readmission is predicted when its probability is strictly above this threshold.
DECISION_THRESHOLD = 0.5
# Sentinel value for the prediction and both probabilities of a row that could not be scored.
FAILED_PREDICTION = -1

# Forests with up to this many nodes are compiled to CASE expressions. Larger ones use array-based traversal.
MAX_COMPILED_NODES = 4_000


class Model(Protocol):
    """Interface for models that score cleaned encounters."""

    def score(self, cleaned_df: DataFrame) -> DataFrame:
        """Add ``prediction``, ``proba_0``, ``proba_1`` and ``score_status`` to every row."""


def with_score_columns(
    df: DataFrame, passthrough_cols: Sequence[str], probability_expr: str
) -> DataFrame:
    """Derive the score columns from a readmission probability, where null indicates an unseen category."""
    return df.selectExpr(
        *passthrough_cols, f"{probability_expr} AS _probability"
    ).selectExpr(
        *passthrough_cols,
        f"coalesce(int(_probability > {DECISION_THRESHOLD}), {FAILED_PREDICTION}) AS prediction",
        f"coalesce(1 - _probability, {FAILED_PREDICTION}) AS proba_0",
        f"coalesce(_probability, {FAILED_PREDICTION}) AS proba_1",
        "IF(_probability IS NULL, 'unseen_category', 'ok') AS score_status",
    )


@dataclass(frozen=True)
class Forest:
    """An externally trained decision forest, loaded from an encoder table and a node table.

    ``nodes`` is keyed by tree and node number. The root is 1, and node n branches to 2n for values at or
    below its threshold, otherwise to 2n + 1. Each category is encoded as its index in ``categories``.
    """

    categories: Mapping[str, Sequence[str]]
    nodes: Mapping[tuple[int, int], Row]

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Forest":
        """Load the model from the ``model_encoder`` and ``model_nodes`` tables in ``model_dir``."""
        return cls.from_tables(
            *(
                read_table(spark, model_dir, name)
                for name in ("model_encoder", "model_nodes")
            )
        )

    @classmethod
    def from_tables(cls, encoder: DataFrame, nodes: DataFrame) -> "Forest":
        """Build and validate the model, so that an incomplete one fails before any row is scored."""
        encoder_rows = collect_bounded(
            encoder, len(CATEGORICAL_FEATURES), "encoded features"
        )
        categories = {row.feature: row.categories for row in encoder_rows}
        if set(categories) != set(CATEGORICAL_FEATURES):
            raise ValueError("the encoder must list every categorical feature once")

        node_rows = nodes.collect()
        nodes_by_key = {(row.tree_no, row.node_no): row for row in node_rows}
        split_nodes = [row for row in node_rows if not row.is_leaf]
        child_keys = {
            (row.tree_no, 2 * row.node_no + offset)
            for row in split_nodes
            for offset in (0, 1)
        }
        if (
            not node_rows
            or not child_keys | {(row.tree_no, 1) for row in node_rows}
            <= nodes_by_key.keys()
        ):
            raise ValueError("the model lacks a root or a child node")
        if unknown_features := {row.feature for row in split_nodes} - set(FEATURES):
            raise ValueError(
                f"the model splits on unknown features: {sorted(unknown_features)}"
            )
        return cls(categories, nodes_by_key)

    def score(self, cleaned_df: DataFrame) -> DataFrame:
        """Score each row by its mean leaf probability, marking rows with unseen categories as failed."""
        encoding_exprs = {
            f"_{feature}": lookup_expr(
                feature, {category: index for index, category in enumerate(categories)}
            )
            for feature, categories in self.categories.items()
        }
        encoded_df = cleaned_df.selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in encoding_exprs.items())
        )
        roots = [key for key in sorted(self.nodes) if key[1] == 1]
        if len(self.nodes) > MAX_COMPILED_NODES:
            feature_exprs = (f"double({self._column(feature)})" for feature in FEATURES)
            vectors_df = encoded_df.selectExpr(
                *cleaned_df.columns, f"array({', '.join(feature_exprs)}) AS _vector"
            )
            mean = when(
                forall("_vector", isnotnull),
                self._sum_of_leaves(roots, col("_vector")) / len(roots),
            )
            return with_score_columns(
                vectors_df.withColumn("_mean", mean), cleaned_df.columns, "_mean"
            )

        tree_exprs = [self._subtree(*root) for root in roots]
        # The lambda keeps this projection out of whole-stage code generation, which would put all
        # trees into one method too large for the JIT compiler. Spark generates small methods instead.
        all_categories_known = (
            f"forall(array({', '.join(encoding_exprs)}), code -> code IS NOT NULL)"
        )
        probability_expr = f"IF({all_categories_known}, {_pairwise_sum(tree_exprs)} / {len(tree_exprs)}, NULL)"
        return with_score_columns(encoded_df, cleaned_df.columns, probability_expr)

    def _column(self, feature: str) -> str:
        return f"_{feature}" if feature in self.categories else feature

    def _sum_of_leaves(
        self, roots: Sequence[tuple[int, int]], vector: Column
    ) -> Column:
        """Sum leaf probabilities by traversing flat arrays, so that the expression doesn't grow with the forest."""
        node_keys, left_children, features, node_values = list(roots), [], [], []
        for tree_no, node_no in node_keys:
            node = self.nodes[tree_no, node_no]
            left_children.append(0 if node.is_leaf else len(node_keys))
            features.append(0 if node.is_leaf else FEATURES.index(node.feature))
            node_values.append(node.leaf_proba if node.is_leaf else node.threshold)
            if not node.is_leaf:
                node_keys += [(tree_no, 2 * node_no), (tree_no, 2 * node_no + 1)]
        left_child = array_literal(left_children, "array<int>")
        feature = array_literal(features, "array<int>")
        node_value = array_literal(node_values, "array<double>")
        levels = array_repeat(
            lit(0), max(node_no for _, node_no in node_keys).bit_length() - 1
        )

        def descend(index: Column, _: Column) -> Column:
            offset = (vector[feature[index]] > node_value[index]).cast("int")
            return when(left_child[index] > 0, left_child[index] + offset).otherwise(
                index
            )

        root_ids = sequence(lit(0), lit(len(roots) - 1))
        return aggregate(
            root_ids,
            lit(0.0),
            lambda acc, root: acc + node_value[aggregate(levels, root, descend)],
        )

    def _subtree(self, tree_no: int, node_no: int) -> str:
        node = self.nodes[tree_no, node_no]
        if node.is_leaf:
            return literal(node.leaf_proba)
        left, right = (
            self._subtree(tree_no, 2 * node_no + offset) for offset in (0, 1)
        )
        # All feature values are integers, so flooring the threshold gives the same split and avoids a cast.
        threshold = (
            math.floor(node.threshold)
            if abs(node.threshold) < 2**31
            else node.threshold
        )
        return f"CASE WHEN {self._column(node.feature)} <= {literal(threshold)} THEN {left} ELSE {right} END"


def _pairwise_sum(terms: Sequence[str]) -> str:
    """Build a balanced sum of SQL terms to keep the expression tree shallow."""
    mid = len(terms) // 2
    return (
        f"({_pairwise_sum(terms[:mid])} + {_pairwise_sum(terms[mid:])})"
        if mid
        else terms[0]
    )


def compare_with_stored(scored_df: DataFrame, model: Model) -> DataFrame:
    """Rescore stored rows and return counts and mean probabilities by old and new prediction."""
    baseline_df = scored_df.selectExpr(
        "prediction AS old_prediction", "proba_1 AS old_proba", *FEATURES
    )
    return (
        model.score(baseline_df)
        .groupBy("old_prediction", col("prediction").alias("new_prediction"))
        .agg(
            count("*").alias("n_rows"),
            avg("old_proba").alias("old_avg_proba"),
            avg("proba_1").alias("new_avg_proba"),
        )
    )

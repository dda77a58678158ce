"""Feature scaling and categorical encoding, fitted on training data and saved with the model for scoring."""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import coalesce, desc, lit, row_number

from wardlight.fields import (
    CATEGORICAL_FEATURES,
    COUNT_FEATURES,
    FEATURES,
    INTEGER_FIELDS,
)
from wardlight.functions.chance import uniform
from wardlight.functions.literals import literal, lookup_expr
from wardlight.operators.ordering import add_running_aggregates, assign_range_slices
from wardlight.operators.profile import count_categories
from wardlight.session import materialise, run_concurrently
from wardlight.sources.files import Folder
from wardlight.sources.tables import read_files, create_small_dataframe

TEST_FRACTION = 0.3
SPLIT_SEED = 1

# Up to this many of a feature's most frequent categories are inlined in the query plan.
MAX_INLINE_CATEGORIES = 128
# The lookup table for the remaining categories is broadcast up to this size; larger ones use a sort-merge join.
MAX_BROADCAST_BYTES = 2**25

_CODES_SCHEMA = "feature string, category string, category_code int, n_rows bigint"


@dataclass(frozen=True)
class Scaling:
    """The mean and the population standard deviation of each count feature."""

    moments: Mapping[str, Sequence[float]]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str] = COUNT_FEATURES) -> "Scaling":
        """Fit from exact integer sums, so that the result doesn't depend on how rows are partitioned."""
        sum_exprs = (
            f"array(sum(decimal({name})), sum(CAST(bigint({name}) * {name} AS decimal(19, 0))))"
            for name in features
        )
        n, *totals = df.selectExpr("greatest(count(*), 1)", *sum_exprs).collect()[0]
        moments = {}
        for name, (total, sum_squares) in zip(features, totals):
            total = int(total or 0)
            sum_squares = int(sum_squares or 0)
            moments[name] = [
                total / n,
                math.sqrt((n * sum_squares - total * total) / (n * n)) or 1.0,
            ]
        return cls(moments)

    def scaled(self, name: str) -> str:
        """Return a SQL expression that standardises a count feature."""
        mean, stddev = self.moments[name]
        return f"({name} - {literal(mean)}) / {literal(stddev)}"


@dataclass(frozen=True)
class CategoryCodes:
    """Ordinal encoding: each code is the category's zero-based index within its feature, in lexicographic order.

    ``frequent`` lists each feature's top categories as (category, code, row count), by descending
    frequency. This usually covers every category. Free-text features can have unbounded
    cardinality, in which case all of the feature's codes are stored in the ``free_text`` lookup table.
    """

    frequent: Mapping[str, Sequence[Sequence]]
    free_text: DataFrame | None = None

    @classmethod
    def fit(
        cls, df: DataFrame, categorical: Sequence[str] = CATEGORICAL_FEATURES
    ) -> "CategoryCodes":
        """Count and index categories in one scan, with a second scan for high-cardinality features."""
        frequent = {}
        if not categorical:
            return cls(frequent)
        for feature, top_rows in _collect_top_categories(
            count_categories(df, categorical), categorical
        ).items():
            sorted_categories = sorted(row.category for row in top_rows)
            frequent[feature] = [
                [row.category, sorted_categories.index(row.category), row.n_rows]
                for row in top_rows
            ]
        if not (features := _high_cardinality_features(frequent)):
            return cls(frequent)

        counts = count_categories(df, features).withColumn("one", lit(1))
        sliced = materialise(assign_range_slices(counts, ["feature", "category"]))
        ranked = add_running_aggregates(
            sliced, ["feature"], ["category"], sums={"rank": "one"}
        )
        codes = materialise(
            ranked.selectExpr(
                "feature", "category", "int(rank - 1) AS category_code", "n_rows"
            )
        )
        for feature, top_rows in _collect_top_categories(codes, features).items():
            frequent[feature] = [
                [row.category, row.category_code, row.n_rows] for row in top_rows
            ]
        return cls(frequent, codes)

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the codes as a DataFrame with one row per feature and category."""
        low_cardinality = self.frequent.keys() - _high_cardinality_features(
            self.frequent
        )
        rows = [
            (feature, *entry)
            for feature in sorted(low_cardinality)
            for entry in self.frequent[feature]
        ]
        inline_df = create_small_dataframe(spark, rows, _CODES_SCHEMA)
        return (
            inline_df
            if self.free_text is None
            else inline_df.unionByName(self.free_text)
        )

    def with_codes(self, df: DataFrame) -> DataFrame:
        """Add a ``_<feature>`` code column for each categorical feature, with null for unseen categories.

        Frequent categories use an inline lookup. High-cardinality features are also joined to the lookup
        table; the join key is salted for rows that are already encoded, to avoid skew.
        """
        inline_exprs = (
            f"{lookup_expr(feature, {category: code for category, code, _ in entries})} AS _{feature}"
            for feature, entries in self.frequent.items()
        )
        encoded_df = df.selectExpr("*", *inline_exprs)
        for feature in _high_cardinality_features(self.frequent):
            encoded_df = self._join_rare_codes(encoded_df, feature)
        return encoded_df

    @cached_property
    def _join_strategy(self) -> str:
        n_bytes = self.free_text.selectExpr("sum(octet_length(category) + 64)").first()[
            0
        ]
        return "broadcast" if n_bytes <= MAX_BROADCAST_BYTES else "merge"

    def _join_rare_codes(self, encoded_df: DataFrame, feature: str) -> DataFrame:
        lookup_df = self.free_text.filter(f"feature = '{feature}'").selectExpr(
            f"category AS {feature}", "0 AS _scatter", "category_code AS _code"
        )
        return (
            encoded_df.selectExpr(
                "*",
                f"IF(_{feature} IS NULL, 0, hash(spark_partition_id(), *)) AS _scatter",
            )
            .join(lookup_df.hint(self._join_strategy), [feature, "_scatter"], "left")
            .withColumn(f"_{feature}", coalesce(f"_{feature}", "_code"))
            .selectExpr(*encoded_df.columns)
        )

    def save(self, directory: Folder) -> None:
        """Save the codes to a directory."""
        directory.write_text("codes.json", json.dumps(self.frequent))
        if self.free_text is not None:
            self.free_text.write.parquet(f"{directory.path}/free_text_codes")

    @classmethod
    def load(cls, spark: SparkSession, directory: Folder) -> "CategoryCodes":
        """Load codes written by ``save``."""
        frequent = json.loads(directory.read_text("codes.json"))
        if not _high_cardinality_features(frequent):
            return cls(frequent)
        return cls(
            frequent,
            read_files(spark, f"{directory.path}/free_text_codes", _CODES_SCHEMA),
        )


def _collect_top_categories(
    counts: DataFrame, features: Sequence[str]
) -> dict[str, list[Row]]:
    """Collect each feature's most frequent categories. Spark also applies the rank limit before the shuffle."""
    by_frequency = Window.partitionBy("feature").orderBy(desc("n_rows"), "category")
    ranked = counts.withColumn("rank", row_number().over(by_frequency)).filter(
        f"rank <= {MAX_INLINE_CATEGORIES}"
    )
    top_categories = {feature: [] for feature in features}
    for row in sorted(ranked.collect(), key=lambda row: row.rank):
        top_categories[row.feature].append(row)
    return top_categories


def _high_cardinality_features(frequent: Mapping[str, Sequence]) -> list[str]:
    return [
        feature
        for feature, entries in frequent.items()
        if len(entries) >= MAX_INLINE_CATEGORIES
    ]


@dataclass(frozen=True)
class FeatureEncoder:
    """Encodes cleaned encounters as the feature vectors a model expects."""

    scaling: Scaling
    codes: CategoryCodes
    features: Sequence[str] = FEATURES

    def with_vector(self, df: DataFrame) -> DataFrame:
        """Add ``vector``, an array of the features as doubles, with null for unseen categories."""

        def build_feature_expr(name: str) -> str:
            if name in COUNT_FEATURES:
                return self.scaling.scaled(name)
            return (
                f"double(_{name})" if name in self.codes.frequent else f"double({name})"
            )

        vector_expr = f"CAST(array({', '.join(map(build_feature_expr, self.features))}) AS array<double>) AS vector"
        return self.codes.with_codes(df).selectExpr(*df.columns, vector_expr)

    def save(self, directory: Folder) -> None:
        """Save the scaling statistics and category codes to a directory."""
        directory.write_text("scaling.json", json.dumps(self.scaling.moments))
        self.codes.save(directory)

    @classmethod
    def load(
        cls, spark: SparkSession, directory: Folder, features: Sequence[str] = FEATURES
    ) -> "FeatureEncoder":
        """Load an encoder written by ``save``."""
        return cls(
            Scaling(json.loads(directory.read_text("scaling.json"))),
            CategoryCodes.load(spark, directory),
            features,
        )


@dataclass(frozen=True)
class ClassCounts:
    """Row counts for the negative (0) and positive (1) classes."""

    negatives: int
    positives: int

    @classmethod
    def of(cls, df: DataFrame) -> "ClassCounts":
        """Count the labels in ``readmitted``."""
        return cls(
            *df.selectExpr(
                "count_if(readmitted = 0)", "count_if(readmitted = 1)"
            ).collect()[0]
        )

    @property
    def minority_label(self) -> int:
        return int(self.positives <= self.negatives)

    @property
    def minority(self) -> int:
        return min(self.negatives, self.positives)

    @property
    def total(self) -> int:
        return self.negatives + self.positives

    @property
    def n_synthetic(self) -> int:
        """Number of synthetic rows added by oversampling. Interpolation needs at least two minority rows."""
        return self.total - 2 * self.minority if self.minority > 1 else 0


@dataclass(frozen=True)
class TrainingMatrix:
    """Labelled rows with their features encoded as ``vector``, plus the fitted encoder and class counts."""

    rows: DataFrame
    encoder: FeatureEncoder
    counts: ClassCounts

    @classmethod
    def of(
        cls, labelled_df: DataFrame, features: Sequence[str] = FEATURES
    ) -> "TrainingMatrix":
        """Fit scaling and category codes on cleaned rows, then transform the same rows."""
        scaling, codes, counts = run_concurrently(
            labelled_df.sparkSession,
            lambda: Scaling.fit(
                labelled_df, [name for name in features if name in COUNT_FEATURES]
            ),
            lambda: CategoryCodes.fit(
                labelled_df, [name for name in features if name not in INTEGER_FIELDS]
            ),
            lambda: ClassCounts.of(labelled_df),
        )
        encoder = FeatureEncoder(scaling, codes, tuple(features))
        key_columns = ["row_no"] if "row_no" in labelled_df.columns else []
        return cls(
            encoder.with_vector(labelled_df).selectExpr(
                *key_columns, "vector", "readmitted"
            ),
            encoder,
            counts,
        )


def vector_to_columns(df: DataFrame) -> DataFrame:
    """Replace ``vector`` with one column per feature."""
    vector_index = df.columns.index("vector")
    feature_exprs = (
        f"get(vector, {index}) AS {name}" for index, name in enumerate(FEATURES)
    )
    return df.selectExpr(
        *df.columns[:vector_index], *feature_exprs, *df.columns[vector_index + 1 :]
    )


def with_train_test_split(
    df: DataFrame,
    *key_columns: str,
    seed: int = SPLIT_SEED,
    test_fraction: float = TEST_FRACTION,
) -> DataFrame:
    """Add ``is_test``, true for a random fraction of the keys. The split is deterministic and needs no shuffle."""
    return df.selectExpr(
        "*", f"{uniform('split', seed, *key_columns)} < {test_fraction} AS is_test"
    )

"""A fitted classifier bundled with the feature scaling and categorical encodings used to train it."""

import json
import math
import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, expr, stddev_pop

from wardlight.functions.chance import random_bits
from wardlight.learning.candidates import (
    CANDIDATES,
    Candidate,
    FittedClassifier,
    Logistic,
)
from wardlight.learning.features import FeatureEncoder
from wardlight.operators.scoring import with_score_columns
from wardlight.session import cores, materialise
from wardlight.sources.files import Folder
from wardlight.sources.tables import create_small_dataframe

ODDS_RATIOS_SCHEMA = "term string, odds_ratio double"

# Training makes many passes over the data, so scheduling overhead outweighs the benefit of small tasks.
# Concurrent learners need fewer tasks each to saturate the cores.
_MIN_ROWS_PER_TASK = 10_000
_MAX_ROWS_PER_TASK = 1_000_000


def materialise_training_set(
    df: DataFrame, n_rows: int, n_learners: int = 1
) -> DataFrame:
    """Shuffle and materialise about ``n_rows`` labelled vectors into partitions sized for training.

    Learners sample per partition. Partitioning and sorting by a hash of ``row_no`` and ``copy_no``
    makes the model independent of the input row order.
    """
    shuffle_key = expr(
        random_bits(
            "mixing", 0, *(name for name in ("row_no", "copy_no") if name in df.columns)
        )
    )
    n_tasks = min(
        cores(df.sparkSession), math.ceil(n_rows / n_learners / _MIN_ROWS_PER_TASK)
    )
    n_tasks = max(1, n_tasks, n_rows // _MAX_ROWS_PER_TASK)
    return materialise(
        df.repartition(n_tasks, shuffle_key).sortWithinPartitions(shuffle_key)
    )


@dataclass(frozen=True)
class TrainedModel:
    """A classifier and its feature encoder, for scoring cleaned encounters consistently with training."""

    candidate: Candidate
    fitted: FittedClassifier
    encoder: FeatureEncoder
    training_time_seconds: float

    @classmethod
    def fit(
        cls, candidate: Candidate, train_df: DataFrame, encoder: FeatureEncoder
    ) -> "TrainedModel":
        """Fit a candidate on vectors produced by ``encoder`` and prepared by ``materialise_training_set``."""
        start_time = time.monotonic()
        fitted = candidate.fit(train_df)
        return cls(candidate, fitted, encoder, time.monotonic() - start_time)

    @property
    def name(self) -> str:
        return self.candidate.name

    def score(self, cleaned_df: DataFrame) -> DataFrame:
        """Score cleaned encounters. Rows with a category not seen in training are marked as failed."""
        vectors = self.encoder.with_vector(cleaned_df).selectExpr(
            *cleaned_df.columns,
            "forall(vector, value -> value IS NOT NULL) AS _is_known",
            f"IF(_is_known, vector, array_repeat(0D, {len(self.encoder.features)})) AS vector",
        )
        return with_score_columns(
            self.fitted.predict(vectors),
            cleaned_df.columns,
            "IF(_is_known, proba_1, NULL)",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier, encoder and metadata to a new directory."""
        model_dir = Folder(spark, path)
        self.fitted.save(model_dir)
        self.encoder.save(model_dir)
        metadata = {
            "name": self.name,
            "training_time_seconds": self.training_time_seconds,
        }
        model_dir.write_text(
            "model.json", json.dumps(metadata | {"features": self.encoder.features})
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TrainedModel":
        """Load a model written by ``save``."""
        model_dir = Folder(spark, path)
        metadata = json.loads(model_dir.read_text("model.json"))
        candidate = CANDIDATES[metadata["name"]]
        encoder = FeatureEncoder.load(spark, model_dir, tuple(metadata["features"]))
        return cls(
            candidate,
            candidate.load(model_dir),
            encoder,
            metadata["training_time_seconds"],
        )


def compute_odds_ratios(
    model: Logistic, train_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return each feature's odds ratio per standard deviation. The intercept row holds the odds at the means."""
    values = train_df.selectExpr("posexplode(vector) AS (place, value)")
    moments = sorted(
        values.groupBy("place").agg(avg("value"), stddev_pop("value")).collect()
    )
    terms = [
        (features[i], math.exp(model.weights[i] * stddev)) for i, _, stddev in moments
    ]
    log_odds = model.intercept + sum(model.weights[i] * mean for i, mean, _ in moments)
    return create_small_dataframe(
        train_df.sparkSession,
        [*terms, ("intercept", math.exp(log_odds))],
        ODDS_RATIOS_SCHEMA,
    )

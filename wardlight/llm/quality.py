"""Quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Low-quality text can deviate from prose in either direction of a statistic, which a linear model can't
capture. Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so training
needs only the normal equations, which are accumulated per partition. All labelled rows are used, and
only fixed-size aggregates leave the executors.
"""

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    stddev_pop,
    xxhash64,
)

from wardlight.functions.arrow import register_modules_by_value, to_matrix
from wardlight.llm.arrays import offsets, split_batches
from wardlight.llm.documents import clean_binary_labels, text_or_empty
from wardlight.llm.joins import lookup
from wardlight.llm.words import Terms, hash_words, map_characters
from wardlight.session import materialise

register_modules_by_value(__name__)

CHARACTER_KINDS = (
    "letter",
    "capital",
    "digit",
    "space",
    "line_break",
    "punctuation",
    "emphasis",
    "symbol",
)
STATISTICS = (
    *(f"{kind}_share" for kind in CHARACTER_KINDS),
    "log_words",
    "log_word_length",
    "top_word_share",
    "doubled_word_share",
    "repeated_word_share",
    "repeated_trigram_share",
)
# Calibration uses out-of-fold scores: each example is scored by a model trained on the other folds.
N_FOLDS = 4
# Scores are binned at this resolution before calibration to bound the number of distinct values.
SCORE_STEPS = 1000
EXAMPLES_PER_TASK = 100_000


def text_statistics(texts: list[str]) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text. An empty text yields all zeros."""
    n_texts = len(texts)
    n_kinds = len(CHARACTER_KINDS)
    lengths = np.array([len(text) for text in texts])
    bins = np.repeat(np.arange(n_texts) * n_kinds, lengths) + map_characters(
        "".join(texts), _character_kind, np.uint8
    )
    kind_counts = np.bincount(bins, minlength=n_texts * n_kinds).reshape(
        n_texts, n_kinds
    )

    words = hash_words(texts)
    n_words = np.maximum(words.counts, 1)
    text_indices = words.owners()
    is_consecutive_repeat = (words.hashes[1:] == words.hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    total_repeats, max_repeats = _count_repeats(words)
    return np.column_stack(
        [
            kind_counts / np.maximum(lengths, 1)[:, None],
            np.log1p(words.counts),
            np.log1p(
                kind_counts[:, : CHARACTER_KINDS.index("space")].sum(axis=1) / n_words
            ),
            max_repeats / n_words,
            np.bincount(text_indices[1:][is_consecutive_repeat], minlength=n_texts)
            / n_words,
            total_repeats / n_words,
            _count_repeats(words.grams(1, 2))[0] / n_words,
        ]
    )


def _character_kind(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        kind = "capital" if category == "Lu" else "letter"
    elif category[0] == "N":
        kind = "digit"
    elif character.isspace():
        kind = "line_break" if character == "\n" else "space"
    elif character in "!?":
        kind = "emphasis"
    else:
        kind = "punctuation" if character in ".,;:'\"()-" else "symbol"
    return CHARACTER_KINDS.index(kind)


def _count_repeats(terms: Terms) -> tuple[np.ndarray, np.ndarray]:
    """Count repeat occurrences per text, both across all terms and for the most frequent term."""
    text_indices, _, counts = terms.tally()
    max_repeats = np.zeros(len(terms.counts), np.int64)
    np.maximum.at(max_repeats, text_indices, counts - 1)
    return np.bincount(text_indices, counts - 1, len(terms.counts)), max_repeats


def extract_statistics(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``statistics`` for every row. This is the only step that reads the text column."""

    @arrow_udf("array<float>")
    def compute_statistics(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_batches(
            (pa.record_batch({"text": column}) for column in columns), "text"
        ):
            values = text_statistics(batch["text"].to_pylist()).astype(np.float32)
            yield pa.ListArray.from_arrays(
                offsets([len(STATISTICS)] * len(batch)), values.ravel()
            )

    return documents.select(
        "doc_id", compute_statistics(text_or_empty()).alias("statistics")
    )


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose inner products approximate ``exp(-d**2 / 2)``, where d is the distance in length scales."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, n_features: int, seed: int
    ) -> "FourierFeatures":
        """Sample frequencies from the kernel's spectral density, which is also Gaussian."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(length_scales), n_features))
            / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        """Return each row's features, with a leading 1 for the intercept."""
        cosine_features = math.sqrt(2 / len(self.phases)) * np.cos(
            statistics @ self.frequencies + self.phases
        )
        return np.column_stack([np.ones(len(statistics)), cosine_features])


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression weights and an isotonic calibration curve through (``knots``, ``probabilities``)."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics_df: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` (the probability of label 1) for every row from ``extract_statistics``."""

        @arrow_udf("double")
        def predict_probability(statistics: pa.Array) -> pa.Array:
            ridge_scores = self.features(to_matrix(statistics)) @ self.weights
            return pa.array(np.interp(ridge_scores, self.knots, self.probabilities))

        return statistics_df.select(
            "doc_id", predict_probability("statistics").alias("score")
        )


def fit_quality(
    statistics_df: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    bandwidth: float = 4.0,
    reg_param: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Train on the ``extract_statistics`` rows that have a match in ``labels`` (``doc_id``, ``label``); 1 means good.

    ``bandwidth`` is the kernel's length scale, in standard deviations of each statistic. Duplicate rows
    each count as an example. With a single class, every score equals that class; with no examples, it is 0.5.
    """
    labelled = lookup(statistics_df, materialise(clean_binary_labels(labels)), "doc_id")
    examples = materialise(
        labelled.select(
            "statistics", "label", pmod(xxhash64("doc_id"), N_FOLDS).alias("fold")
        )
    )
    stddev_exprs = (stddev_pop(col("statistics")[i]) for i in range(len(STATISTICS)))
    n_examples, *stddevs = examples.agg(count("*"), *stddev_exprs).first()
    features = FourierFeatures.draw(
        bandwidth * np.array([value or 1.0 for value in stddevs]), n_features, seed
    )
    if not n_examples:
        return QualityModel(
            features, np.zeros(n_features + 1), np.zeros(1), np.array([0.5])
        )

    examples = examples.coalesce(math.ceil(n_examples / EXAMPLES_PER_TASK))
    fold_equations = normal_equations(examples, features)
    total_equations = fold_equations.sum(axis=0)
    oof_weights = np.array(
        [
            solve_ridge(total_equations - held_out, reg_param)
            for held_out in fold_equations
        ]
    )
    score_bin = F.round(
        greatest(lit(-1), least(lit(2), _fold_score(features, oof_weights)))
        * SCORE_STEPS
    )
    histogram = np.array(
        sorted(
            examples.groupBy(score_bin.alias("step"))
            .agg(count("*"), F.sum("label"))
            .collect()
        )
    )
    curve = isotonic_curve(
        histogram[:, 0] / SCORE_STEPS, histogram[:, 1], histogram[:, 2]
    )
    return QualityModel(features, solve_ridge(total_equations, reg_param), *curve)


def normal_equations(examples: DataFrame, features: FourierFeatures) -> np.ndarray:
    """Compute ``X'X`` for each fold, with ``X'y`` appended as the last column."""
    shape = (N_FOLDS, len(features.phases) + 1, len(features.phases) + 2)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            augmented = np.column_stack(
                [features(to_matrix(batch["statistics"])), batch["label"].to_numpy()]
            )
            for fold in range(N_FOLDS):
                rows = augmented[batch["fold"].to_numpy() == fold]
                sums[fold] += rows[:, :-1].T @ rows
        yield pa.record_batch({"cell": np.flatnonzero(sums), "value": sums[sums != 0]})

    partial_sums = examples.mapInArrow(sum_partition, "cell bigint, value double")
    cells = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape)
    total.put(cells["cell"].to_numpy(), cells["value"].to_numpy())
    return total


def solve_ridge(equations: np.ndarray, reg_param: float) -> np.ndarray:
    """Return the weights that minimise the squared error plus ``reg_param`` times their squared L2 norm."""
    return np.linalg.solve(
        equations[:, :-1] + reg_param * np.eye(len(equations)), equations[:, -1]
    )


def _fold_score(features: FourierFeatures, weights: np.ndarray) -> Column:
    @arrow_udf("double")
    def ridge_score(statistics: pa.Array, folds: pa.Array) -> pa.Array:
        return pa.array(
            (features(to_matrix(statistics)) * weights[folds.to_numpy()]).sum(axis=1)
        )

    return ridge_score("statistics", "fold")


def isotonic_curve(
    scores: np.ndarray, counts: np.ndarray, positives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression with the pool adjacent violators algorithm. ``scores`` must be ascending.

    Returns the scores and the positive rate of each score's pool.
    """
    pools: list[np.ndarray] = []
    for pool in np.column_stack([positives, counts, np.ones(len(scores))]):
        while pools and pools[-1][0] * pool[1] >= pool[0] * pools[-1][1]:
            pool = pool + pools.pop()
        pools.append(pool)
    pooled_positives, pooled_counts, pool_sizes = np.transpose(pools)
    return scores, np.repeat(pooled_positives / pooled_counts, pool_sizes.astype(int))

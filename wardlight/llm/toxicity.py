"""Toxicity scoring with logistic regression over hashed words, stems, bigrams and skip-grams.

Training uses FTRL-proximal (McMahan et al., "Ad Click Prediction", 2013). Per-coordinate learning
rates let the model learn a rare insult from a few examples, and L1 regularisation keeps nearly all
weights at exactly zero. Shards of the examples are trained in parallel, and their states are
averaged after each epoch. Scoring broadcasts the non-zero weights and takes one pass with no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, xxhash64

from wardlight.functions.arrow import register_modules_by_value
from wardlight.llm.arrays import split_batches
from wardlight.llm.documents import clean_binary_labels, select_texts, text_or_empty
from wardlight.llm.sampling import bounded_sample
from wardlight.llm.words import hash_words_and_stems
from wardlight.session import cached, materialise

register_modules_by_value(__name__)

# Slot 0 is the intercept. Pairs far outnumber words and stems, so they get their own slots to limit hash collisions.
WORD_SLOTS, PAIR_SLOTS = 2**21, 2**19
N_SLOTS = WORD_SLOTS + PAIR_SLOTS
# Optimiser state is transferred and averaged in parts of this many slots, assigned round-robin.
_PART_SLOTS = 2**16
# Word prefixes of these lengths are also features, so the model generalises to unseen forms of an insult.
STEM_LETTERS = (5, 7)
# Pairs are adjacent words (bigrams) or skip one or two words.
PAIR_DISTANCES = (1, 2, 3)
PAIR_SCALE = 0.2
# Added to the word count when normalising term counts, so that a single word cannot dominate a short text.
LENGTH_PADDING = 50


@dataclass(frozen=True)
class FtrlParams:
    """Training hyperparameters. At most ``max_examples`` labelled documents are used, sampled by id."""

    alpha: float = 10.0
    beta: float = 0.02
    l1: float = 0.2
    l2: float = 0.0
    epochs: int = 4
    max_examples: int = 40_000
    shard_examples: int = 7_000

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the weights from the adjusted gradient sums ``z`` and the sums of squared gradients ``n``."""
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )

    def learn(self, state: np.ndarray, texts: list[str], labels: list[int]) -> None:
        """Update ``state`` (z and n per slot) in place, one example at a time."""
        text_indices, slots, values = features(texts)
        row_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        for label, start, stop in zip(labels, row_offsets, row_offsets[1:]):
            active_slots = slots[start:stop]
            x = values[start:stop]
            z = state[0, active_slots]
            n = state[1, active_slots]
            weights = self.weights(z, n)
            gradient = (_sigmoid(weights @ x) - label) * x
            updated_n = n + gradient**2
            state[0, active_slots] = (
                z + gradient - (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha * weights
            )
            state[1, active_slots] = updated_n


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse logistic regression model, stored as the non-zero weights and their slots."""

    slots: np.ndarray
    weights: np.ndarray

    def probability(self, spark: SparkSession) -> Column:
        """Return the probability that the ``text`` column is toxic. Empty text is scored by the intercept alone."""
        broadcast_model = spark.sparkContext.broadcast((self.slots, self.weights))

        @arrow_udf("double")
        def toxicity(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            weights = np.zeros(N_SLOTS, np.float32)
            np.put(weights, *broadcast_model.value)
            nonzero_mask = weights != 0
            for texts in text_arrays:
                for batch in split_batches([pa.record_batch({"text": texts})], "text"):
                    text_indices, slots, values = features(
                        batch["text"].to_pylist(), nonzero_mask
                    )
                    yield pa.array(
                        _sigmoid(
                            np.bincount(
                                text_indices, weights[slots] * values, len(batch)
                            )
                        )
                    )

        return toxicity(text_or_empty())

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of toxicity, for every row."""
        return documents.select(
            "doc_id", self.probability(documents.sparkSession).alias("score")
        )

    def keep_harmless(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        return documents.filter(self.probability(documents.sparkSession) < threshold)


def features(
    texts: list[str], slot_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each feature's text index, slot and value, sorted by text and optionally filtered by ``slot_mask``.

    Values are square roots of relative term frequencies, so texts of any length have roughly unit norm.
    """
    words, *stems = hash_words_and_stems(texts, STEM_LETTERS)
    feature_groups = [(terms, 0, WORD_SLOTS) for terms in (words, *stems)]
    feature_groups += [
        (words.grams(distance), WORD_SLOTS, PAIR_SLOTS) for distance in PAIR_DISTANCES
    ]
    keys = [np.arange(len(texts)) << 32]
    for group_index, (terms, first_slot, n_slots) in enumerate(feature_groups):
        slots = np.maximum(
            first_slot + ((terms.hashes.view(np.int64) + group_index) & (n_slots - 1)),
            1,
        )
        group_keys = terms.owners() << 32 | slots
        keys.append(group_keys if slot_mask is None else group_keys[slot_mask[slots]])
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    text_indices = keys >> 32
    slots = keys & (2**32 - 1)
    values = np.sqrt(counts / (words.counts[text_indices] + LENGTH_PADDING)) * np.where(
        slots >= WORD_SLOTS, PAIR_SCALE, 1
    )
    return text_indices, slots, np.where(slots == 0, 1, values).astype(np.float32)


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, params: FtrlParams = FtrlParams()
) -> ToxicityModel:
    """Train on the documents that have a (``doc_id``, ``label``) row in ``labels``, where 1 means toxic.

    Documents are deduplicated by id, keeping the text that sorts first. With no examples, every text scores 0.
    """
    with cached(
        bounded_sample(clean_binary_labels(labels), "doc_id", params.max_examples)
    ) as sampled_labels:
        n_shards = max(math.ceil(sampled_labels.count() / params.shard_examples), 1)
        labelled = select_texts(documents).join(broadcast(sampled_labels), "doc_id")
        examples = labelled.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
        shuffled = examples.repartitionById(
            n_shards, F.hash("doc_id")
        ).sortWithinPartitions(xxhash64("doc_id"))
        shards = materialise(shuffled.select("text", "label"))
    if shards.isEmpty():
        return ToxicityModel(np.array([0]), np.array([-np.inf]))

    state_parts = _serialize_state(np.zeros((2, N_SLOTS), np.float32))
    for _ in range(params.epochs):
        state_parts = _train_epoch(shards, state_parts, params)
    z, n = _deserialize_state(state_parts)
    slots = np.flatnonzero(np.abs(z) > params.l1)
    return ToxicityModel(slots, params.weights(z[slots], n[slots]))


def _train_epoch(
    shards: DataFrame, state_parts: list[bytes], params: FtrlParams
) -> list[bytes]:
    """Train each shard from the given state and average the resulting states, weighted by example count."""
    broadcast_state = shards.sparkSession.sparkContext.broadcast(state_parts)

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = _deserialize_state(broadcast_state.value)
        n_examples = 0
        for batch in split_batches(batches, "text"):
            params.learn(state, batch["text"].to_pylist(), batch["label"].to_pylist())
            n_examples += len(batch)
        for part_no, part in enumerate(_serialize_state(state)):
            yield pa.record_batch(
                {"part_no": [part_no], "part": [part], "n_examples": [n_examples]}
            )

    def average_states(rows: pa.Table) -> pa.Table:
        mean = np.average(
            [_deserialize_state([part]) for part in rows["part"].to_pylist()],
            axis=0,
            weights=rows["n_examples"],
        )
        return pa.table(
            {
                "part_no": rows["part_no"][:1],
                "part": _serialize_state(mean.astype(np.float32)),
            }
        )

    schema = "part_no bigint, part binary"
    shard_states = shards.mapInArrow(train_shard, f"{schema}, n_examples bigint")
    averaged = sorted(
        shard_states.groupBy("part_no").applyInArrow(average_states, schema).collect()
    )
    broadcast_state.destroy()
    return [bytes(row.part) for row in averaged]


def _serialize_state(state: np.ndarray) -> list[bytes]:
    """Serialize each part of the state as a bitmap of the slots seen so far, followed by their z and n values."""
    parts = state.reshape(2, _PART_SLOTS, -1).transpose(2, 0, 1).copy()
    return [
        np.packbits(part[1] > 0).tobytes() + part[:, part[1] > 0].tobytes()
        for part in parts
    ]


def _deserialize_state(parts: list[bytes]) -> np.ndarray:
    state = np.zeros((2, _PART_SLOTS, len(parts)), np.float32)
    n_bitmap_bytes = _PART_SLOTS // 8
    for part_no, part in enumerate(parts):
        seen_mask = np.unpackbits(np.frombuffer(part, np.uint8, n_bitmap_bytes)).view(
            bool
        )
        state[:, seen_mask, part_no] = np.frombuffer(
            part[n_bitmap_bytes:], np.float32
        ).reshape(2, -1)
    return state.reshape(2, -1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)

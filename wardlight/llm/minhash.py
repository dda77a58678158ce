"""Shingling, MinHash signatures, Bayesian candidate pruning and exact Jaccard similarity."""

import math
from dataclasses import dataclass

import numpy as np
import xxhash

from wardlight.functions.arrow import register_modules_by_value
from wardlight.llm.arrays import offsets, mix64
from wardlight.llm.words import hash_words

register_modules_by_value(__name__)

# MinHash values are truncated to 16 bits. Collisions only inflate similarity, so they cause no false negatives.
SIGNATURE_TYPE = np.dtype("<u2")


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Texts are near-duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity of
    at least ``threshold``. A pair is a candidate if it matches in any of ``bands`` bands of ``band_values``
    values; the defaults miss 3 in a million pairs exactly at the threshold. Signatures are compared
    ``values_per_look`` values at a time, and a candidate is pruned once its probability of meeting the
    threshold falls below ``tolerance``. Lower thresholds need more or narrower bands.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_values: int = 5
    values_per_look: int = 32
    tolerance: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 2:
            raise ValueError(
                "the threshold must lie above 0 and up to 1, and shingles need two words"
            )
        if (1 - self.threshold**self.band_values) ** self.bands > 0.001:
            raise ValueError(
                "these bands would miss pairs at this threshold; take more or narrower ones"
            )

    @property
    def n_values(self) -> int:
        """Return the signature length."""
        return self.bands * self.band_values

    def shingle_sets(self, texts: list[str]) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text with too few words becomes a single shingle. A text with no words matches only exact duplicates.
        """
        words = hash_words(texts)
        word_offsets, sets = offsets(words.counts), []
        for i, shingles in enumerate(
            words.grams(*range(1, self.shingle_words)).by_text()
        ):
            if len(shingles):
                shingles.sort()
                sets.append(
                    shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]
                )
            else:
                content = (
                    words.hashes[word_offsets[i] : word_offsets[i + 1]].tobytes()
                    or texts[i].encode()
                )
                sets.append(np.array([xxhash.xxh3_64_intdigest(content)], np.uint64))
        return sets

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one MinHash signature row per set. Multiplying by an odd number permutes the shingle hashes."""
        shingles = np.concatenate(sets).astype(np.uint32)
        starts = offsets([len(s) for s in sets])[:-1]
        multipliers = mix64(np.arange(1, self.n_values + 1, dtype=np.uint64)).astype(
            np.uint32
        ) | np.uint32(1)
        min_hashes = np.column_stack(
            [
                np.minimum.reduceat(shingles * multiplier, starts)
                for multiplier in multipliers
            ]
        )
        return mix64(min_hashes.astype(np.uint64)).astype(SIGNATURE_TYPE)

    def chance_of_being_alike(self, n_matches: int, n_compared: int) -> float:
        """Return the posterior probability that the similarity meets the threshold, given a uniform prior.

        The posterior is Beta(matches + 1, mismatches + 1), whose upper tail is a binomial sum.
        """
        n, p = n_compared + 1, self.threshold
        return sum(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n_matches + 1)
        )

    def looks(self) -> list[tuple[int, int]]:
        """Return the pruning schedule: cumulative values compared and minimum matches required in each round."""
        stops = [
            *range(self.values_per_look, self.n_values, self.values_per_look),
            self.n_values,
        ]
        return [
            (
                stop,
                next(
                    (
                        m
                        for m in range(stop)
                        if self.chance_of_being_alike(m, stop) >= self.tolerance
                    ),
                    stop,
                ),
            )
            for stop in stops
        ]


def prune_candidate_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    schedule: list[tuple[int, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the row pairs with enough matches in every round. The first round prunes most dissimilar pairs."""
    n_matches = np.zeros(len(left), np.int64)
    n_compared = 0
    for stop, min_matches in schedule:
        values = signatures[:, n_compared:stop]
        n_matches += np.count_nonzero(values[left] == values[right], axis=1)
        keep_mask = n_matches >= min_matches
        left = left[keep_mask]
        right = right[keep_mask]
        n_matches = n_matches[keep_mask]
        n_compared = stop
    return left, right


def exact_jaccard(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact Jaccard similarity for the given pairs of sets.

    Shingles that occur in multiple sets are encoded as bitsets, so each pair is intersected 64 shingles at a time.
    """
    sizes = np.array([len(s) for s in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    is_duplicate = np.concatenate([[False], np.diff(shingles[order]) == 0, [False]])
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    set_indices = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    bit_indices = np.cumsum(~is_duplicate[:-1][is_shared]) - 1

    n_bits = bit_indices[-1] + 1 if len(bit_indices) else 0
    intersection_sizes = np.zeros(len(left), np.int64)
    bits_per_chunk = 64 * max(
        min(2**20 // len(left), 2**18 // len(sets), math.ceil(n_bits / 64)), 1
    )
    for start in range(0, n_bits, bits_per_chunk):
        chunk = slice(*np.searchsorted(bit_indices, [start, start + bits_per_chunk]))
        flags = np.zeros((len(sets), bits_per_chunk), bool)
        flags[set_indices[chunk], bit_indices[chunk] - start] = True
        bitsets = np.packbits(flags, axis=1).view(np.uint64)
        intersection_sizes += np.bitwise_count(bitsets[left] & bitsets[right]).sum(
            axis=1, dtype=np.int64
        )
    return intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)

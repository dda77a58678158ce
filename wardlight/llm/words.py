"""Vectorised 64-bit hashing of the words and word n-grams in a batch of texts.

A word is a run of letters, digits and combining marks. Case and Unicode composition are ignored.
Avoiding a Python object per word makes this several times faster than splitting strings.
"""

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from wardlight.functions.arrow import register_modules_by_value
from wardlight.llm.arrays import offsets, ranges, mix64

register_modules_by_value(__name__)

_BASE = 0x9E3779B97F4A7C15
_CHUNK_SIZE_CHARS = 2**17


@dataclass(frozen=True)
class Terms:
    """Concatenated term hashes for a batch of texts, with the term count of each text."""

    hashes: np.ndarray
    counts: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each term belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def by_text(self) -> list[np.ndarray]:
        """Split the term hashes into one array per text."""
        return np.split(self.hashes, offsets(self.counts)[1:])[:-1]

    def tally(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return term frequencies as (text indices, 44-bit term hashes, counts). Supports up to 2**20 texts."""
        packed_keys = self.owners().astype(np.uint64) << np.uint64(
            44
        ) | self.hashes >> np.uint64(20)
        keys, counts = np.unique(packed_keys, return_counts=True)
        return (
            (keys >> np.uint64(44)).astype(np.intp),
            keys & np.uint64(2**44 - 1),
            counts,
        )

    def grams(self, *distances: int) -> "Terms":
        """Build n-grams from each term and the later terms of the same text at the given ascending distances.

        ``grams(1, 2)`` returns trigrams, and ``grams(2)`` returns pairs that skip one term.
        """
        n_starts = max(len(self.hashes) - distances[-1], 0)
        combined = self.hashes[:n_starts]
        for distance in distances:
            combined = (
                combined * np.uint64(_BASE)
                + self.hashes[distance : distance + n_starts]
            )
        counts = np.maximum(self.counts - distances[-1], 0)
        return Terms(mix64(combined[ranges(offsets(self.counts)[:-1], counts)]), counts)


def map_characters(text: str, func: Callable[[str], int], dtype: type) -> np.ndarray:
    """Map each character of a text to a value, calling ``func`` once per distinct character."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.intp)
    counts = np.bincount(code_points)
    lookup = np.zeros(len(counts), dtype)
    distinct_code_points = np.flatnonzero(counts)
    lookup[distinct_code_points] = np.array(
        [func(chr(code_point)) for code_point in distinct_code_points], dtype
    )
    return lookup[code_points]


def hash_words(texts: list[str]) -> Terms:
    """Hash every word of every text."""
    return hash_words_and_stems(texts, ())[0]


def hash_words_and_stems(
    texts: list[str], stem_lengths: tuple[int, ...]
) -> list[Terms]:
    """Hash every word, then the word prefixes of each length in ``stem_lengths``, skipping shorter words."""
    normalised = [unicodedata.normalize("NFC", text) for text in texts]
    joined = " ".join(normalised) + " "
    text_offsets = offsets([len(text) + 1 for text in normalised])
    chunks, offset = [], 0
    while offset < len(joined):
        end = joined.find(" ", offset + _CHUNK_SIZE_CHARS) + 1 or len(joined)
        chunks.append(
            [
                (hashes, starts + offset)
                for hashes, starts in _hash_chunk(joined[offset:end], stem_lengths)
            ]
        )
        offset = end
    term_groups = (map(np.concatenate, zip(*group)) for group in zip(*chunks))
    return [
        Terms(hashes, np.diff(np.searchsorted(starts, text_offsets)))
        for hashes, starts in term_groups
    ]


def _normalize_code_point(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LNM" else 0
    )


def _hash_chunk(
    text: str, stem_lengths: tuple[int, ...]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield polynomial hashes and start offsets for the words, then for the stems of each length."""
    values = map_characters(text, _normalize_code_point, np.uint64)
    starts, ends = (
        np.flatnonzero(np.diff(values != 0, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    powers = np.cumprod(np.full(len(text), _BASE, np.uint64))
    prefix_sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(values * powers, out=prefix_sums[1:])
    # Shift each word to the end of the text and then back to offset 0, so its hash is position-independent.
    shifts = powers[len(text) - 1 - starts] * np.uint64(pow(_BASE, -len(text), 2**64))
    yield mix64((prefix_sums[ends] - prefix_sums[starts]) * shifts), starts
    for stem_length in stem_lengths:
        has_stem = ends - starts >= stem_length
        stem_starts = starts[has_stem]
        yield mix64(
            (prefix_sums[stem_starts + stem_length] - prefix_sums[stem_starts])
            * shifts[has_stem]
        ), stem_starts

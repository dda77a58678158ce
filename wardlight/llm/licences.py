"""Detect each file's declared licence, falling back to the nearest licence file in or above its directory.

Passages are matched against templates by the cosine similarity of sparse TF-IDF vectors over word
unigrams and bigrams. A text's passages are its lines, paragraphs, header comment and full text.
If none of them grants a licence, a sliding window is matched against templates of the same length,
so a notice is detected at any position. Texts are read once and never shuffled. Inheritance is then
resolved by joining each distinct directory, rather than each file, with its ancestors.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    arrow_udf,
    col,
    explode,
    greatest,
    lit,
    max_by,
    sequence,
    size,
    split,
    try_element_at,
)

from wardlight.functions.arrow import register_modules_by_value
from wardlight.llm.arrays import offsets, ranges, split_batches
from wardlight.llm.documents import text_or_empty
from wardlight.llm.joins import lookup
from wardlight.llm.licence_templates import PROPRIETARY, TEMPLATES
from wardlight.llm.words import Terms, hash_words
from wardlight.session import materialise

register_modules_by_value(__name__)

# Assigned to licence files that match no template. It is inherited like any other licence.
UNRECOGNISED = "NOASSERTION"
# Matches names such as LICENSE, Licence.md, LICENSE-MIT and COPYING.LESSER, but not license.py.
LICENCE_FILE_PATTERN = (
    r"(?i)^((un)?licen[cs]e|copying)(-[a-z0-9-]+(\.[0-9]+)*)?(\.(txt|md|rst|lesser))?$"
)

_COMMENT_LINES = re.compile(
    r"(?:[ \t]*+(?:(?:#|//|/?\*|--|;|%)[^\n]*+)?\r?(?:\n|\Z))*+"
)
_LINE_WITHOUT_WORDS = re.compile(r"\n[^\w\n]*+\n")
# Two words plus their bigram. A single word is too ambiguous, however distinctive: "Mit." is also German.
_MIN_KNOWN_TERMS = 3
_PASSAGE_BATCH_SIZE = 4096


def extract_passages(text: str) -> list[str]:
    """Return the distinct passages of a text that could be a standalone licence notice."""
    header = _COMMENT_LINES.match(text).group()
    return list(
        dict.fromkeys(
            [text, header, *_LINE_WITHOUT_WORDS.split(text), *text.split("\n")]
        )
    )


class TemplateMatcher:
    """Match texts against the TF-IDF vectors of (licence, text) templates.

    A term's weight decreases with the number of licences that use it, so "licensed under" has a low weight
    and "apache" a high one. Out-of-vocabulary terms get the highest weight, so ordinary prose scores low
    against every template.
    """

    def __init__(self, templates: Sequence[tuple[str, str]], threshold: float) -> None:
        self.licences = [licence for licence, _ in templates]
        self.threshold = threshold
        words = hash_words([text for _, text in templates])
        template_ids, terms, counts = _term_counts(words)
        if len(set(template_ids)) < max(len(templates), 1):
            raise ValueError("a scan needs templates, and each of them needs words")
        licence_freq = Counter(
            term
            for _, term in {
                (self.licences[i], term) for i, term in zip(template_ids, terms)
            }
        )
        self.terms, term_ids = np.unique(terms, return_inverse=True)
        self.unknown_idf = 1 + math.log(1 + len(set(self.licences)))
        self.idf = self.unknown_idf - np.log1p(
            [licence_freq[term] for term in self.terms]
        )
        weights = (1 + np.log(counts)) * self.idf[term_ids]
        weights /= np.sqrt(np.bincount(template_ids, weights**2))[template_ids]
        # Inverted index: the postings for term n span borders[n] to borders[n + 1].
        order = np.argsort(term_ids, kind="stable")
        self.borders = offsets(np.bincount(term_ids))
        self.templates = template_ids[order]
        self.weights = weights[order]
        # For each template length in words, store each term's maximum squared weight in templates of that length.
        self.lengths, self.shares = words.counts, {}
        for length in np.unique(self.lengths):
            mask = self.lengths[template_ids] == length
            np.maximum.at(
                self.shares.setdefault(length, np.zeros(len(self.terms))),
                term_ids[mask],
                weights[mask] ** 2,
            )

    def matches(self, texts: Sequence[str]) -> Iterator[tuple[int, str, float]]:
        """Yield (text index, closest licence, cosine similarity) for each text that meets the threshold."""
        return self._closest(hash_words(texts), np.ones(len(self.licences), bool))

    def embedded_matches(
        self, texts: Sequence[str]
    ) -> Iterator[tuple[int, str, float]]:
        """Yield (text index, licence, cosine similarity) for each word window matching a template of equal length."""
        words = hash_words(texts)
        text_ids = words.owners()
        for length, starts in self._promising_runs(words.hashes):
            starts = starts[text_ids[starts] == text_ids[starts + length - 1]]
            for offset in range(0, len(starts), _PASSAGE_BATCH_SIZE):
                batch_starts = starts[offset : offset + _PASSAGE_BATCH_SIZE]
                counts = np.full(len(batch_starts), length)
                windows = Terms(words.hashes[ranges(batch_starts, counts)], counts)
                for window_idx, licence, score in self._closest(
                    windows, self.lengths == length
                ):
                    yield text_ids[batch_starts[window_idx]], licence, score

    def _promising_runs(self, hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each template length with the start positions of the windows that could meet the threshold.

        Cosine similarity is bounded above by the norm of the template vector restricted to the window's terms.
        """
        bigrams = Terms(hashes, np.array([len(hashes)])).grams(1).hashes
        occurrences = [
            self._occurrences(terms >> np.uint64(20)) for terms in (hashes, bigrams)
        ]
        for length, max_sq_weights in self.shares.items():
            deltas = np.zeros(len(hashes) + 1)
            for n_words, (term_ids, starts, prev_starts) in enumerate(
                occurrences, start=1
            ):
                # Count only the first occurrence of each term within a window.
                np.add.at(
                    deltas,
                    np.maximum(starts + n_words - length, prev_starts + 1),
                    max_sq_weights[term_ids],
                )
                deltas[starts + 1] -= max_sq_weights[term_ids]
            sq_upper_bounds = deltas.cumsum()[: max(len(hashes) - length + 1, 0)]
            yield length, np.flatnonzero(sq_upper_bounds >= self.threshold**2 - 1e-6)

    def _occurrences(self, terms: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the vocabulary index, position and previous position (or -1) of each occurrence of a known term."""
        term_ids, is_known = self._find(terms)
        starts = np.flatnonzero(is_known)
        starts = starts[np.argsort(term_ids[starts], kind="stable")]
        return (
            term_ids[starts],
            starts,
            np.where(
                np.diff(term_ids[starts], prepend=-1) == 0, np.roll(starts, 1), -1
            ),
        )

    def _find(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        term_ids = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return term_ids, self.terms[term_ids] == terms

    def _closest(
        self, words: Terms, template_mask: np.ndarray
    ) -> Iterator[tuple[int, str, float]]:
        text_ids, terms, counts = _term_counts(words)
        term_ids, is_known = self._find(terms)
        weights = (1 + np.log(counts)) * np.where(
            is_known, self.idf[term_ids], self.unknown_idf
        )
        weights /= np.sqrt(np.bincount(text_ids, weights**2))[text_ids]

        known = np.flatnonzero(is_known)
        known = known[np.argsort(text_ids[known], kind="stable")]
        text_offsets = np.searchsorted(
            text_ids[known], np.arange(len(words.counts) + 1)
        )
        # Cosine similarity is bounded above by the norm of the vector restricted to the template vocabulary.
        upper_bounds = np.sqrt(
            np.bincount(text_ids[known], weights[known] ** 2, len(words.counts))
        )
        for text_id in np.flatnonzero(
            (upper_bounds.round(9) >= self.threshold)
            & (np.diff(text_offsets) >= _MIN_KNOWN_TERMS)
        ):
            indices = known[text_offsets[text_id] : text_offsets[text_id + 1]]
            scores = (
                self._products(term_ids[indices], weights[indices]).round(9)
                * template_mask
            )
            if scores.max() >= self.threshold:
                yield text_id, self.licences[scores.argmax()], scores.max()

    def _products(self, term_ids: np.ndarray, weights: np.ndarray) -> np.ndarray:
        n_postings = self.borders[term_ids + 1] - self.borders[term_ids]
        postings = ranges(self.borders[term_ids], n_postings)
        products = np.repeat(weights, n_postings) * self.weights[postings]
        return np.bincount(self.templates[postings], products, len(self.licences))

    def stated_licences(self, texts: list[str]) -> list[tuple[str, float] | None]:
        """Return the licence and cosine similarity of each text's best-matching passage.

        Licence grants often include "all rights reserved", so a proprietary match is used only if no grant is found.
        """
        passages = [
            (text_id, passage)
            for text_id, text in enumerate(texts)
            for passage in extract_passages(text)
        ]
        best: list[tuple] = [()] * len(texts)
        for offset in range(0, len(passages), _PASSAGE_BATCH_SIZE):
            text_ids, batch = zip(*passages[offset : offset + _PASSAGE_BATCH_SIZE])
            for idx, licence, score in self.matches(batch):
                best[text_ids[idx]] = max(
                    best[text_ids[idx]], (licence != PROPRIETARY, score, licence)
                )
        fallback_ids = [
            text_id
            for text_id, match in enumerate(best)
            if not match or match[2] == PROPRIETARY
        ]
        for idx, licence, score in self.embedded_matches(
            [texts[text_id] for text_id in fallback_ids]
        ):
            best[fallback_ids[idx]] = max(
                best[fallback_ids[idx]], (licence != PROPRIETARY, score, licence)
            )
        return [(match[2], match[1]) if match else None for match in best]


def _term_counts(words: Terms) -> tuple[np.ndarray, ...]:
    return tuple(
        np.concatenate(parts) for parts in zip(words.tally(), words.grams(1).tally())
    )


def scan_licences(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.6,
) -> DataFrame:
    """Return the id, path and effective licence of each (``doc_id``, ``path``, ``text``) row.

    ``licence`` is an SPDX identifier, ``similarity`` is the cosine similarity of the match, and ``stated_in``
    is the path of the declaring file, which is the row's own path unless ``is_inherited`` is true. Those
    three columns are null if no licence applies, e.g. for an empty text outside any licensed directory.
    Paths are split on slashes, ignoring empty segments. Rows with a null path inherit nothing. If a directory
    has several licence files, the closest match is used, with ties going to the alphabetically last licence.
    """
    matcher = TemplateMatcher(templates, threshold)

    @arrow_udf("licence string, similarity double")
    def detect_licence(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        match_type = pa.struct({"licence": pa.string(), "similarity": pa.float64()})
        for batch in split_batches(
            (pa.record_batch({"text": column}) for column in columns), "text"
        ):
            yield pa.array(
                matcher.stated_licences(batch["text"].to_pylist()), match_type
            )

    segments = array_remove(split("path", "/"), "")
    scanned = materialise(
        files.select(
            "doc_id",
            "path",
            detect_licence(text_or_empty()).alias("own"),
            _path_prefix(segments, greatest(array_size(segments) - 1, lit(0))).alias(
                "directory"
            ),
            try_element_at(segments, lit(-1))
            .rlike(LICENCE_FILE_PATTERN)
            .alias("is_licence_file"),
        ).selectExpr(
            "* EXCEPT (own)",
            f"""IF(own.licence IS NOT NULL OR is_licence_file, named_struct(
                'similarity', own.similarity, 'licence', coalesce(own.licence, '{UNRECOGNISED}'), 'stated_in', path
            ), NULL) AS own""",
        )
    )
    resolved = lookup(
        scanned, materialise(_inherited_licences(scanned)), "directory", "left"
    ).selectExpr(
        "doc_id",
        "path",
        "coalesce(own, inherited) AS found",
        "own IS NULL AND inherited IS NOT NULL AS is_inherited",
    )
    return resolved.select(
        "doc_id",
        "path",
        "found.licence",
        "found.similarity",
        "found.stated_in",
        "is_inherited",
    )


def _path_prefix(segments: Column, depth: Column) -> Column:
    return array_join(F.slice(segments, 1, depth), "/")


def _inherited_licences(scanned: DataFrame) -> DataFrame:
    """Return the nearest licence file's match for each ``directory`` that has one in it or in an ancestor."""
    licence_files = scanned.filter("is_licence_file")
    licensed_dirs = licence_files.groupBy(col("directory").alias("ancestor")).agg(
        F.max("own").alias("inherited")
    )
    segments = array_remove(split("directory", "/"), "")
    directories = scanned.select("directory").dropna().distinct()
    with_depth = directories.withColumn(
        "depth", explode(sequence(lit(0), size(segments)))
    )
    ancestors = with_depth.withColumn("ancestor", _path_prefix(segments, col("depth")))
    licensed_ancestors = lookup(
        ancestors, licensed_dirs, "ancestor", table_rows=licence_files.count()
    )
    return licensed_ancestors.groupBy("directory").agg(
        max_by("inherited", "depth").alias("inherited")
    )

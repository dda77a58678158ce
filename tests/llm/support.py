"""Synthetic text and document helpers for the corpus operator tests."""

import random
import re
from collections import Counter
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq

from wardlight.llm.documents import SCHEMAS
from wardlight.sources.tables import create_small_dataframe

# Column names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_NAMES = (
    "row_key",
    "document",
    "_salt",
    "score",
    "content",
    "n_copies",
    "tokens",
    "shard",
    "copy",
    "a.b",
)


@cache
def vocabulary(syllables):
    """Return all two- and three-syllable words built from the space-separated ``syllables``."""
    parts = syllables.split()
    return [a + b + c for a in parts for b in parts for c in ["", *parts]]


def generate_text(seed, n_words, syllables="ka lo mi ren tu sha vel do ni por"):
    """Generate seeded random text with punctuation and line breaks."""
    rng = random.Random(seed)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 3, 1], k=n_words)
    return "".join(
        word + sep
        for word, sep in zip(rng.choices(vocabulary(syllables), k=n_words), separators)
    ).strip()


def split_words(text):
    """Tokenise text into lowercase words with a simple regex."""
    return re.findall(r"[^\W_]+", (text or "").lower())


LONG_TEXT = generate_text("long", 90_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, "?!"),
    (5, "Ünï 😀 e\u0301\x00 文字\r\n"),
    (6, LONG_TEXT),
    *[(7, generate_text("repeated", 40))] * 3,
    (8, generate_text("one id", 30)),
    (8, generate_text("another text", 30)),
    (None, generate_text("no id", 30)),
    (None, None),
    (-(2**63), generate_text("least", 30)),
    (2**63 - 1, "x" * 3000),
]


def documents(spark, rows):
    """Create a documents DataFrame from (doc_id, text) tuples, or from texts using their index as the id."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return create_small_dataframe(spark, rows, "doc_id bigint, text string")


def make_documents_df(spark, rows):
    """Create a full-schema documents DataFrame with null metadata and the extra ``CLASHING_NAMES`` columns."""
    extra_schema = ", ".join(f"`{name}` string" for name in CLASHING_NAMES)
    padded_rows = [(*row, None, None, None, *CLASHING_NAMES) for row in rows]
    return create_small_dataframe(
        spark, padded_rows, f"{SCHEMAS['documents']}, {extra_schema}"
    )


def labels(spark, rows):
    """Create a labels DataFrame from (doc_id, label) tuples."""
    return create_small_dataframe(spark, list(rows), "doc_id bigint, label int")


def read_sample_rows(sf_dir, table):
    """Read a sample table as a list of dicts."""
    return pq.read_table(Path(sf_dir, f"{table}.parquet")).to_pylist()


def assert_edge_case_rows_preserved(rows):
    """Assert that no edge-case row was dropped or duplicated."""
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )

"""Tests that token files round-trip the exact IDs produced by tokenising each full text."""

import os
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, read_sample_rows
from wardlight.llm import queries, token_files, varbyte
from wardlight.llm.token_files import TokenFile, read_token_files, write_token_files
from wardlight.llm.tokenising import WordwiseEncoder, supports_wordwise_encoding

WORD_BPE_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_BPE_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Fragments that exercise edge cases in word splitting.
TEXT_FRAGMENTS = [
    *"aZéÉßİΣ7.,!?'\u0301\u00a0\u2003\u0085\x1c\x00 \t\n\r\x0b文😀",
    "'s",
    "the",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def test_varbyte_encodes_known_values_and_rejects_truncated_data():
    control, data = varbyte.encode(np.array([255, 256, 2**16, 2**32 - 1]))
    assert (control.tolist(), data.tolist()) == (
        [0b11_10_01_00],
        [255, 0, 1, 0, 0, 1, 255, 255, 255, 255],
    )
    with pytest.raises(ValueError, match="don't match"):
        varbyte.decode(control, data[:-1])


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(*[st.integers(0, 2**32 - 1)] * 4)))
def test_varbyte_round_trip(groups):
    values = np.array(groups, np.uint32).ravel()
    assert varbyte.decode(*varbyte.encode(values)).tolist() == values.tolist()


@pytest.fixture(scope="module")
def wordwise():
    return WordwiseEncoder(Path(WORD_BPE_PATH).read_text(), np.dtype("<u2"))


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=20,
    )
)
def test_wordwise_encoding_matches_full_text_encoding(wordwise, texts):
    expected = [
        encoding.ids
        for encoding in wordwise.tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert wordwise.encode(pa.array(texts)).to_pylist() == expected


def read_token_ids(spark, path):
    rows = read_token_files(spark, path).collect()
    rows.sort(key=lambda row: row.start)
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows), initial=0)
    )[:-1]
    return [(row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist())) for row in rows]


def encoded(tokenizer_file, rows, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return [
        (doc_id, (*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id))
        for doc_id, text in rows
    ]


@pytest.mark.parametrize(
    "tokenizer_file, end_id",
    [(WORD_BPE_PATH, 1), (BYTE_BPE_PATH, 70_000)],
    ids=["words", "bytes"],
)
def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, work, odd_documents, tokenizer_file, end_id
):
    assert supports_wordwise_encoding(Path(tokenizer_file).read_text()) == (
        tokenizer_file == WORD_BPE_PATH
    )
    write_token_files(
        odd_documents, work, tokenizer_file, end_id, tokens_per_file=30_000
    )
    actual = read_token_ids(spark, work)
    assert Counter(actual) == Counter(encoded(tokenizer_file, EDGE_CASE_ROWS, end_id))
    assert actual == sorted(actual, key=lambda row: (row[0] is None, row[0] or 0))


def test_empty_input_reads_back_empty(spark, work, no_documents):
    write_token_files(no_documents, work, WORD_BPE_PATH, 1)
    assert read_token_ids(spark, work) == []


def test_task_retries_are_idempotent_and_memory_mapped_file_supports_random_access(
    spark, work, monkeypatch
):
    original_pack_slice = token_files._pack_slice

    def fail_first_attempt(*args):
        yield from original_pack_slice(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a lost executor, made up for this test")

    monkeypatch.setattr(token_files, "_pack_slice", fail_first_attempt)
    rows = [(doc_id, generate_text(doc_id, 100)) for doc_id in range(200)]
    write_token_files(documents(spark, rows[::-1]), work, WORD_BPE_PATH, 1)
    expected = encoded(WORD_BPE_PATH, rows, 1)
    assert read_token_ids(spark, work) == expected

    token_file = TokenFile(np.memmap(max(Path(work).glob("part-*")), mode="r"))
    assert tuple(token_file.ids(3, 4)) == expected[token_file.sections["doc_ids"][3]][1]
    counts = Counter(token for _, ids in expected for token in ids)
    assert token_file.sections["id_of_rank"].tolist() == sorted(
        counts, key=lambda token: (-counts[token], token)
    )
    assert (
        len(token_file.sections["data"]) < 1.1 * token_file.sections["n_tokens"].sum()
    )


def test_token_index_matches_reference_on_sample_documents(spark, tiny):
    expected, start = [], 0
    rows = sorted(
        (row["doc_id"], row["text"]) for row in read_sample_rows(tiny, "documents")
    )
    for doc_id, ids in encoded(WORD_BPE_PATH, rows, 1):
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert sorted(map(tuple, queries.token_index(spark, tiny).collect())) == expected

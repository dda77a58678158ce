"""Tests for the utilities shared by the corpus operators."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id

from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, documents, split_words
from tests.support import Crash, assert_results_equal, collect_sorted_tuples
from wardlight.llm.binary_files import FileLayout, read_binary_files, write_binary_files
from wardlight.llm.components import connected_components, local_component_roots
from wardlight.llm.documents import select_keyed_texts
from wardlight.llm.joins import lookup, prefilter_rows, sparse_lookup
from wardlight.llm.sampling import bounded_sample
from wardlight.llm.scratch import scratch_tables
from wardlight.llm.slices import Slices
from wardlight.llm.words import hash_words, hash_words_and_stems
from wardlight.sources.files import Folder
from wardlight.sources.tables import create_small_dataframe


def assert_one_to_one(terms, expected):
    assert terms.counts.tolist() == [len(doc_terms) for doc_terms in expected]
    flat = [term for doc_terms in expected for term in doc_terms]
    assert (
        len(set(zip(terms.hashes.tolist(), flat)))
        == len(set(terms.hashes.tolist()))
        == len(set(flat))
    )


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(st.text("abAÉé7文 ,_\n\x00😀", max_size=30), max_size=6))
def test_word_and_skip_gram_hashes_match_iff_terms_are_equal(texts):
    words = hash_words(texts)
    expected = [split_words(text) for text in texts]
    assert_one_to_one(words, expected)
    assert_one_to_one(
        words.grams(2), [list(zip(doc_words, doc_words[2:])) for doc_words in expected]
    )


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(st.text("abAÉé7文 ,", max_size=30), max_size=6))
def test_stem_hashes_match_iff_prefixes_are_equal(texts):
    for n_letters, stems in zip(
        (2, 4), hash_words_and_stems(texts, (2, 4))[1:], strict=True
    ):
        expected = [
            [word[:n_letters] for word in split_words(text) if len(word) >= n_letters]
            for text in texts
        ]
        assert_one_to_one(stems, expected)


def test_hash_words_handles_long_text_and_normalises_unicode():
    assert_one_to_one(hash_words(["", LONG_TEXT]), [[], split_words(LONG_TEXT)])
    assert len(set(hash_words(["café", "CAFE\u0301"]).hashes)) == 1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join_and_distributes_hot_key(
    spark, as_if_large, how
):
    df = spark.range(6000, numPartitions=3).selectExpr(
        "id", "IF(id % 3 = 0, 4, nullif(id, 1)) AS key"
    )
    lookup_df = spark.range(0, 6000, 2).selectExpr("id AS key", "-id AS value")
    joined = collect_sorted_tuples(
        lookup(df, lookup_df, "key", how).withColumn("task", spark_partition_id())
    )
    assert [row[:-1] for row in joined] == collect_sorted_tuples(
        df.join(lookup_df, "key", how)
    )
    assert how == "left_anti" or len({row[-1] for row in joined if row[0] == 4}) > 1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_lookup_matches_plain_join(spark, as_if_large, how):
    df = spark.range(3000, numPartitions=3).selectExpr(
        "id", "IF(id % 3 = 0, 100, nullif(id, 1)) AS key"
    )
    lookup_df = spark.range(0, 4000, 100).selectExpr(
        "nullif(id, 0) AS key", "-id AS value"
    )
    assert_results_equal(
        sparse_lookup(df, lookup_df, "key", how), df.join(lookup_df, "key", how)
    )
    assert_results_equal(
        sparse_lookup(df, lookup_df.limit(0), "key", how),
        df.join(lookup_df.limit(0), "key", how),
    )


@pytest.mark.parametrize("join", [lookup, sparse_lookup])
def test_int_and_bigint_join_keys_match(spark, as_if_large, join):
    df = spark.range(300, numPartitions=3).selectExpr("id % 5 AS key")
    assert join(df, spark.range(5).selectExpr("int(id) AS key"), "key").count() == 300


def test_prefilter_keeps_all_matches_with_few_false_positives_and_preserves_partitioning(
    spark,
):
    df = spark.range(20_000, numPartitions=4)
    candidates_df, unmatched_df = prefilter_rows(
        df, spark.range(0, 20_000, 20), "xxhash64(id)"
    )
    candidate_ids = {row.id for row in candidates_df.collect()}
    assert candidate_ids >= set(range(0, 20_000, 20)) and len(candidate_ids) < 1010
    partition_by_id = dict(unmatched_df.select("id", spark_partition_id()).collect())
    assert partition_by_id == {
        row_id: row_id // 5000
        for row_id in range(20_000)
        if row_id not in candidate_ids
    }


def test_connected_components_handle_long_chain_star_and_duplicate_edges(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((99, leaf) for leaf in range(50, 99)),
        (101, 100),
        (100, 101),
        (102, 102),
    ]
    expected = [0] * 40 + list(range(40, 50)) + [50] * 50 + [100, 100, 102]
    assert local_component_roots(103, *np.transpose(edges)).tolist() == expected
    with scratch_tables(spark, "components") as store:
        actual = connected_components(
            create_small_dataframe(spark, edges, "node bigint, root bigint"), store
        ).collect()
    assert sorted(map(tuple, actual)) == [
        (node, root) for node, root in enumerate(expected) if node != root
    ]


def test_slices_are_range_partitioned_by_id_and_track_weights(spark):
    df = select_keyed_texts(
        documents(
            spark, [*EDGE_CASE_ROWS, *((i * 37 % 500 - 250, "a") for i in range(500))]
        )
    )
    slices = Slices.cut(df, lit(2), slice_weight=50)
    partitioned_df = slices.arrange(slices.locate(df), "row_key").select(
        "doc_id", "slice_no", spark_partition_id()
    )
    ids, slice_ids, partition_ids = zip(*partitioned_df.collect())
    assert list(ids) == sorted(ids, key=lambda doc_id: (doc_id is None, doc_id or 0))
    assert slice_ids == partition_ids and len(slices) > 15
    assert [2 * n_rows for n_rows in Counter(slice_ids).values()] == slices.weights


def test_bounded_sample_respects_limit_and_is_independent_of_partitioning(spark):
    df = spark.range(5000)
    sample = collect_sorted_tuples(bounded_sample(df, "id", 100))
    assert len(sample) == 100 and sample == collect_sorted_tuples(
        bounded_sample(df.repartition(3), "id", 100)
    )
    assert bounded_sample(df, "id", 5000) is df


def test_binary_files_round_trip(spark, work):
    layout = FileLayout(b"MADEUP01", {"bytes": "u1", "numbers": "<i8"})
    contents = [
        (layout.pack(bytes=range(length), numbers=[-length]),)
        for length in (0, 13, 256)
    ]
    write_binary_files(
        create_small_dataframe(spark, contents, "content binary").coalesce(1), work
    )
    files = [
        layout.unpack(content)
        for (content,) in read_binary_files(spark, work).collect()
    ]
    assert sorted(
        (file["bytes"].tolist(), file["numbers"].tolist()) for file in files
    ) == [(list(range(length)), [-length]) for length in (0, 13, 256)]
    with pytest.raises(ValueError, match="doesn't start with"):
        layout.unpack(b"something else altogether")


def test_scratch_tables_are_cleaned_up_on_failure(spark):
    with pytest.raises(Crash), scratch_tables(spark, "failing") as store:
        file_path = store(spark.range(3)).inputFiles()[0]
        raise Crash
    assert not Folder(spark, file_path).exists()

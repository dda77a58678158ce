"""Tests for detecting benchmark leaks, both verbatim and with substituted values. All questions are synthetic."""

from collections import Counter

import pytest

from tests.llm.support import (
    LONG_TEXT,
    assert_edge_case_rows_preserved,
    documents,
    generate_text,
    read_sample_rows,
    split_words,
)
from wardlight.llm import decontamination
from wardlight.llm.decontamination import find_leaks, flag_contaminated
from wardlight.llm.documents import SCHEMAS
from wardlight.llm.queries import contaminated_documents
from wardlight.sources.tables import create_small_dataframe

QUESTION_TEMPLATE = "{0} walks {2} {4} to the market and then {1} carries {3} baskets home. How far does {0} walk with {1} in all?"
QUESTION = QUESTION_TEMPLATE.format("Alice", "Omar", 3, 12, "km")
SHORT_QUESTION = "What is the longest river that flows through Peru?"
NUMERIC_QUESTION = "Sort 4, 9, 2, 7, 1, 8, 3, 6, 5, 10, 12, 11 and 13."
PRICE_TEMPLATE = "At {0} {1} pays {2} for a shirt, {3} for a hat and {4} for socks. What has {1} spent?"
PRICE_QUESTION = PRICE_TEMPLATE.format("4:30", "Anna Lena", "$12", "$5.50", "$3")
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (2, SHORT_QUESTION),
    (3, NUMERIC_QUESTION),
    (4, "Why is that so?"),
    (5, PRICE_QUESTION),
]

# Maps each text to its expected (item_id, is_verbatim), or None if it contains no leak.
CASES = {
    QUESTION: (1, True),
    QUESTION.upper(): (1, True),
    QUESTION.lower(): (1, True),
    QUESTION.title(): (1, True),
    QUESTION.replace(" ", " |\n"): (1, True),
    " ".join(QUESTION.split()[:13]): (1, True),
    " ".join(QUESTION.split()[:12]): None,
    QUESTION_TEMPLATE.format("Bianca", "Jörg", "1,250.5", "seven", "miles"): (1, False),
    QUESTION_TEMPLATE.format("Omar", "Alice", 12, 3, "km"): (1, False),
    QUESTION_TEMPLATE.format("Bianca", "Jörg", 5, 7, "miles").replace(
        "does Bianca", "does Carla"
    ): None,
    QUESTION_TEMPLATE.format("Bianca", "Bianca", 5, 7, "miles"): None,
    QUESTION_TEMPLATE.format("Bianca", "Jörg", "many", "heavy", "steps"): None,
    QUESTION_TEMPLATE.format(
        "Mary Ann", "Jean-Luc", "twenty-five", "two hundred", "miles"
    ): (1, False),
    QUESTION_TEMPLATE.format("Bianca", "Jörg", "3 1/2", "2 dozen", "miles"): (1, False),
    QUESTION_TEMPLATE.format("Mary Ann", "Jean Luc", "twenty five", 7, "miles").replace(
        "does Mary Ann", "does Mary Lou"
    ): None,
    PRICE_QUESTION: (5, True),
    PRICE_QUESTION.lower(): (5, True),
    PRICE_TEMPLATE.format("nine", "Tom", "15 euros", "eight euros", "2 euros"): (
        5,
        False,
    ),
    SHORT_QUESTION: (2, True),
    SHORT_QUESTION.replace("Peru", "Chad"): (2, False),
    SHORT_QUESTION.replace("Peru", "Papua New Guinea"): (2, False),
    NUMERIC_QUESTION: (3, True),
    "Sort 5, 1, 7, 2, 3, 9, 4, 8, 6, 20, 21, 22 and 23.": None,
    "Why is that so?": (4, True),
    "Why is that not so?": None,
}


def benchmark(spark, items):
    return create_small_dataframe(spark, items, SCHEMAS["benchmark"])


@pytest.mark.parametrize("is_large", [False, True])
def test_distinguishes_leaks_from_similar_texts(spark, request, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    # The prefix makes every case span a segment boundary.
    docs = documents(
        spark,
        [f"{generate_text(text, 505)} {text} {generate_text(0, 20)}" for text in CASES],
    )
    actual = {
        row.doc_id: (row.item_id, row.is_verbatim)
        for row in find_leaks(docs, benchmark(spark, BENCHMARK_ITEMS)).collect()
    }
    assert {text: actual.get(doc_id) for doc_id, text in enumerate(CASES)} == CASES


def test_placeholder_heavy_windows_count_towards_match_length_and_consistency(spark):
    template = "{0} drives {2} km in {3} hours. {1} drives {4} {6} in {5} hours. Who is faster?"
    variant = template.format("Sam", "Eve", 40, 5, 70, 4, "km")
    clean = [
        variant.replace("Eve", "Sam"),
        variant.replace("70 km", "70 miles"),
        variant.replace("drives", "and"),
    ]
    items = benchmark(spark, [(1, template.format("Tom", "Ann", 60, 2, 90, 3, "km"))])
    leaks = find_leaks(documents(spark, [variant, *clean]), items).collect()
    assert [(row.doc_id, row.n_matched, row.is_verbatim) for row in leaks] == [
        (0, 17, False)
    ]


def test_leaks_are_unchanged_when_all_windows_are_treated_as_common(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MOST_SHARERS", 0)
    leaks = find_leaks(
        documents(spark, CASES), benchmark(spark, BENCHMARK_ITEMS)
    ).collect()
    actual = {row.doc_id: (row.item_id, row.is_verbatim) for row in leaks}
    assert {text: actual.get(doc_id) for doc_id, text in enumerate(CASES)} == CASES


def test_common_windows_cause_no_missed_leaks_or_join_explosion(spark, monkeypatch):
    prefix = "answer the following question by choosing the best option below"
    prefixed_items = [
        (item_id, f"{prefix} topic{generate_text(item_id, 20)}")
        for item_id in range(100)
    ]
    templated_items = [
        (item_id, QUESTION_TEMPLATE.format("Alice", "Omar", item_id, 7, "km"))
        for item_id in range(100, 200)
    ]
    # Only this item has three distinct names, so a text with three names cannot match any other item.
    templated_items.append((200, QUESTION.replace("does Alice", "does Eve")))
    variant = QUESTION_TEMPLATE.format("Bianca", "Jörg", 5, 8, "miles")
    item_ids_by_text = {
        " ".join(prefixed_items[57][1].split()[:13]): [57],
        templated_items[42][1]: range(100, 200),
        variant: range(100, 200),
        variant.replace("does Bianca", "does Carla"): [200],
    }
    clean = [
        " ".join(prefixed_items[57][1].split()[:12]),
        *(f"{prefix} {generate_text(seed, 20)}" for seed in range(100, 400)),
    ]

    original_matches = decontamination._matches
    captured = []
    monkeypatch.setattr(
        decontamination,
        "_matches",
        lambda *args: captured.append(original_matches(*args)) or captured[-1],
    )
    leaks = find_leaks(
        documents(spark, [*item_ids_by_text, *clean]),
        benchmark(spark, prefixed_items + templated_items),
    )
    expected = [
        (doc_id, item_id)
        for doc_id, item_ids in enumerate(item_ids_by_text.values())
        for item_id in item_ids
    ]
    assert sorted(map(tuple, leaks.select("doc_id", "item_id").collect())) == expected
    assert captured[0].count() < 10 * len(clean)


@pytest.mark.parametrize("is_large", [False, True])
def test_shared_passage_matching_equals_per_item_matching(
    spark, monkeypatch, request, is_large
):
    def make_item_text(item_id):
        question = QUESTION_TEMPLATE.format(
            "Alice", "Omar", item_id, 7 if item_id < 35 else item_id + 100, "km"
        )
        return f"{generate_text(item_id, item_id % 3)} {question} {generate_text(item_id, 9)} with Omar"

    items = benchmark(
        spark, [(item_id, make_item_text(item_id)) for item_id in range(40)]
    )
    variant = QUESTION_TEMPLATE.format("Bianca", "Jörg", 5, 8, "miles")
    # Matches the shared passage, then continues like item 3 but with an inconsistent name.
    inconsistent = f"{variant} {generate_text(3, 9)} with Carla"
    docs = documents(
        spark,
        [
            (0, variant),
            (None, variant),
            (2, inconsistent),
            (3, make_item_text(4)),
            (4, make_item_text(38)),
        ],
    )
    with monkeypatch.context() as patch:
        patch.setattr(decontamination, "MOST_SHARERS", 1000)
        per_item_leaks = find_leaks(docs, items).collect()
    if is_large:
        request.getfixturevalue("as_if_large")
    leaks = find_leaks(docs, items)
    assert Counter(leaks.collect()) == Counter(per_item_leaks)
    totals = {
        row.doc_id: (row.n_items, row.n_matched)
        for row in flag_contaminated(docs, leaks).collect()
    }
    # Item 7 has the same number in both placeholders, so 5 and 8 don't match it.
    assert [totals[0], totals[None], totals[2]] == [
        (39, 39 * 23),
        (39, 39 * 23),
        (38, 38 * 23),
    ]


def test_items_shorter_than_window_require_full_verbatim_match(spark):
    question = "Who wrote the novel Pride and Prejudice?"
    texts = [
        question,
        f"{generate_text(1, 1022)} {question.upper()}",
        "define: osmosis",
        question.replace("Pride", "Envy"),
        "Define",
    ]
    leaks = find_leaks(
        documents(spark, texts),
        benchmark(spark, [(1, question), (2, "Define osmosis."), (3, "?")]),
    )
    actual = leaks.select("doc_id", "item_id", "n_matched", "is_verbatim").collect()
    assert sorted(map(tuple, actual)) == [
        (0, 1, 7, True),
        (1, 1, 7, True),
        (2, 2, 2, True),
    ]


def test_handles_edge_case_documents_and_benchmark_items(
    spark, odd_documents, no_documents
):
    suffix = " ".join(LONG_TEXT.split()[-20:])
    items = [
        (1, None),
        (2, ""),
        (None, suffix),
        *[(3, generate_text("repeated", 40))] * 2,
        (3, generate_text("one id", 30)),
    ]
    flags = flag_contaminated(
        odd_documents, find_leaks(odd_documents, benchmark(spark, items))
    ).collect()
    assert_edge_case_rows_preserved(flags)
    assert sorted(tuple(row) for row in flags if row.contaminated) == [
        (6, True, 1, 20),
        *[(7, True, 1, 40)] * 3,
        (8, True, 1, 30),
    ]
    assert find_leaks(odd_documents, benchmark(spark, [])).isEmpty()
    assert flag_contaminated(
        no_documents, find_leaks(no_documents, benchmark(spark, items))
    ).isEmpty()


def test_flags_sample_documents_with_13_gram_overlap(spark, small):
    def extract_ngrams(row):
        words = split_words(row["text"])
        return set(zip(*(words[start:] for start in range(13))))

    benchmark_ngrams = set().union(
        *map(extract_ngrams, read_sample_rows(small, "benchmark"))
    )
    expected = {
        row["doc_id"]: bool(extract_ngrams(row) & benchmark_ngrams)
        for row in read_sample_rows(small, "documents")
    }
    assert any(expected.values())
    assert (
        dict(
            contaminated_documents(spark, small)
            .select("doc_id", "contaminated")
            .collect()
        )
        == expected
    )

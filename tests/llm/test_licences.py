"""Tests for detecting declared and inherited licences. All files and copyright holders are fictional."""

import math
import textwrap
from collections import Counter

import pytest

from tests.llm.support import (
    LONG_TEXT,
    assert_edge_case_rows_preserved,
    generate_text,
    split_words,
)
from wardlight.llm.licence_templates import TEMPLATES, LICENCE_TEXTS
from wardlight.llm.licences import UNRECOGNISED, TemplateMatcher, scan_licences
from wardlight.sources.tables import create_small_dataframe

MIT = f"MIT License\n\nCopyright (c) 2019 Some One\n\n{LICENCE_TEXTS['MIT'][0]}"
GPL_NOTICE = "This work is licensed under the GNU General Public License, version 3."


def test_cosine_similarity_matches_reference_tfidf():
    def count_terms(text):
        words = split_words(text)
        return Counter([*words, *zip(words, words[1:])])

    doc_freq = Counter(
        term
        for _, term in {
            (licence, term) for licence, text in TEMPLATES for term in count_terms(text)
        }
    )
    n_licences = len(dict(TEMPLATES))

    def vectorise(text):
        weights = {
            term: (1 + math.log(count))
            * (1 + math.log((1 + n_licences) / (1 + doc_freq[term])))
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    texts = [
        MIT,
        f"{generate_text(1, 9)} {GPL_NOTICE}",
        "the the Apache License or so",
        "Available under CC BY-SA 4.0, mostly",
    ]
    templates = [vectorise(text) for _, text in TEMPLATES]
    expected = [
        max(
            sum(w * template.get(t, 0) for t, w in vector.items())
            for template in templates
        )
        for vector in map(vectorise, texts)
    ]
    assert [
        cosine for *_, cosine in TemplateMatcher(TEMPLATES, 0.01).matches(texts)
    ] == pytest.approx(expected)


def test_detects_notices_at_any_position_and_distinguishes_similar_licences():
    def make_source_file(notice):
        lines = [
            "Copyright (c) 2021 Acme.",
            "All rights reserved.",
            "",
            *textwrap.wrap(" ".join(notice.split()), 60),
        ]
        return "".join(f"// {line}\n" for line in lines) + generate_text(2, 400)

    expected = {
        **{
            make_source_file(notices[0]): licence
            for licence, notices in LICENCE_TEXTS.items()
        },
        **{
            f"{generate_text(3, 50)}\n{notice}": licence
            for licence, notice in TEMPLATES
            if "\n" not in notice
        },
        f"{LONG_TEXT}\n{GPL_NOTICE}": "GPL-3.0",
        "This code is available under the Apache License, Version 2.0": "Apache-2.0",
        **dict.fromkeys(
            [
                "",
                "Mit.",
                "She studied at the MIT.",
                "Licensed under the Frobnitz License.",
                generate_text(4, 300),
            ]
        ),
    }
    matches = TemplateMatcher(TEMPLATES, 0.6).stated_licences(list(expected))
    assert [match and match[0] for match in matches] == list(expected.values())


def test_detects_inline_notices():
    prefix, suffix = (
        " ".join(split_words(generate_text(seed, 200))) for seed in (5, 6)
    )
    expected = {
        "Copyright 2021 Jane Doe. Released under the MIT License.": "MIT",
        f"All rights reserved.\n{prefix} released under the\nMIT License {suffix}": "MIT",
        **{
            f"{prefix} {' '.join(split_words(notice))} {suffix}": licence
            for licence, notice in TEMPLATES
        },
        f"{prefix} this work is licensed under the Frobnitz License {suffix}": None,
        f"{prefix} she studied at the MIT {suffix}": None,
        f"{prefix} all rights": None,
        f"reserved {suffix}": None,
    }
    matcher = TemplateMatcher(TEMPLATES, 0.6)
    assert [
        match and match[0] for match in matcher.stated_licences(list(expected))
    ] == list(expected.values())
    assert [matcher.stated_licences(texts) for texts in ([], [""], [GPL_NOTICE])] == [
        [],
        [None],
        [("GPL-3.0", 1)],
    ]


@pytest.mark.parametrize("is_large", [False, True])
def test_file_inherits_from_nearest_ancestor_licence_file(spark, request, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    files = {
        "a/LICENSE": (MIT, "MIT", "a/LICENSE"),
        "a/x/y/deep.py": ("pass", "MIT", "a/LICENSE"),
        "/a//slashes.py": (None, "MIT", "a/LICENSE"),
        "a/own.py": (f"# {GPL_NOTICE}", "GPL-3.0", "a/own.py"),
        "a/lib/Copying.txt": (GPL_NOTICE, "GPL-3.0", "a/lib/Copying.txt"),
        "a/lib/LICENSE-OTHER": ("Ask us first.", UNRECOGNISED, "a/lib/LICENSE-OTHER"),
        "a/lib/z/inner.c": ("", "GPL-3.0", "a/lib/Copying.txt"),
        "a/vendor/LICENCE": ("Ask us first.", UNRECOGNISED, "a/vendor/LICENCE"),
        "a/vendor/closed.c": ("", UNRECOGNISED, "a/vendor/LICENCE"),
        "ab/license.py": (GPL_NOTICE, "GPL-3.0", "ab/license.py"),
        "ab/sibling.py": ("pass", None, None),
        "": ("pass", None, None),
        None: ("pass", None, None),
    }
    rows = [(0, path, text) for path, (text, *_) in files.items()]
    docs = create_small_dataframe(
        spark, rows, "doc_id bigint, path string, text string"
    )
    actual = scan_licences(docs.union(docs)).collect()
    assert Counter((row.path, row.licence, row.stated_in) for row in actual) == {
        (path, licence, stated_in): 2 for path, (_, licence, stated_in) in files.items()
    }
    assert all(
        row.is_inherited == (row.stated_in not in (None, row.path)) for row in actual
    )


def test_edge_case_rows_with_path_inherit_root_licence(
    spark, odd_documents, no_documents
):
    path_expr = "CASE doc_id WHEN 4 THEN 'LICENSE' ELSE 'docs/' || doc_id END AS path"
    actual = scan_licences(odd_documents.selectExpr("*", path_expr)).collect()
    assert_edge_case_rows_preserved(actual)
    assert all(row.licence == (row.path and UNRECOGNISED) for row in actual)
    assert scan_licences(no_documents.selectExpr("*", path_expr)).isEmpty()

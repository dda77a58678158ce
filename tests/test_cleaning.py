"""Tests for cleaning, diagnosis grouping and scoring with a pretrained forest."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import (
    encounter,
    make_input_df,
    collect_dicts,
    scored_row,
    collect_sorted_tuples,
)
from wardlight.fields import CATEGORICAL_FEATURES, FEATURES, FIELDS, NUMERIC_FEATURES
from wardlight.functions.diagnosis import ICD9_CHAPTERS, DiagnosisGroups
from wardlight.functions.literals import to_sql_literals
from wardlight.operators.cleaning import clean_for_scoring, prepare_history
from wardlight.operators.scoring import Forest
from wardlight.plans import inputs
from wardlight.sources.tables import create_small_dataframe

CHAPTERS = DiagnosisGroups()


def map_codes_to_groups(spark, codes, groups=CHAPTERS):
    codes_df = create_small_dataframe(spark, [[code] for code in codes], "code string")
    return dict(codes_df.selectExpr("code", groups.of("code")).collect())


def reference_diagnosis_group(code):
    if code[:1] in ("V", "v", "E", "e"):
        return "supplemental" if code[0] in "Vv" else "injury"
    prefix = code.split(".")[0]
    if re.fullmatch("[1-9][0-9]*", prefix):
        return next(
            (name for name, low, high in ICD9_CHAPTERS if low <= int(prefix) <= high),
            "unknown",
        )
    return "unknown"


def test_default_icd9_chapters_match_sample_table(spark, tiny):
    assert inputs.load_diagnosis_groups(spark, tiny) == CHAPTERS


def test_groups_edge_case_diagnosis_codes(spark):
    unknown = [
        None,
        "",
        "?",
        "008",
        ".5",
        "1000",
        " 428",
        "428 ",
        "428\n",
        "+428",
        "٤٢٨",
        "9" * 30,
        "I50.9",
    ]
    known = {
        "250.": "endocrine",
        "250.x.y": "endocrine",
        "v10": "supplemental",
        "endocrine": "injury",
    }
    assert (
        map_codes_to_groups(spark, [*unknown, *known])
        == dict.fromkeys(unknown, "unknown") | known
    )


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text("0123456789.VvEe -\n", max_size=6), min_size=50, max_size=100))
def test_diagnosis_grouping_matches_reference(spark, codes):
    codes = [*codes, *map(str, range(1002))]
    assert map_codes_to_groups(spark, codes) == {
        code: reference_diagnosis_group(code) for code in codes
    }


def test_supports_custom_ranges_with_gaps(spark):
    groups = DiagnosisGroups((("it's low", 5, 9), ("high", 2000, 2001)))
    expected = {
        "4": "unknown",
        "5": "it's low",
        "10": "unknown",
        "2001.1": "high",
        "2002": "unknown",
    }
    assert map_codes_to_groups(spark, expected, groups) == expected


def test_rejects_overlapping_ranges():
    with pytest.raises(ValueError, match="overlap"):
        DiagnosisGroups((("low", 1, 10), ("high", 10, 20)))


def test_string_literals_are_escaped_against_sql_injection(spark):
    values = ["'); DROP TABLE x; --", "\\", "${spark.master}", "a\nb", "é", "", '"NaN"']
    assert spark.sql(f"SELECT array({to_sql_literals(values)})").first()[0] == values


def test_null_disposition_is_dropped_for_scoring_but_kept_for_training(spark):
    dispositions = [1, None, 11, 13, 14, 19, 20, 21, 22]
    rows = [
        encounter(row_no=n, discharge_disposition_id=value)
        for n, value in enumerate(dispositions)
    ]
    history_df = make_input_df(spark, "encounter_history", rows)
    assert collect_sorted_tuples(
        clean_for_scoring(history_df, CHAPTERS, ["row_no"]).select("row_no")
    ) == [(0,), (8,)]
    assert collect_sorted_tuples(
        prepare_history(history_df, CHAPTERS).select("row_no")
    ) == [(0,), (1,), (8,)]


def test_missing_values_are_filled(spark):
    null_row = dict.fromkeys(FIELDS) | {"row_no": 1, "discharge_disposition_id": 0}
    history_df = make_input_df(
        spark,
        "encounter_history",
        [null_row | {"race": "?", "gender": '"NaN"', "age": ""}],
    )
    filled = {
        name: 0 if name in NUMERIC_FEATURES else "unknown" for name in FEATURES
    } | {"age": ""}

    expected_scoring_row = filled | {"encounter_id": None, "patient_nbr": None}
    assert collect_dicts(clean_for_scoring(history_df, CHAPTERS, [])) == [
        expected_scoring_row
    ]
    expected_training_row = filled | {
        "row_no": 1,
        "patient_nbr": 0,
        "gender": '"NaN"',
        "readmitted": 1,
    }
    assert collect_dicts(prepare_history(history_df, CHAPTERS)) == [
        expected_training_row
    ]


def make_forest(spark, nodes):
    categories = {name: [scored_row()[name]] for name in CATEGORICAL_FEATURES} | {
        "race": ["White", "O'Neill's"]
    }
    encoder_df = make_input_df(
        spark,
        "model_encoder",
        [{"feature": k, "categories": v} for k, v in categories.items()],
    )
    columns = ("tree_no", "node_no", "is_leaf", "feature", "threshold", "leaf_proba")
    return Forest.from_tables(
        encoder_df,
        make_input_df(
            spark, "model_nodes", [dict(zip(columns, node)) for node in nodes]
        ),
    )


def test_forest_averages_leaf_probabilities_and_flags_unseen_categories(spark):
    stump = [
        (1, 1, False, "race", 0.0, 0.0),
        (1, 2, True, "", 0.0, 0.25),
        (1, 3, True, "", 0.0, 0.5),
    ]
    model = make_forest(spark, [*stump, (2, 1, True, "", 0.0, 0.75)])
    rows = [
        scored_row(),
        scored_row(encounter_id=2, race="O'Neill's"),
        scored_row(encounter_id=3, age="?"),
    ]
    scored_df = model.score(
        make_input_df(spark, "scored_encounters", rows).select(
            "encounter_id", *FEATURES
        )
    )
    assert collect_sorted_tuples(scored_df.drop(*FEATURES)) == [
        (1, 0, 0.5, 0.5, "ok"),
        (2, 1, 0.375, 0.625, "ok"),
        (3, -1, -1.0, -1.0, "unseen_category"),
    ]


def test_rejects_forest_with_missing_nodes(spark):
    with pytest.raises(ValueError, match="lacks"):
        make_forest(
            spark, [(1, 1, False, "race", 0.0, 0.0), (1, 2, True, "", 0.0, 0.25)]
        )

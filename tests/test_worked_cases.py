"""Tests for queries on small synthetic inputs against hand-computed results."""

from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest
from pytest import approx

from tests.support import (
    at,
    append_input_rows,
    encounter,
    scored_row,
    collect_sorted_tuples,
)
from wardlight.fields import CATEGORICAL_FEATURES, FIELDS
from wardlight.learning.features import CategoryCodes
from wardlight.plans import feed, history, models, training, ward
from wardlight.sources.files import Folder, JsonStateStore

MONDAY = date(2025, 3, 3)
NEXT_MONDAY = date(2025, 3, 10)
KNOWN_CATEGORIES = [
    "No",
    "White",
    "Black",
    "Female",
    "[50-60)",
    "circulatory",
    "endocrine",
    "supplemental",
]


@pytest.fixture
def given(tiny, data):
    """Set up a single-tree model and return a function that appends rows to an input table.

    The model scores 0.25 for a one-day stay, exactly 0.5 for two days, and 0.75 for longer stays.
    """
    split = {
        "tree_no": 0,
        "is_leaf": False,
        "feature": "time_in_hospital",
        "leaf_proba": 0.0,
    }
    leaf = {"tree_no": 0, "is_leaf": True, "feature": "", "threshold": 0.0}
    nodes = [
        split | {"node_no": node_no, "threshold": days}
        for node_no, days in [(1, 1.0), (3, 2.0)]
    ]
    nodes += [
        leaf | {"node_no": node_no, "leaf_proba": proba}
        for node_no, proba in [(2, 0.25), (6, 0.5), (7, 0.75)]
    ]
    append_input_rows(data, "model_nodes", nodes)
    append_input_rows(
        data,
        "model_encoder",
        [
            {"feature": name, "categories": KNOWN_CATEGORIES}
            for name in CATEGORICAL_FEATURES
        ],
    )
    append_input_rows(
        data, "diagnosis_ranges", pq.read_table(f"{tiny}/diagnosis_ranges.parquet")
    )

    def append_rows(table, columns, *rows):
        row_factories = {
            "encounter_history": encounter,
            "encounter_feed": encounter,
            "scored_encounters": scored_row,
        }
        row_overrides = (
            dict(zip(columns.split(), row, strict=True), row_no=i)
            for i, row in enumerate(rows)
        )
        append_input_rows(
            data,
            table,
            [
                row_factories.get(table, dict)(**overrides)
                for overrides in row_overrides
            ],
        )

    return append_rows


@pytest.fixture
def result(spark, data):
    return lambda query, *args: collect_sorted_tuples(query(spark, data, *args))


def test_feed_unseen_categories_and_top_diagnoses(given, result):
    given(
        "encounter_feed",
        "discharge_disposition_id race age diag_1",
        (11, "dropped", "dropped", "1"),
        (None, "dropped", "dropped", "1"),
        (1, "white", "?", "459.9"),
        (1, "white", "", "390"),
        (1, "White", None, "v10"),
        (1, "White", "[50-60)", "008"),
    )
    assert result(feed.unseen_categories) == [
        ("age", "", 1, 3),
        ("age", "unknown", 2, 2),
        ("diag_1", "unknown", 1, 5),
        ("race", "white", 2, 2),
    ]
    assert result(feed.feed_top_diagnoses) == [
        ("circulatory", 2, 1),
        ("supplemental", 1, 2),
        ("unknown", 1, 3),
    ]


def test_raw_history_reports(given, result):
    given(
        "encounter_history",
        "readmitted discharge_disposition_id age time_in_hospital diag_1 diag_2",
        ("NO", 1, "?", 4, "428", "008"),
        (None, None, None, None, "428", "?"),
        ("no", 1, "[0-10)", 3, "008", "008"),
        (">30", 1, "[0-10)", 9, "", "unknown"),
        ("?", 13, "[0-10)", 9, "1000", "E1"),
    )
    assert result(history.observed_rate_by_diagnosis) == [
        ("circulatory", "unknown", 2, 1, 50.0, 2.0),
        ("unknown", "[0-10)", 1, 1, 100.0, 3.0),
    ]
    assert result(history.unmapped_diagnosis_codes) == [
        ("", 1, 1, 3),
        ("008", 3, 2, 0),
        ("1000", 1, 1, 4),
    ]
    assert result(history.disposition_filter_report) == [
        (None, 1, 0, 1, 1),
        (1, 3, 3, 3, 2),
        (13, 1, 0, 0, 0),
    ]
    assert result(history.invalid_label_rows) == [
        (1, 1, 1, None, "missing", True),
        (2, 1, 1, "no", "misspelt", True),
        (4, 1, 1, "?", "missing", False),
    ]


def test_daily_history_merge_and_label_distribution(given, result):
    given(
        "encounter_history",
        "patient_nbr readmitted",
        (None, "NO"),
        (1, None),
        (2, ">30"),
    )
    midnight = at(days=1)
    day1_rows = [(0, 1), (2, 1), (2, 1), (None, -1)]
    day2_rows = [(1, 0), (2, 0), (None, 0), (3, 0)]
    rows = [
        *((*row, at(days=1, microseconds=-1)) for row in day1_rows),
        *((*row, midnight) for row in day2_rows),
    ]
    given("scored_encounters", "patient_nbr prediction scored_at", *rows)
    assert result(history.history_merge_daily) == [
        (MONDAY, 4, 3, 2, 5),
        (midnight.date(), 4, 1, 1, 6),
    ]
    assert result(history.label_distribution) == [
        ("observed", 0, 1, 1 / 8),
        ("observed", 1, 1, 1 / 8),
        ("predicted", -1, 1, 1 / 8),
        ("predicted", 0, 3, 3 / 8),
        ("predicted", 1, 2, 2 / 8),
    ]


@pytest.fixture
def gappy_history(given):
    """Write a history with ten eligible rows, exactly three missing ``weight`` and four missing ``race``."""
    rows = [
        ("?" if i < 3 else "None", None if i < 4 else "", i, "NO" if i % 4 else "<30")
        for i in range(10)
    ]
    given(
        "encounter_history",
        "weight race time_in_hospital readmitted",
        *rows,
        ("?", "?", 1, ">30"),
    )


def test_keeps_column_when_missing_ratio_equals_threshold(
    spark, data, work, gappy_history, result
):
    missing_stats = {
        name: stats for name, *stats in result(history.sparse_column_drop, work)
    }
    assert (missing_stats["weight"], missing_stats["race"]) == (
        [10, 3, 0.3, False],
        [10, 4, 0.4, True],
    )
    dense_df = spark.read.parquet(f"{work}/dense/version=1")
    assert (
        set(dense_df.columns) == {"row_no", *FIELDS, "readmitted"} - {"race"}
        and dense_df.count() == 10
    )

    history.history_prepare(spark, data, work)
    assert JsonStateStore(spark, f"{work}/prepared_report").read() == {
        "sparse_columns": ["race"]
    }
    training.category_codes(spark, data, work)
    saved_codes = CategoryCodes.load(spark, Folder(spark, f"{work}/codes/version=1"))
    assert saved_codes.frequent["race"] == [["", 0, 6], ["unknown", 1, 4]]


def test_ward_demographic_breakdowns(given, result):
    rows = [
        *[("White", "[5", 1, 2)] * 2,
        ("White", "Z", 0, 0),
        ("white", "a", -1, 999),
        ("", "Z", 1, 1),
    ]
    given("scored_encounters", "race age prediction time_in_hospital", *rows)
    assert result(ward.demographic_counts) == [
        *[("age", "Z", 2), ("age", "[5", 2), ("age", "a", 1)],
        ("gender", "Female", 5),
        *[("race", "", 1), ("race", "White", 3), ("race", "white", 1)],
    ]
    assert result(ward.avg_stay_by_race) == [
        ("", 1.0),
        ("White", 4 / 3),
        ("white", 999.0),
    ]
    assert result(ward.readmissions_by_race) == [
        ("", 1, 0),
        ("White", 2, 1),
        ("white", 0, 0),
    ]
    assert result(ward.readmissions_by_age) == [
        ("Z", 1, 1, 1),
        ("[5", 2, 0, 2),
        ("a", 0, 0, 3),
    ]


def test_top_diagnoses_breaks_tie_at_rank_ten_by_code_point(given, result):
    given(
        "scored_encounters",
        "diag_1",
        *((name,) for name in [*"123456789" * 2, "a", "Z", "é"]),
    )
    assert result(ward.top_diagnoses) == [
        *((str(rank), 2, rank) for rank in range(1, 10)),
        ("Z", 1, 10),
    ]


def test_caseless_panels_ignore_case_and_accents_but_not_whitespace(given, result):
    races = [
        ("Métis", 1),
        ("métis", 1),
        ("Metis", 4),
        ("Metis", 4),
        ("Metis ", 7),
        ("", 8),
    ]
    dosages = ["no", "NÓ", "No", "unknown", "No ", "No"]
    rows = ((*row, dosage) for row, dosage in zip(races, dosages))
    given("scored_encounters", "race time_in_hospital metformin", *rows)
    panel_rows = [
        row
        for row in result(ward.ward_dashboard_caseless)
        if row[0] in ("race", "medication")
    ]
    bucket_stats = {
        (panel, bucket): (n_rows, avg_stay)
        for panel, bucket, n_rows, _, _, avg_stay, *_ in panel_rows
    }
    assert bucket_stats == {
        ("race", "Metis"): (4, 2.5),
        ("race", "Metis "): (1, 7),
        ("race", ""): (1, 8),
        ("medication", "metformin"): (2, 5.5),
    }


def test_30_hour_window_boundary_and_circulatory_alert(given, result):
    given(
        "scored_encounters",
        "encounter_id patient_nbr prediction proba_1 diag_1 scored_at",
        (1, 7, 1, 0.9, "circulatory", at(microseconds=-1)),
        (1, 7, 1, 0.5625, "circulatory", at()),
        (None, 7, 1, 0.6, "circulatory", at(days=-1)),
        (2, 7, 1, 0.99, "Circulatory", at(days=-1)),
        (3, None, 1, 0.99, "circulatory", at(days=-1)),
        (4, 7, 0, 0.1, "circulatory", at(hours=30)),
    )
    assert result(ward.readmitted_last_30h) == [
        (1, 7, "White", "Female", "[50-60)", 0.563, at())
    ]
    assert result(ward.alert_circulatory) == [(7, 3, 1, 0.9, at())]


def test_metrics_at_decision_threshold_and_recall_band_boundary(given, result):
    positives = [0.9, 0.8, 0.5, 0.2, 0.2]
    negatives = [0.8, 0.5, 0.3, 0.0]
    valid_rows = [
        *((1, proba) for proba in positives),
        *((0, proba) for proba in negatives),
    ]
    invalid_rows = [(None, 0.9), (1, None), (1, float("nan")), (1, -1.0)]
    rows = [*((1, "m", *row) for row in valid_rows + invalid_rows), (2, "m", 0, 0.1)]
    given("holdout_scores", "cycle_id model_name readmitted proba_1", *rows)
    assert result(models.classification_metrics) == [
        (1, "m", 3, 1, 3, 2, 5 / 9, 2 / 5, 2 / 3, 1 / 4),
        (2, "m", 1, 0, 0, 0, 1, 0, 0, 0),
    ]
    assert result(models.recall_cutoffs) == [
        (1, "m", "green", 0.2, 1, 3, 0, 5, 1, 5 / 8, 3 / 4),
        (1, "m", "yellow", 0.5, 2, 2, 2, 3, 3 / 5, 3 / 5, 2 / 4),
    ]


def test_deployed_model_backtest_and_rescoring(given, result):
    rows = [
        ("White", 1, "NO"),
        ("White", 2, "NO"),
        ("White", 2, "<30"),
        ("Black", 3, "<30"),
        ("Other", 3, "NO"),
    ]
    given("encounter_history", "race time_in_hospital readmitted", *rows)
    overall_metrics = (1, 2, 0, 1, 1, 0.75, 0.5, 1, 0, 3.5 / 4)
    assert result(models.deployed_model_backtest) == [
        ("age", "[50-60)", *overall_metrics),
        ("race", "Black", 0, 0, 0, 0, 1, 1, 1, 1, 0, None),
        ("race", "Other", 1, 0, 0, 0, 0, 0, 0, 0, 0, None),
        ("race", "White", 0, 2, 0, 1, 0, 2 / 3, 0, 0, 0, 1.5 / 2),
        ("total", "all", *overall_metrics),
    ]

    stored_rows = [
        ("White", 1, 1, 0.625),
        ("White", 2, 1, 0.875),
        ("White", 3, -1, -1.0),
        ("Other", 3, 0, 0.125),
    ]
    given("scored_encounters", "race time_in_hospital prediction proba_1", *stored_rows)
    expected_changes = [
        (-1, 1, 1, -1, 0.75),
        (0, -1, 1, 0.125, -1),
        (1, 0, 2, 0.75, 0.375),
    ]
    assert result(models.rescore_stored_encounters) == expected_changes


def test_joins_latest_prediction_to_latest_outcome(given, result):
    outcomes = [
        (1, "NO"),
        (1, "<30"),
        (2, "NO"),
        (3, "<30"),
        (3, ">30"),
        (4, "<30"),
        (None, "NO"),
    ]
    given("encounter_history", "encounter_id readmitted", *outcomes)
    predictions = [
        (1, 0, 0),
        (1, 1, 0),
        (2, 1, 1),
        (2, -1, 8),
        (3, 1, 0),
        (4, 1, 6),
        (4, 0, 7),
        (None, 1, 0),
    ]
    rows = (
        (encounter_id, prediction, at(days=day))
        for encounter_id, prediction, day in predictions
    )
    given("scored_encounters", "encounter_id prediction scored_at", *rows)
    assert result(models.prediction_outcome_check) == [
        (MONDAY, 0, 1, 0, 1, 0.5, 1, 0.5, 1),
        (NEXT_MONDAY, 0, 0, 1, 0, 0, 0, 0, 0),
    ]


def test_feature_drift_with_and_without_baseline(given, result):
    first_week_rows = [
        ("A", 3, at()),
        ("A", 3, at()),
        ("A", 3, at(days=6)),
        ("a", 7, at(days=7, microseconds=-1)),
    ]
    given(
        "scored_encounters",
        "race time_in_hospital scored_at",
        *first_week_rows,
        ("B", 1, at(days=7)),
    )
    given("encounter_history", "readmitted", (">30",))
    assert {row[2:] for row in result(models.feature_drift)} == {
        (4, 4, None, None),
        (1, 1, None, None),
    }

    given(
        "encounter_history",
        "race time_in_hospital readmitted",
        ("A", 1, "NO"),
        ("B", 3, "NO"),
    )
    drift = {row[:2]: row[2:] for row in result(models.feature_drift)}
    assert len(drift) == 2 * 41
    assert (drift[MONDAY, "race"], drift[NEXT_MONDAY, "race"]) == (
        (4, 1, 0.5, None),
        (1, 0, 0.5, None),
    )
    assert (drift[MONDAY, "time_in_hospital"], drift[MONDAY, "num_procedures"]) == (
        (4, 1, 0.5, 2),
        (4, 0, 0, 0),
    )


def test_model_leaderboard(given, result):
    def make_run_rows(run_id, cycle_id, name, minute=0, **metrics):
        return [
            (run_id, cycle_id, name, "metric", key, value, at(minutes=minute))
            for key, value in metrics.items()
        ]

    given(
        "model_runs",
        "run_id cycle_id model_name kind entry_key num_value logged_at",
        *make_run_rows(
            1, 1, "a", recall=0.75, auc=0.5, accuracy=0.5, training_time_seconds=3.0
        ),
        *make_run_rows(2, 1, "b", recall=0.1, auc=0.75, accuracy=0.5),
        *make_run_rows(2, 1, "b", minute=1, recall=0.74, auc=float("nan")),
        *make_run_rows(3, 2, "a", recall=0.25, auc=0.75, accuracy=1.0),
        *make_run_rows(4, 2, "b", recall=0.9, auc=0.9, training_time_seconds=9.0),
        *make_run_rows(5, 2, "c", recall=0.125, auc=1.0, accuracy=1.0),
    )
    assert result(models.model_leaderboard) == [
        ("a", 2, 1, 0.5, 0.625, 0.75, 3),
        ("b", 1, 1, 0.74, 0.75, 0.5, 0),
        ("c", 1, 0, 0.125, 1, 1, 0),
    ]


def test_quality_band_boundaries(given, result):
    boundary_metrics = {
        "accuracy": 0.85,
        "auc": 0.7,
        "recall": 0.8,
        "precision": 0.8499,
    }
    low_metrics = {"accuracy": 0.6999, "recall": 0.6, "Precision": 0.9}
    rows = [
        (site, "m", *sample, at())
        for site, samples in enumerate([boundary_metrics, low_metrics])
        for sample in samples.items()
    ]
    superseded = [
        (0, "m", "auc", 0.1, at()),
        (0, "m", "auc", 0.99, at(hours=-1)),
        (0, "m", "auc", None, at(hours=1)),
    ]
    given(
        "metric_samples",
        "site_id model_name metric metric_value scraped_at",
        *rows,
        *superseded,
    )
    assert result(models.model_dashboard) == [
        (
            0,
            "m",
            0.85,
            0.7,
            0.8,
            0.8499,
            None,
            None,
            "green",
            "yellow",
            "green",
            "yellow",
            at(),
        ),
        (
            1,
            "m",
            0.6999,
            None,
            0.6,
            None,
            None,
            None,
            "red",
            None,
            "yellow",
            None,
            at(),
        ),
    ]


def test_metrics_file_must_be_single_object_and_last_duplicate_key_wins(given, result):
    overridden_values = ["null", "5", '"text"', "[1]", '{"auc":"x"}']
    valid_bodies = [f'{{"m":{value},"m":{{"auc":0.5}}}}' for value in overridden_values]
    valid_bodies.append('{"\\u006d" : {"auc":true,"auc":5e-1}}')
    invalid_values = [
        "null",
        "5",
        '"{}"',
        '{"auc":"1"}',
        '{"auc":[1]}',
        '{"auc":NaN}',
        '{"auc":1,"auc":{}}',
    ]
    invalid_bodies = [
        *(f'{{"m":{{"auc":1}},"k":{value}}}' for value in invalid_values),
        '{"m":{"auc":1}}],"y":[1',
        "{}",
        None,
    ]
    given("metric_files", "file_id body", *enumerate([*valid_bodies, *invalid_bodies]))
    actual = [
        (file_id, *rest) for file_id, _, _, *rest in result(models.metric_files_flatten)
    ]
    assert actual == [
        (file_id, "m", "auc", 0.5) for file_id in range(len(valid_bodies))
    ]

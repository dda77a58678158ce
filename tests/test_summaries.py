"""Tests for exact and approximate summaries against independently computed ranks and counts."""

import random
from pathlib import Path

import numpy as np
import pytest

from tests.support import (
    at,
    append_input_rows,
    encounter,
    scored_row,
    collect_sorted_tuples,
)
from wardlight.operators import panels, profile
from wardlight.plans import feed, ward
from wardlight.sources.files import VersionedDirectory
from wardlight.sources.tables import create_small_dataframe


def test_approximate_quartiles_are_input_values_within_rank_tolerance(spark):
    df = spark.range(60_000).selectExpr("id * id AS square", "int(NULL) AS empty")
    empty_stats, square_stats = collect_sorted_tuples(
        profile.approximate_quartiles(df, df.columns)
    )
    assert empty_stats == ("empty", 0, None, None, None)
    ranks = np.sqrt(square_stats[2:]) + 1
    assert (ranks % 1 == 0).all() and abs(ranks - [15_000, 30_000, 45_000]).max() <= 61


def read_briefing(spark, work):
    return Path(
        VersionedDirectory(spark, f"{work}/briefing").current(), "feed.txt"
    ).read_text()


def test_briefing_shows_placeholder_until_feed_exists(spark, data, work):
    assert {row.n_values for row in feed.feed_profile(spark, data, work).collect()} == {
        0
    }
    assert "no encounter feed" in read_briefing(spark, work)

    append_input_rows(
        data,
        "encounter_feed",
        [encounter(row_no=i, race=f"race {i}") for i in range(7)],
    )
    feed.feed_profile(spark, data, work)
    assert "p75" in read_briefing(spark, work)
    assert "race 4" in read_briefing(spark, work) and "race 5" not in read_briefing(
        spark, work
    )


def test_distinct_patient_estimates_are_within_five_percent(spark):
    rng = random.Random(4)
    patients_by_day = [
        [None],
        [1, 1, None],
        *([rng.randrange(30_000) for _ in range(n)] for n in (40, 9000, 20_000)),
    ]
    rows = [
        (patient, at(days=day, hours=23))
        for day, patients in enumerate(patients_by_day)
        for patient in patients
    ]
    scored_df = create_small_dataframe(
        spark, rows, "patient_nbr bigint, scored_at timestamp"
    )
    seen = set()
    for patients, (_, n_rows, daily_count, cumulative_count) in zip(
        patients_by_day,
        collect_sorted_tuples(panels.estimate_distinct_patients(scored_df)),
        strict=True,
    ):
        seen |= set(patients) - {None}
        assert n_rows == len(patients)
        assert [daily_count, cumulative_count] == pytest.approx(
            [len(set(patients) - {None}), len(seen)], rel=0.05, abs=2
        )


def test_panels_handle_empty_input(spark, data):
    append_input_rows(data, "scored_encounters", [])
    append_input_rows(data, "encounter_messages", [])
    assert collect_sorted_tuples(ward.headline_stats(spark, data)) == [
        (0, None, None, 0, None, None)
    ]
    assert [
        n_rows
        for _, n_rows in collect_sorted_tuples(ward.medication_usage(spark, data))
    ] == [0] * 5
    assert [
        row[1:] for row in collect_sorted_tuples(ward.alert_board(spark, data))
    ] == [(0, None)] * 4
    assert ward.readmissions_last_30_days(spark, data).isEmpty()
    assert ward.ward_dashboard_refresh(spark, data).isEmpty()


def test_dashboard_refresh_replaces_all_panels(spark, data, work):
    for hour in (0, 1):
        append_input_rows(
            data, "scored_encounters", [scored_row(scored_at=at(hours=hour))]
        )
        dashboard_df = ward.ward_dashboard_refresh(spark, data, work)
    assert collect_sorted_tuples(dashboard_df.filter("panel = 'total'")) == [
        ("total", "all", 2, 2, 0, 1.0, 100.0, 75.0)
    ]
    current_version_dir = VersionedDirectory(spark, f"{work}/dashboard").current()
    for name in ("recent_readmitted", "readmissions_per_batch"):
        assert spark.read.parquet(f"{current_version_dir}/{name}").count() == 2

"""Data skew helpers (one hot key holds a third of all rows) and a test of the audit's duplicate detection."""

import random

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    at,
    make_input_df,
    collect_dicts,
    scored_row,
    collect_sorted_tuples,
)
from wardlight.operators import quality
from wardlight.session import materialise

HOT_KEY = 7


@pytest.fixture
def chance():
    return random.Random(5)


def generate_skewed_keys(chance, n_rows, n_keys):
    return [HOT_KEY if n % 3 == 0 else chance.randrange(n_keys) for n in range(n_rows)]


def max_partition_fraction(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def readmissions(chance):
    """Build scored rows whose timestamps often fall on, or a microsecond from, another row's window boundary."""

    def generate_timestamp():
        return at(
            days=3 * chance.randrange(25),
            hours=chance.choice([0, 24]),
            microseconds=chance.randrange(-1, 2),
        )

    patient_ids = [*generate_skewed_keys(chance, 450, 40), None]
    return [
        scored_row(patient_nbr=patient_id, scored_at=generate_timestamp())
        for patient_id in patient_ids
    ]


def test_audit_distinguishes_duplicates_from_concatenation_collisions(spark):
    colliding_rows = [
        scored_row(race=race, gender=gender)
        for race, gender in (("a", "b|c"), ("a|b", "c"), ("ab|c", ""))
    ]
    rows = [
        *colliding_rows,
        *[scored_row(encounter_id=None)] * 3,
        scored_row(scored_at=at(hours=1), prediction=-1),
    ]
    (daily_audit,) = collect_dicts(
        quality.audit_scored(make_input_df(spark, "scored_encounters", rows)).drop(
            "scored_day"
        )
    )
    assert daily_audit == {
        "n_rows": 7,
        "n_failed": 1,
        "n_copies": 2,
        "n_rescored": 1,
        "n_batches": 2,
    }

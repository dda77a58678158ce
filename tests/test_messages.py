"""Tests for parsing and publishing JSON messages. The edge-case payloads are synthetic."""

import json

import pytest

from tests.support import (
    START,
    assert_results_equal,
    append_input_rows,
    encounter,
    make_input_df,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)
from wardlight.fields import FIELDS, SOURCE_NAMES
from wardlight.operators.alerts import filter_high_glucose
from wardlight.plans.feed import feed_replay


def make_messages_df(spark, payloads):
    rows = (
        {"message_id": n, "sent_at": START, "payload": payload}
        for n, payload in enumerate(payloads)
    )
    return make_input_df(spark, "encounter_messages", rows)


def test_high_glucose_filter_handles_json_escapes(spark):
    payloads = [
        r'{"max_glu_serum": "\u003e200"}',
        '{"max_glu_serum": ">300"}',
        '{"weight": ">200"}',
    ]
    assert collect_sorted_tuples(
        filter_high_glucose(make_messages_df(spark, payloads)).select("max_glu_serum")
    ) == [(">200",), (">300",)]


def test_published_feed_round_trip(spark, data, work):
    edge_case_rows = [
        dict.fromkeys(FIELDS),
        encounter(race='"NaN"', age="", gender="a\\\n😀", encounter_id=-(2**63)),
    ]
    rows = [
        row | {"row_no": 10 * n}
        for n, row in enumerate(
            [*edge_case_rows, encounter(), encounter(), encounter()]
        )
    ]
    append_input_rows(data, "encounter_feed", reversed(rows))

    feed_replay(spark, data, work)
    published_df = feed_replay(spark, data, work)

    assert_results_equal(
        published_df.drop("run_no", "payload"), run_sql(data, "FROM encounter_feed")
    )
    published_rows = collect_dicts(published_df.orderBy("row_no"))
    assert [row["run_no"] for row in published_rows] == [1, 1, 1, 2, 2]
    for row, source_row in zip(published_rows, rows):
        assert list(json.loads(row["payload"]).items()) == [
            (SOURCE_NAMES[n], source_row[n]) for n in FIELDS
        ]

"""Tests that streaming results are independent of micro-batch boundaries, arrival order and restarts."""

import os
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_results_equal,
    at,
    crash,
    append_input_rows,
    copy_model_tables,
    make_input_df,
    make_message,
    run_sql,
    scored_row,
    collect_sorted_tuples,
)
from wardlight import jobs
from wardlight.plans import streams, streams_sql
from wardlight.sources.tables import stream_table
from wardlight.streaming import rollups
from wardlight.streaming.runner import StreamRun

SOURCES = {
    "stream_ingest_quarantine": "encounter_messages",
    "stream_panel_counts": "encounter_messages",
    "stream_glucose_alert": "encounter_messages",
    "stream_latest_encounters": "encounter_messages",
    "stream_daily_rollup": "scored_encounters",
    "stream_new_patients": "scored_encounters",
    "stream_latest_metrics": "metric_samples",
    "metrics_export": "metric_files",
}


@pytest.fixture
def run_with_crash(spark, tiny, data, work, monkeypatch):
    """Run a job on every other row, crash it after the batch is written, then restart it with all rows available."""
    original_run = StreamRun._run

    def crash_after_write(self, stream, write_batch, *args):
        original_run(
            self,
            stream,
            lambda batch_df, batch_id: crash(write_batch(batch_df, batch_id)),
            *args,
        )

    def crash_and_restart(job, source):
        rows = pq.read_table(f"{tiny}/{source}.parquet")
        copy_model_tables(data, tiny)
        append_input_rows(
            data,
            "encounter_history",
            pq.read_table(f"{tiny}/encounter_history.parquet"),
        )
        append_input_rows(data, source, rows[1::2])
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Crash"
        ):
            patch.setattr(StreamRun, "_run", crash_after_write)
            job(spark, data, work)
        append_input_rows(data, source, rows[::2])
        return job(spark, data, work)

    return crash_and_restart


@pytest.mark.parametrize("name", SOURCES)
def test_stream_matches_reference_sql_after_crash_and_late_data(
    run_with_crash, tiny, name
):
    result_df = run_with_crash(getattr(streams, name), SOURCES[name])
    assert_results_equal(result_df, run_sql(tiny, getattr(streams_sql, name.upper())))


def test_messages_are_scored_exactly_once_with_batch_timestamp(run_with_crash, tiny):
    scored_df = run_with_crash(streams.stream_score, "encounter_messages")
    assert_results_equal(
        scored_df.drop("scored_at"), run_sql(tiny, streams_sql.STREAM_SCORE_UNTIMED)
    )
    assert scored_df.select("scored_at").distinct().count() == 2


def test_watch_list_handles_out_of_order_readmissions(run_with_crash, tiny):
    def run_watch_list(spark, data, work):
        scored_df = stream_table(spark, data, "scored_encounters")
        return rollups.keep_watch_list(
            scored_df, f"{work}/list", StreamRun(f"{work}/progress")
        )

    expected = run_sql(tiny, streams_sql.STREAM_MULTI_READMIT_ALERT)
    assert len(expected)
    assert_results_equal(run_with_crash(run_watch_list, "scored_encounters"), expected)


def test_stored_watch_list_is_up_to_date_after_each_batch(spark, work):
    def update_and_read(batch_id, *readmissions):
        rows = [
            scored_row(patient_nbr=patient, scored_at=at(days=day))
            for patient, day in readmissions
        ]
        rollups.WatchList(spark, work).update(
            make_input_df(spark, "scored_encounters", rows), batch_id
        )
        return collect_sorted_tuples(rollups.WatchList(spark, work).read())

    first_alert = (1, at(days=3), at(days=3), 1, 4)
    assert update_and_read(0, (1, 0), (1, 1), (1, 2), (1, 3)) == [first_alert]
    assert update_and_read(1, (2, 70), (2, 71), (2, 72)) == [first_alert]
    second_alert = (2, at(days=100), at(days=100), 1, 4)
    assert update_and_read(2, (2, 100), (1, 100)) == [first_alert, second_alert]
    assert update_and_read(3, (1, 30)) == [
        (1, at(days=3), at(days=30), 2, 5),
        second_alert,
    ]


def test_new_checkpoint_on_existing_table_fails_without_data_loss(
    spark, tiny, data, work
):
    def score(checkpoint_name):
        run = StreamRun(f"{data}/{checkpoint_name}")
        return jobs.score_stream(
            spark, f"{data}/encounter_messages.parquet", tiny, work, run
        )

    append_input_rows(data, "encounter_messages", [make_message(0)])
    score("first")
    append_input_rows(
        data, "encounter_messages", [make_message(1), make_message(2), make_message(3)]
    )
    with pytest.raises(ValueError, match="weren't written under"):
        score("second")
    assert collect_sorted_tuples(score("first").select("message_id")) == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_hourly_windows_are_final_after_one_day_watermark(spark, data, work):
    def ingest_and_get_closed_hours(*timestamps):
        append_input_rows(
            data,
            "scored_encounters",
            [scored_row(scored_at=timestamp) for timestamp in timestamps],
        )
        scored_df = stream_table(spark, data, "scored_encounters")
        return collect_sorted_tuples(
            rollups.append_closed_hours(
                scored_df, f"{work}/hours", StreamRun(f"{work}/progress")
            )
        )

    assert ingest_and_get_closed_hours(
        at(minutes=5), at(hours=1), at(hours=26, microseconds=-1)
    ) == [(at(), 1, 1)]
    assert ingest_and_get_closed_hours(at(minutes=9), at(minutes=70), at(hours=26)) == [
        (at(), 1, 1),
        (at(hours=1), 2, 2),
    ]


def test_backlog_is_processed_in_bounded_batches(spark, data, work, monkeypatch):
    monkeypatch.setattr("wardlight.sources.tables._BATCH_BYTES_PER_CORE", 1)
    for n_rows in (1, 2, 3):
        append_input_rows(data, "scored_encounters", [scored_row()] * n_rows)
    batch_sizes = []
    StreamRun(work).process(
        stream_table(spark, data, "scored_encounters"),
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
    )
    assert sorted(batch_sizes) == [1, 2, 3]


def test_new_file_with_old_modification_time_is_processed(spark, data, work):
    append_input_rows(data, "scored_encounters", [scored_row()])
    streams.stream_daily_rollup(spark, data, work)
    append_input_rows(data, "scored_encounters", [scored_row()])
    os.utime(f"{data}/scored_encounters.parquet/part-001.parquet", (0, 0))
    assert streams.stream_daily_rollup(spark, data, work).first().n_rows == 2


def test_in_flight_batch_completes_when_time_limit_is_reached(spark, data, work):
    append_input_rows(data, "scored_encounters", [scored_row()])
    time_limit, batch_sizes = 8, []

    def process_slowly(batch_df, batch_id):
        time.sleep(time_limit)
        batch_sizes.append(batch_df.count())

    StreamRun(work, time_limit=time_limit, poll_seconds=0.2).process(
        stream_table(spark, data, "scored_encounters"), process_slowly
    )
    assert (
        batch_sizes == [1]
        and not spark.streams.active
        and Path(work, "offsets", "0").exists()
    )

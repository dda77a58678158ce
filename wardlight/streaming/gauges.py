"""Streaming jobs that update model metric gauges. Each returns the output written so far."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from wardlight.operators.model_metrics import FILE_ORDER, IS_FRESH, gauges
from wardlight.sources.stored import UpsertTable, keep_max_per_key
from wardlight.streaming.runner import StreamRun

_GAUGES_SCHEMA = """
    site_id bigint, model_name string, gauge string, gauge_value double, file_id bigint, written_at timestamp
"""


def export_gauges(
    files_df: DataFrame,
    path: str,
    run: StreamRun,
    on_change: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Upsert six gauges per site and model from a stream of metrics files, ignoring unreadable files.

    ``on_change`` is called with all current gauges after every batch.
    """
    keep_latest_file = keep_max_per_key(["site_id", "model_name", "gauge"], FILE_ORDER)
    table = UpsertTable(files_df.sparkSession, path, _GAUGES_SCHEMA, keep_latest_file)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert_reduced(gauges(batch_df), batch_id)
        if on_change:
            on_change(table.read())

    run.process(files_df, write_batch, table)
    return table.read()


def upsert_latest_samples(
    samples_df: DataFrame, path: str, run: StreamRun
) -> DataFrame:
    """Upsert the latest fresh sample for each gauge. A late-arriving sample never overwrites a newer one."""
    keep_latest_sample = keep_max_per_key(
        ["site_id", "model_name", "metric"], ["scraped_at", "metric_value"]
    )
    table = UpsertTable(
        samples_df.sparkSession, path, samples_df.schema, keep_latest_sample
    )
    run.process(samples_df.filter(IS_FRESH), table.upsert, table)
    return table.read()

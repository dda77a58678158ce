"""Streaming jobs for scored encounters. Each returns the output written so far."""

from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, window

from wardlight.functions.utc import DAY_MICROS, utc_day
from wardlight.operators import alerts
from wardlight.operators.membership import KnownKeys
from wardlight.operators.panels import IS_SCORED, measure_exprs
from wardlight.session import materialise
from wardlight.sources.files import Folder
from wardlight.sources.stored import BatchTable, UpsertTable, keep_max_per_key
from wardlight.streaming.runner import StreamRun


def upsert_aggregates(
    agg_df: DataFrame, keys: Sequence[str], path: str, run: StreamRun
) -> DataFrame:
    """Upsert the updated groups of a streaming aggregation after each batch."""

    def with_batch_id(updates_df: DataFrame, batch_id: int) -> DataFrame:
        return updates_df.selectExpr("*", f"bigint({batch_id}) AS as_of_batch")

    keep_latest_batch = keep_max_per_key(keys, ["as_of_batch"])
    table = UpsertTable(
        agg_df.sparkSession, path, with_batch_id(agg_df, 0).schema, keep_latest_batch
    )

    def write_batch(updates_df: DataFrame, batch_id: int) -> bool:
        return table.upsert_reduced(with_batch_id(updates_df, batch_id), batch_id)

    run.process_totals(agg_df, write_batch, "update", table)
    return table.read().drop("as_of_batch")


def maintain_daily_totals(scored: DataFrame, path: str, run: StreamRun) -> DataFrame:
    """Maintain daily totals. There is no watermark, so late-arriving rows always update their day."""
    daily_df = scored.groupBy(expr(f"{utc_day('scored_at')} AS scored_day")).agg(
        *measure_exprs("n_rows", "readmitted", "not_readmitted", "n_failed"),
        expr(f"avg(IF({IS_SCORED}, proba_1, NULL)) AS avg_proba"),
    )
    return upsert_aggregates(daily_df, ["scored_day"], path, run)


def append_closed_hours(
    scored: DataFrame, path: str, run: StreamRun, wait: str = "24 hours"
) -> DataFrame:
    """Append hourly totals once the watermark, delayed by ``wait``, closes each window. Later rows are dropped."""
    hourly_df = (
        scored.withWatermark("scored_at", wait)
        .groupBy(window("scored_at", "1 hour"))
        .agg(*measure_exprs("n_rows", "readmitted"))
        .selectExpr("window.start AS hour_start", "n_rows", "readmitted")
    )
    table = BatchTable(scored.sparkSession, path, hourly_df.schema)
    run.process_totals(hourly_df, table.append, "append", table)
    return table.read()


class WatchList:
    """A persisted list of patients with repeated readmissions that handles out-of-order events.

    Readmissions are stored in a table because per-patient streaming state would be skewed: unidentified
    patients share one ID and would all go to one task. Each batch recomputes its patients' counts from
    its earliest event time onwards. Counts never decrease, so the maximum per patient and timestamp is correct.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        event_schema = "patient_nbr bigint, scored_at timestamp"
        patient_schema = """
            patient_nbr bigint, first_alert_at timestamp, last_alert_at timestamp, n_alerts bigint, peak_count bigint,
            as_of_batch bigint
        """
        keep_max_count = keep_max_per_key(
            ["patient_nbr", "scored_at"], ["n_in_30_days"]
        )
        self.remembered = BatchTable(spark, f"{path}/readmissions", event_schema)
        self.raised = UpsertTable(
            spark,
            f"{path}/alerts",
            f"{event_schema}, n_in_30_days bigint",
            keep_max_count,
        )
        self.patients = UpsertTable(
            spark,
            f"{path}/patients",
            patient_schema,
            keep_max_per_key(["patient_nbr"], ["as_of_batch"]),
        )
        # High-water mark per batch: the maximum event time in that batch or any earlier one.
        self._reach = Folder(spark, f"{path}/reach")

    def update(self, scored: DataFrame, batch_id: int) -> None:
        """Append a batch's readmission events, then upsert the resulting alerts and affected patients."""
        self.remembered.append(alerts.get_readmission_events(scored), batch_id)
        new_events_df = self.remembered.read([batch_id])
        min_max_exprs = (
            f"unix_micros({agg_name}(scored_at))" for agg_name in ("min", "max")
        )
        n_new_events, min_micros, max_micros = new_events_df.selectExpr(
            "count(*)", *min_max_exprs
        ).first()
        if not n_new_events:
            return
        since_micros = min_micros - alerts.READMISSION_WINDOW_DAYS * DAY_MICROS
        recent_df = self.remembered.read(
            self._batches_reaching(since_micros, batch_id, max_micros)
        )
        filter_batch_patients = KnownKeys(
            new_events_df, "patient_nbr", n_new_events
        ).keep_known
        events_df = filter_batch_patients(
            recent_df.filter(f"scored_at >= timestamp_micros({since_micros})")
        ).distinct()
        alerts_df = alerts.find_repeated_readmissions(events_df).drop("window_first_at")
        self.raised.upsert_reduced(
            alerts_df.filter(f"scored_at >= timestamp_micros({min_micros})"), batch_id
        )
        updates_df = alerts.watch_list(self.raised.read(filter_batch_patients))
        self.patients.upsert_reduced(
            updates_df.selectExpr("*", f"bigint({batch_id}) AS as_of_batch"), batch_id
        )

    def read(self) -> DataFrame:
        """Return the watch list as of the last committed batch."""
        return self.patients.read().drop("as_of_batch")

    def _batches_reaching(
        self, since_micros: int, batch_id: int, max_micros: int
    ) -> list[int]:
        """Record the batch's high-water mark and return IDs of batches that may have events from ``since_micros`` on."""

        def read_high_water_mark(stored_id: int) -> int:
            return int(self._reach.read_text(str(stored_id)))

        prior_ids = [
            stored_id for stored_id in self._reach.numbers("") if stored_id < batch_id
        ]
        self._reach.write_text(
            str(batch_id),
            str(max([max_micros, *map(read_high_water_mark, prior_ids[-1:])])),
        )
        last_pruned_id = max(
            prior_ids[: bisect_left(prior_ids, since_micros, key=read_high_water_mark)],
            default=-1,
        )
        return [
            stored_id
            for stored_id in self.remembered.batch_ids()
            if stored_id > last_pruned_id
        ]


def keep_watch_list(scored: DataFrame, path: str, run: StreamRun) -> DataFrame:
    """Update the ``WatchList`` at ``path`` after each batch."""
    watch_list = WatchList(scored.sparkSession, path)
    run.process(
        scored.select("patient_nbr", "scored_at", "prediction"),
        watch_list.update,
        watch_list.remembered,
    )
    return watch_list.read()


def stage_new_patients(
    scored: DataFrame, history_df: DataFrame, path: str, run: StreamRun
) -> DataFrame:
    """Append rows for patients not in ``history_df`` to a staging table for the next merge."""
    known_patients = KnownKeys.of(
        materialise(history_df.select("patient_nbr").distinct()), "patient_nbr"
    )
    staging_table = BatchTable(scored.sparkSession, path, scored.schema)
    run.process(
        scored,
        lambda df, batch_id: staging_table.append(
            known_patients.keep_unknown(df), batch_id
        ),
        staging_table,
    )
    return staging_table.read()

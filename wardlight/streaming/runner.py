"""Streaming query lifecycle management."""

import math
import secrets
from collections.abc import Callable
from dataclasses import dataclass
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from wardlight.session import cores, overridden
from wardlight.sources.files import Folder
from wardlight.sources.stored import BatchSink, UpsertTable, WriterProgress

BatchHandler = Callable[[DataFrame, int], bool | None]

# Rows are partially aggregated per task before reaching the state store, and every state partition
# writes files in every batch, so default to fewer partitions than cores.
_CORES_PER_STATE_PARTITION = 4


@dataclass(frozen=True)
class StreamRun:
    """Runs a streaming query with a given checkpoint location, trigger and time limit.

    By default, a run stops once all available data is processed. With ``poll_seconds``, it keeps
    polling for new data instead. In both modes it stops after ``time_limit`` seconds, as soon as the
    in-flight batch is written.

    ``state_partitions`` is the number of state store partitions for aggregations. It is fixed by the first run.
    """

    checkpoint: str
    time_limit: float | None = None
    poll_seconds: float | None = None
    state_partitions: int | None = None

    def claim(self, spark: SparkSession, *tables: BatchSink | UpsertTable) -> None:
        """Bind tables to this checkpoint. They identify batches by ID alone, and another checkpoint would reuse IDs."""
        checkpoint_dir = Folder(spark, self.checkpoint)
        checkpoint_dir.write_text("writer_id", str(secrets.randbits(63)))
        last_started_id = max(
            Folder(spark, f"{checkpoint_dir.path}/offsets").numbers(""), default=-1
        )
        for table in tables:
            table.claim(
                WriterProgress(
                    checkpoint_dir.path,
                    int(checkpoint_dir.read_text("writer_id")),
                    last_started_id,
                )
            )

    def process(
        self,
        stream_df: DataFrame,
        store: BatchHandler,
        *tables: BatchSink | UpsertTable,
    ) -> None:
        """Call ``store`` with each batch and its ID to write ``tables``. A batch may be replayed after a restart."""
        self.claim(stream_df.sparkSession, *tables)
        self._run(stream_df, store, "append", {})

    def process_totals(
        self,
        agg_df: DataFrame,
        store: BatchHandler,
        output_mode: str,
        *tables: BatchSink | UpsertTable,
    ) -> None:
        """Like ``process``, for a low-cardinality aggregation. ``store`` must return False when it skips a batch."""

        def store_or_compute(batch_df: DataFrame, batch_id: int) -> None:
            # Spark commits aggregation state only when a batch is computed, so force evaluation of skipped batches.
            if store(batch_df, batch_id) is False:
                batch_df.write.format("noop").mode("append").save()

        self.claim(agg_df.sparkSession, *tables)
        n_partitions = self.state_partitions or math.ceil(
            cores(agg_df.sparkSession) / _CORES_PER_STATE_PARTITION
        )
        self._run(
            agg_df,
            store_or_compute,
            output_mode,
            {"spark.sql.shuffle.partitions": str(n_partitions)},
        )

    def _run(
        self,
        stream_df: DataFrame,
        store: BatchHandler,
        output_mode: str,
        conf_overrides: dict[str, str],
    ) -> None:
        idle_event = Event()
        idle_event.set()

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            idle_event.clear()
            try:
                store(batch_df, batch_id)
            finally:
                idle_event.set()

        writer = stream_df.writeStream.outputMode(output_mode).option(
            "checkpointLocation", self.checkpoint
        )
        if self.poll_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{int(1000 * self.poll_seconds)} milliseconds"
            )
        # A query copies the session configuration when it starts.
        with overridden(stream_df.sparkSession, conf_overrides):
            query = writer.foreachBatch(handle_batch).start()
        try:
            query.awaitTermination(self.time_limit)
            idle_event.wait()
        finally:
            query.stop()

"""Streaming jobs for encounter messages. Each returns the output written so far."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, expr

from wardlight.fields import FIELDS, SPARSE_FIELDS, field_ddl
from wardlight.functions.diagnosis import DiagnosisGroups
from wardlight.operators import panels
from wardlight.operators.alerts import filter_high_glucose
from wardlight.operators.cleaning import clean_for_scoring
from wardlight.operators.messages import ACCEPTED, OUTCOME, parse_messages
from wardlight.operators.ordering import keep_greatest
from wardlight.operators.scoring import Model
from wardlight.session import cached
from wardlight.sources.stored import BatchSink, BatchTable, UpsertTable
from wardlight.sources.tables import SCHEMAS
from wardlight.streaming.rollups import upsert_aggregates
from wardlight.streaming.runner import StreamRun

_MESSAGE_METADATA_SCHEMA = "message_id bigint, sent_at timestamp"
# Scoring stream output: the columns used by dashboards and retraining, plus source message metadata.
SCORED_SCHEMA = (
    f"{_MESSAGE_METADATA_SCHEMA}, {SCHEMAS['scored_encounters']}, score_status string"
)
# SCORED_SCHEMA plus each message's topic partition and offset.
SCORED_RECORDS_SCHEMA = f"{SCORED_SCHEMA}, partition_no int, record_offset bigint"

LIVE_PANELS = (*panels.DEMOGRAPHICS, "insulin", "diag_1")


def score_messages(
    messages_df: DataFrame, diagnosis_groups: DiagnosisGroups, model: Model
) -> DataFrame:
    """Parse, clean and score messages without a shuffle. Supports batch and streaming DataFrames."""
    metadata_cols = [name for name in messages_df.columns if name != "payload"]
    # Skip unused fields explicitly; Spark wouldn't prune them and would parse all 49.
    parsed_df = parse_messages(
        messages_df,
        metadata_cols,
        fields=[name for name in FIELDS if name not in SPARSE_FIELDS],
    )
    passthrough_exprs = (
        *metadata_cols,
        "coalesce(admission_type_id, 0) AS admission_type_id",
    )
    scored_df = model.score(
        clean_for_scoring(parsed_df, diagnosis_groups, passthrough_exprs)
    )
    return scored_df.withColumn("scored_at", current_timestamp())


def score_stream_to_table(
    messages_df: DataFrame,
    diagnosis_groups: DiagnosisGroups,
    model: Model,
    sink: BatchSink,
    run: StreamRun,
    may_repeat: bool = False,
) -> DataFrame:
    """Score messages and append each to ``sink`` once. If ``may_repeat`` is set, deduplicate by ``message_id``."""

    def append_deduplicated(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            sink.append(_deduplicate_against_stored(batch_df, sink.read()), batch_id)

    run.process(
        score_messages(messages_df, diagnosis_groups, model),
        append_deduplicated if may_repeat else sink.append,
        sink,
    )
    return sink.read()


def _deduplicate_against_stored(batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the first record for each ``message_id`` that is not already stored.

    Checking against the table catches duplicates no matter how late they arrive. IDs increase over
    time, so filtering on the batch's ID range lets the scan skip most of the table.
    """
    min_id, max_id = batch_df.selectExpr("min(message_id)", "max(message_id)").first()
    existing_ids_df = stored_df.select("message_id").filter(
        col("message_id").between(min_id, max_id)
    )
    deduplicated_df = keep_greatest(
        batch_df, ["message_id"], ["-record_offset", "-partition_no"]
    )
    return deduplicated_df.join(existing_ids_df, "message_id", "left_anti")


def ingest_messages(
    messages_df: DataFrame, path: str, run: StreamRun
) -> tuple[DataFrame, DataFrame]:
    """Write parsed messages that are valid for scoring; quarantine the rest with raw payload and rejection reason."""
    spark = messages_df.sparkSession
    accepted_table = BatchTable(
        spark, f"{path}/accepted", f"{_MESSAGE_METADATA_SCHEMA}, {field_ddl(FIELDS)}"
    )
    quarantine_table = BatchTable(
        spark,
        f"{path}/quarantine",
        f"{_MESSAGE_METADATA_SCHEMA}, outcome string, payload string",
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            accepted_table.append(batch_df.filter(f"outcome = '{ACCEPTED}'"), batch_id)
            quarantine_table.append(
                batch_df.filter(f"outcome != '{ACCEPTED}'"), batch_id
            )

    parsed_df = parse_messages(messages_df, keep=messages_df.columns).withColumn(
        "outcome", expr(OUTCOME)
    )
    output_df = parsed_df.withColumn(
        "payload", expr(f"IF(outcome = '{ACCEPTED}', NULL, payload)")
    )
    run.process(output_df, write_batch, accepted_table, quarantine_table)
    return accepted_table.read(), quarantine_table.read()


def raise_glucose_alerts(
    messages_df: DataFrame, path: str, run: StreamRun
) -> DataFrame:
    """Append an alert for every message with a high serum glucose band."""
    high_glucose_df = filter_high_glucose(messages_df)
    alerts_table = BatchTable(messages_df.sparkSession, path, high_glucose_df.schema)
    run.process(high_glucose_df, alerts_table.append, alerts_table)
    return alerts_table.read()


def maintain_panel_counts(scored_df: DataFrame, path: str, run: StreamRun) -> DataFrame:
    """Incrementally update the dashboard panel aggregates from a stream of scored messages."""
    counts_df = panels.aggregate_by_panel(
        scored_df, LIVE_PANELS, "n_rows", "readmitted", "not_readmitted", "avg_stay"
    )
    return upsert_aggregates(counts_df, ["panel", "bucket"], path, run)


def _latest_per_encounter(versions: DataFrame) -> DataFrame:
    value_cols = [
        name for name in versions.columns if name not in ("encounter_id", "n_messages")
    ]
    return (
        versions.groupBy("encounter_id")
        .agg(
            expr(f"max_by(struct({', '.join(value_cols)}), message_id) AS latest"),
            F.sum("n_messages").alias("n_messages"),
        )
        .selectExpr("encounter_id", "latest.*", "n_messages")
    )


def upsert_latest_encounters(
    messages_df: DataFrame, path: str, run: StreamRun
) -> DataFrame:
    """Upsert one row per encounter with its latest message and total message count.

    An encounter can be amended at any time, so rows are stored in a table rather than in streaming state.
    """
    parsed_df = parse_messages(messages_df).filter("encounter_id IS NOT NULL")
    versions = parsed_df.selectExpr(
        *FIELDS, "message_id", "sent_at", "1L AS n_messages"
    )
    encounters_table = UpsertTable(
        messages_df.sparkSession, path, versions.schema, _latest_per_encounter
    )
    run.process(versions, encounters_table.upsert, encounters_table)
    return encounters_table.read()

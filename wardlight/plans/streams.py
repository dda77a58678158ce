"""Streaming jobs that process all available data in their input table and then stop."""

from collections.abc import Callable
from contextlib import suppress

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, expr, lit

from wardlight import jobs
from wardlight.fields import FEATURES, ID_FIELDS
from wardlight.functions.utc import utc_day
from wardlight.learning.candidates import CANDIDATES
from wardlight.learning.features import TrainingMatrix
from wardlight.learning.retraining import fit_on_all_rows
from wardlight.learning.store import TrainingStore
from wardlight.operators.messages import ACCEPTED
from wardlight.operators.panels import IS_SCORED, measure_exprs
from wardlight.operators.scoring import Forest
from wardlight.plans import inputs
from wardlight.plans.inputs import read_message_stream
from wardlight.session import new_scratch_path
from wardlight.sources.stored import BatchTable
from wardlight.sources.tables import read_table, stream_table, table_path
from wardlight.sources.topics import FolderTopic
from wardlight.streaming import encounters, gauges, rollups
from wardlight.streaming.replay import replay_in_order
from wardlight.streaming.runner import StreamRun

_SENT_DAY = f"{utc_day('sent_at')} AS sent_day"


def _prepare_output(
    spark: SparkSession, work_dir: str | None, name: str
) -> tuple[str, StreamRun]:
    """Return a job's output table path and a ``StreamRun`` that checkpoints in the same work directory."""
    work_dir = work_dir or new_scratch_path(spark, name)
    return f"{work_dir}/{name}", StreamRun(f"{work_dir}/progress/{name}")


def stream_score(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Parse, clean and score the message stream with the deployed model, writing to the scored table."""
    table, run = _prepare_output(spark, work_dir, "scored")
    source = table_path(data_dir, "encounter_messages")
    groups = inputs.load_diagnosis_groups(spark, data_dir)
    scored = jobs.score_stream(
        spark, source, model=data_dir, scored=table, run=run, groups=groups
    )
    return scored.selectExpr(
        "message_id",
        *ID_FIELDS,
        *FEATURES,
        "scored_at",
        "prediction",
        "proba_0",
        "proba_1",
    )


def stream_score_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate crash recovery of the scoring stream and aggregate its output by day.

    The first run fails after writing its micro-batch but before committing it to the checkpoint.
    The remaining messages arrive while the job is down. The second run processes the backlog, and
    the third finds no new data.
    """
    path, run = _prepare_output(spark, None, "rehearsal")
    groups = inputs.load_diagnosis_groups(spark, data_dir)
    model = Forest.load(spark, data_dir)
    messages = read_table(spark, data_dir, "encounter_messages")
    is_before_crash = col("message_id") <= messages.agg(avg("message_id")).first()[0]
    topic = FolderTopic(spark, f"{path}/topic")
    table = BatchTable(spark, f"{path}/scored", encounters.SCORED_SCHEMA)

    def append_and_fail(batch: DataFrame, batch_id: int) -> None:
        table.append(batch, batch_id)
        raise RuntimeError("the crash that this rehearsal is about")

    topic.publish(messages.filter(is_before_crash), run_no=1)
    scored = encounters.score_messages(topic.stream(), groups, model)
    # Suppress the injected failure. Any other error will recur in the second run.
    with suppress(StreamingQueryException):
        run.process(scored, append_and_fail, table)
    topic.publish(messages.filter(~is_before_crash), run_no=2)
    run.process(scored, table.append, table)
    run.process(scored, table.append, table)

    return (
        table.read()
        .groupBy(expr(_SENT_DAY))
        .agg(
            count("*").alias("n_rows"),
            count_distinct("message_id").alias("n_messages"),
            expr("count_if(prediction = 1) AS readmitted"),
            expr(f"count_if(NOT {IS_SCORED}) AS failed"),
            expr(f"avg(IF({IS_SCORED}, proba_1, NULL)) AS avg_proba"),
        )
    )


def deploy_and_score_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train the logistic regression, deploy it, and score the message stream with the deployed version."""
    work_dir = work_dir or new_scratch_path(spark, "deployment")
    store = TrainingStore(spark, work_dir)
    matrix = TrainingMatrix.of(inputs.read_prepared_history(spark, data_dir))
    model, _ = fit_on_all_rows(matrix, CANDIDATES["logistic_regression"])
    cycle_id = store.next_cycle_id()
    store.save_model(cycle_id, model)
    store.deploy(cycle_id, model.name)

    path, run = _prepare_output(spark, work_dir, "scores")
    table = BatchTable(
        spark,
        path,
        "message_id bigint, proba_1 double, prediction int, score_status string",
    )
    groups = inputs.load_diagnosis_groups(spark, data_dir)
    return encounters.score_stream_to_table(
        read_message_stream(spark, data_dir), groups, store.deployed_model(), table, run
    )


def stream_ingest_quarantine(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest the message stream, quarantine messages that scoring would drop, and count outcomes per day."""
    path, run = _prepare_output(spark, work_dir, "landed")
    accepted, quarantined = encounters.ingest_messages(
        read_message_stream(spark, data_dir), path, run
    )
    return (
        accepted.select("message_id", "sent_at", lit(ACCEPTED).alias("outcome"))
        .unionByName(quarantined.drop("payload"))
        .groupBy(expr(_SENT_DAY), "outcome")
        .agg(
            count("*").alias("n_messages"),
            F.min("message_id").alias("first_message_id"),
            F.max("message_id").alias("last_message_id"),
        )
    )


def stream_panel_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally update the dashboard panel aggregates directly from the message stream."""
    groups = inputs.load_diagnosis_groups(spark, data_dir)
    model = Forest.load(spark, data_dir)
    scored = encounters.score_messages(
        read_message_stream(spark, data_dir), groups, model
    )
    return encounters.maintain_panel_counts(
        scored, *_prepare_output(spark, work_dir, "panels")
    )


def stream_glucose_alert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Raise an alert for each incoming encounter with a high serum glucose band."""
    messages = stream_table(spark, data_dir, "encounter_messages")
    return encounters.raise_glucose_alerts(
        messages, *_prepare_output(spark, work_dir, "glucose")
    )


def stream_latest_encounters(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate resent and amended messages by upserting the latest row per encounter."""
    messages = read_message_stream(spark, data_dir)
    return encounters.upsert_latest_encounters(
        messages, *_prepare_output(spark, work_dir, "latest")
    )


def stream_daily_rollup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain daily totals of scored rows, updating past days when late data arrives."""
    scored = stream_table(spark, data_dir, "scored_encounters")
    return rollups.maintain_daily_totals(
        scored, *_prepare_output(spark, work_dir, "days")
    )


def _run_in_event_time_order(
    job: Callable[..., DataFrame],
    spark: SparkSession,
    data_dir: str,
    columns: str,
    table: str,
    run: StreamRun,
) -> DataFrame:
    source = table_path(data_dir, "scored_encounters")
    schema = f"scored_at timestamp, {columns}"
    return replay_in_order(
        spark,
        source,
        schema,
        "scored_at",
        f"{table}_input",
        lambda scored: job(scored, table, run),
    )


def stream_closed_hours(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append each hour's totals of scored rows once, using a one-day watermark for late data."""
    table, run = _prepare_output(spark, work_dir, "hours")
    return _run_in_event_time_order(
        rollups.append_closed_hours, spark, data_dir, "prediction int", table, run
    )


def stream_multi_readmit_alert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain a watch list of patients with more than three predicted readmissions within 30 days."""
    table, run = _prepare_output(spark, work_dir, "watch_list")
    return _run_in_event_time_order(
        rollups.keep_watch_list,
        spark,
        data_dir,
        "patient_nbr bigint, prediction int",
        table,
        run,
    )


def stream_new_patients(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stage scored rows for patients not found in the history and aggregate them by patient."""
    scored = stream_table(spark, data_dir, "scored_encounters")
    history = inputs.read_history_labels(spark, data_dir)
    staged = rollups.stage_new_patients(
        scored, history, *_prepare_output(spark, work_dir, "waiting")
    )
    return staged.groupBy("patient_nbr").agg(
        *measure_exprs("n_rows", "readmitted"),
        F.min("scored_at").alias("first_scored_at"),
        F.max("scored_at").alias("last_scored_at"),
    )


def stream_latest_metrics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the latest value of each model gauge, accounting for late-arriving samples."""
    samples = stream_table(spark, data_dir, "metric_samples")
    return gauges.upsert_latest_samples(
        samples, *_prepare_output(spark, work_dir, "samples")
    )


def metrics_export(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the metrics files and maintain the latest values of six gauges per site and model."""
    files = stream_table(spark, data_dir, "metric_files")
    return gauges.export_gauges(files, *_prepare_output(spark, work_dir, "gauges"))

"""Pipeline jobs, with all input and output locations passed as arguments.

A topic is a directory or ``kafka://servers/topic``; the scored table is a directory or a ``jdbc:`` URL.
Every job can be interrupted at any point and safely rerun with the same arguments.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from wardlight.fields import (
    CATEGORICAL_FEATURES,
    FEATURES,
    FIELDS,
    CANDIDATE_FEATURES,
    SOURCE_NAMES,
    field_ddl,
)
from wardlight.functions.diagnosis import DiagnosisGroups
from wardlight.learning.candidates import Candidate
from wardlight.learning.features import TrainingMatrix
from wardlight.learning.model import TrainedModel, materialise_training_set
from wardlight.learning.retraining import Retraining, retrain
from wardlight.learning.store import TrainingStore
from wardlight.operators import panels, quality
from wardlight.operators.cleaning import prepare_history
from wardlight.operators.csv_records import HISTORY_COLUMNS
from wardlight.operators.history import CumulativeHistory
from wardlight.operators.membership import KnownKeys
from wardlight.operators.model_metrics import format_prometheus_exposition
from wardlight.operators.scoring import Forest, Model
from wardlight.session import (
    COMPILABLE_CODE,
    cores,
    materialise,
    overridden,
    run_concurrently,
)
from wardlight.sources.csv_files import load_records, read_by_header, read_lines
from wardlight.sources.database import Database, DatabaseTable
from wardlight.sources.files import Folder, JsonStateStore, VersionedDirectory
from wardlight.sources.stored import BatchSink, BatchTable, CompactableTable
from wardlight.sources.tables import (
    SCHEMAS,
    parse_schema,
    read_files,
    repartition_if_small,
    stream_files,
)
from wardlight.sources.topics import RECORDS_PER_CORE, open_topic, stream_records
from wardlight.streaming.encounters import (
    SCORED_RECORDS_SCHEMA,
    SCORED_SCHEMA,
    score_stream_to_table,
)
from wardlight.streaming.gauges import export_gauges
from wardlight.streaming.replay import FeedPublisher, RunLimits
from wardlight.streaming.runner import StreamRun

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ConnectionConfig:
    """Kafka and JDBC settings and credentials, supplied only by the caller.

    Reads of an externally written scored table are range-partitioned on ``jdbc_split_by``, which
    should be indexed and defaults to the scoring timestamp.
    """

    kafka: Mapping[str, str] = field(default_factory=dict, repr=False)
    jdbc: Mapping[str, str] = field(default_factory=dict, repr=False)
    jdbc_table: str = "scored_encounters"
    jdbc_connections: int = 8
    jdbc_split_by: str | None = None


def open_scored_sink(
    spark: SparkSession,
    location: str,
    conn_config: ConnectionConfig = ConnectionConfig(),
    schema: str = SCORED_SCHEMA,
) -> BatchSink:
    """Open the scored table for appending; the first batch creates it if it is missing."""
    if location.startswith("jdbc:"):
        return DatabaseTable(
            Database(spark, location, conn_config.jdbc, conn_config.jdbc_connections),
            conn_config.jdbc_table,
            schema,
        )
    return CompactableTable(spark, location, schema)


def read_scored(
    spark: SparkSession,
    location: str,
    conn_config: ConnectionConfig,
    spread_by: str | None = None,
) -> DataFrame:
    """Read a snapshot of the scored table without modifying it. Concurrent scoring doesn't affect the result."""
    table = open_scored_sink(spark, location, conn_config, SCHEMAS["scored_encounters"])
    if location.startswith("jdbc:"):
        return (
            table.read()
            if table.exists()
            else materialise(_read_external_table(table.database, conn_config))
        )
    scored_df = (
        table.read()
        if table.last_merged() >= 0
        else read_files(spark, location, table.schema)
    )
    return repartition_if_small(scored_df, spread_by) if spread_by else scored_df


def compact_scored(spark: SparkSession, table_dir: str) -> list[str]:
    """Compact new scored batches into large, time-sorted files. Return the directories that can now be deleted."""
    table = CompactableTable(spark, table_dir, SCORED_SCHEMA)
    table.compact(["scored_at", "message_id"])
    return table.superseded()


def _read_external_table(
    database: Database, conn_config: ConnectionConfig
) -> DataFrame:
    """Read an external scored table, matching columns case-insensitively by internal or source name.

    ``encounter_id`` and ``admission_type_id`` are optional.
    """
    columns_by_lower_name = {
        name.lower(): name for name in database.columns(conn_config.jdbc_table)
    }
    aliases = SOURCE_NAMES | {"scored_at": "timestamp"}
    schema = parse_schema(SCHEMAS["scored_encounters"])
    column_map = {
        name: columns_by_lower_name.get(name)
        or columns_by_lower_name.get(aliases.get(name, name).lower())
        for name in schema.names
    }
    if missing_cols := [
        name
        for name in column_map
        if not column_map[name] and name not in ("encounter_id", "admission_type_id")
    ]:
        raise ValueError(
            f"{conn_config.jdbc_table} lacks the columns {', '.join(missing_cols)}"
        )
    external_df = database.read(
        conn_config.jdbc_table, conn_config.jdbc_split_by or column_map["scored_at"]
    )
    column_exprs = {
        name: col(f"`{column}`") if column else lit(None)
        for name, column in column_map.items()
    }
    return external_df.select(
        [column_exprs[f.name].cast(f.dataType).alias(f.name) for f in schema]
    )


def load_model(spark: SparkSession, model_dir: str) -> Model:
    """Load the deployed retrained model from ``model_dir``, falling back to the pretrained forest there."""
    return TrainingStore(spark, model_dir).deployed_model() or Forest.load(
        spark, model_dir
    )


def load_csv(
    spark: SparkSession, source: str, output_dir: str, labelled: bool = True
) -> str:
    """Load CSV files and quarantine malformed lines. Return the valid records' path, for use as history or feed."""
    _, quarantine_df = load_records(
        read_lines(spark, source), output_dir, HISTORY_COLUMNS if labelled else FIELDS
    )
    version_dir = VersionedDirectory(spark, output_dir).current()
    if n_malformed := quarantine_df.count():
        log.warning(
            "%d broken lines are set aside in %s/part=quarantine",
            n_malformed,
            version_dir,
        )
    return f"{version_dir}/part=records"


def load_delivery(
    spark: SparkSession, source: str, output_dir: str, delivery_no: int
) -> DataFrame:
    """Append a CSV delivery to the raw history at ``output_dir``, mapping columns by header. Return the history.

    Reloading a delivery is a no-op; reusing its number for different records raises ``ValueError``.
    Records without a ``row_no`` are assigned one above the stored maximum.
    """
    history = BatchTable(
        spark, output_dir, f"{SCHEMAS['encounter_history']}, delivery_no int"
    )
    delivery_df = read_by_header(
        spark, source, SCHEMAS["encounter_history"], required=["readmitted"]
    )
    if history.holds(delivery_no):
        checksum_expr = f"sum(CAST(xxhash64(to_json(struct({', '.join(HISTORY_COLUMNS)}))) AS decimal(20, 0)))"
        if (
            delivery_df.selectExpr(checksum_expr).first()
            != history.read([delivery_no]).selectExpr(checksum_expr).first()
        ):
            raise ValueError(
                f"{output_dir} holds another delivery under the number {delivery_no}"
            )
        return history.read()
    next_row_no = history.read().selectExpr("coalesce(max(row_no) + 1, 0)").first()[0]
    row_no = coalesce("row_no", monotonically_increasing_id() + next_row_no)
    history.append(
        delivery_df.withColumns({"row_no": row_no, "delivery_no": lit(delivery_no)}),
        delivery_no,
    )
    return history.read()


def publish_feed(
    spark: SparkSession,
    source: str,
    destination: str,
    state_dir: str,
    limits: RunLimits,
    conn_config: ConnectionConfig = ConnectionConfig(),
) -> int:
    """Publish feed rows, resuming from the offset saved in ``state_dir``. Return the number of runs completed."""
    feed_df = read_files(spark, source, SCHEMAS["encounter_feed"])
    return FeedPublisher(
        spark,
        feed_df,
        open_topic(spark, destination, conn_config.kafka),
        state_dir,
        source,
    ).publish(limits)


def score_stream(
    spark: SparkSession,
    source: str,
    model: str,
    scored: str,
    run: StreamRun,
    groups: DiagnosisGroups = DiagnosisGroups(),
    conn_config: ConnectionConfig = ConnectionConfig(),
) -> DataFrame:
    """Score messages into the scored table until the topic is drained or the run reaches its time limit."""
    topic = open_topic(spark, source, conn_config.kafka)
    sink = open_scored_sink(spark, scored, conn_config)
    return score_stream_to_table(
        topic.stream(), groups, load_model(spark, model), sink, run, topic.may_repeat
    )


def score_records(
    spark: SparkSession,
    source: str,
    model: str,
    scored: str,
    run: StreamRun,
    max_batch_records: int | None = None,
    groups: DiagnosisGroups = DiagnosisGroups(),
    conn_config: ConnectionConfig = ConnectionConfig(),
) -> DataFrame:
    """Score binary records from a Kafka topic or its archive.

    Records are deduplicated by key, keeping the partition and offset of the first occurrence.
    """
    messages_df = stream_records(
        spark,
        source,
        max_batch_records or cores(spark) * RECORDS_PER_CORE,
        conn_config.kafka,
    )
    sink = open_scored_sink(spark, scored, conn_config, SCORED_RECORDS_SCHEMA)
    return score_stream_to_table(
        messages_df, groups, load_model(spark, model), sink, run, may_repeat=True
    )


def open_history(
    spark: SparkSession,
    raw_history_path: str,
    output_dir: str,
    groups: DiagnosisGroups,
    cumulative_csv: str | None = None,
) -> CumulativeHistory:
    """Open the cumulative history under ``output_dir``.

    If it doesn't exist, initialise it from ``cumulative_csv``, whose rows are already preprocessed.
    If that file doesn't exist either, initialise it from the raw history.
    """
    history = CumulativeHistory(spark, f"{output_dir}/history")
    if history.is_started():
        return history
    if cumulative_csv and Folder(spark, cumulative_csv).exists():
        schema = f"{field_ddl(('patient_nbr', *FEATURES))}, readmitted int"
        initial_df = read_by_header(
            spark, cumulative_csv, schema, required=parse_schema(schema).names
        )
        # A preprocessed history has no null strings, so an empty cell represents an empty string.
        history.take_over(initial_df.fillna("", list(CATEGORICAL_FEATURES)))
    else:
        initial_df = repartition_if_small(
            read_files(spark, raw_history_path, SCHEMAS["encounter_history"]), "row_no"
        )
        history.start(prepare_history(initial_df, groups))
    return history


def merge_history(
    spark: SparkSession,
    raw_history_path: str,
    scored: str,
    output_dir: str,
    groups: DiagnosisGroups = DiagnosisGroups(),
    conn_config: ConnectionConfig = ConnectionConfig(),
    cumulative_csv: str | None = None,
) -> CumulativeHistory:
    """Merge scored rows for new patients into the cumulative history and return the history."""
    history = open_history(spark, raw_history_path, output_dir, groups, cumulative_csv)
    history.merge(read_scored(spark, scored, conn_config, spread_by="encounter_id"))
    return history


def import_scored(
    spark: SparkSession,
    scored: str,
    raw_history_path: str,
    output_dir: str,
    groups: DiagnosisGroups = DiagnosisGroups(),
    conn_config: ConnectionConfig = ConnectionConfig(),
) -> DataFrame:
    """Update the history and the dashboard under ``output_dir`` from a single snapshot of a scored table.

    Returns the snapshot, with ``is_added`` flagging the rows that this merge appended to the history.
    """
    scored_df = read_scored(spark, scored, conn_config)
    history = open_history(spark, raw_history_path, output_dir, groups)
    known_patients = KnownKeys.of(history.read(), "patient_nbr")
    run_concurrently(
        spark,
        lambda: history.merge(scored_df),
        lambda: _write_panels(scored_df, f"{output_dir}/dashboard"),
    )
    added_df = known_patients.keep_unknown(scored_df)
    skipped_df = known_patients.keep_known(scored_df)
    return added_df.withColumn("is_added", lit(True)).unionByName(
        skipped_df.withColumn("is_added", lit(False))
    )


def retrain_models(
    spark: SparkSession,
    raw_history_path: str,
    scored: str,
    output_dir: str,
    groups: DiagnosisGroups = DiagnosisGroups(),
    retraining_config: Retraining = Retraining(),
    deploy: bool = False,
    conn_config: ConnectionConfig = ConnectionConfig(),
) -> DataFrame:
    """Merge the history, train the candidate models on it and select the best, deploying it if ``deploy`` is set."""
    store = TrainingStore(spark, output_dir)
    cycle_id = store.next_cycle_id()
    with overridden(spark, COMPILABLE_CODE):
        history = merge_history(
            spark, raw_history_path, scored, output_dir, groups, conn_config
        )
    results_df = retrain(history.for_training(), store, retraining_config, cycle_id)
    if deploy:
        store.deploy(cycle_id, results_df.filter("is_best").first().model_name)
    return results_df


def train_on_populated_columns(
    spark: SparkSession,
    raw_history_path: str,
    output_dir: str,
    candidates: Sequence[Candidate],
    max_missing_share: float = quality.MAX_MISSING_SHARE,
    groups: DiagnosisGroups = DiagnosisGroups(),
) -> tuple[list[TrainedModel], DataFrame]:
    """Train on the full raw history, excluding columns whose share of missing values exceeds ``max_missing_share``.

    Saves each model with its features under ``output_dir``, along with a report of the dropped columns.
    Returns the models and the training DataFrame. The model list is empty unless both classes are present.
    """
    raw_df = read_files(spark, raw_history_path, SCHEMAS["encounter_history"])
    store = TrainingStore(spark, output_dir)
    sparse_cols = quality.sparse_columns(
        quality.compute_missing_shares(raw_df, max_missing_share)
    )
    features = [name for name in CANDIDATE_FEATURES if name not in sparse_cols]
    cycle_id = store.next_cycle_id()
    dropped_cols = [name for name in CANDIDATE_FEATURES if name in sparse_cols]
    log.info(
        "cycle %d leaves out what is missing in over %g of the rows: %s",
        cycle_id,
        max_missing_share,
        dropped_cols,
    )
    report = {
        "cycle_id": cycle_id,
        "missing_limit": max_missing_share,
        "dropped_columns": dropped_cols,
    }
    JsonStateStore(spark, f"{output_dir}/dropped_columns").write(report)

    matrix = TrainingMatrix.of(prepare_history(raw_df, groups, features), features)
    train_df = materialise_training_set(matrix.rows, matrix.counts.total)
    models = [
        TrainedModel.fit(candidate, train_df, matrix.encoder)
        for candidate in candidates
        if matrix.counts.minority
    ]
    for model in models:
        store.save_model(cycle_id, model)
    return models, train_df


def refresh_dashboard(
    spark: SparkSession,
    scored: str,
    output_dir: str,
    conn_config: ConnectionConfig = ConnectionConfig(),
    ignore_case: bool = False,
) -> DataFrame:
    """Atomically replace all panels at ``output_dir`` from one scored table snapshot. Return the ward metrics."""
    return _write_panels(
        read_scored(spark, scored, conn_config), output_dir, ignore_case
    )


def _write_panels(
    scored_df: DataFrame, output_dir: str, ignore_case: bool = False
) -> DataFrame:
    spark = scored_df.sparkSession
    panel_dfs = {
        "figures": panels.compute_ward_metrics(scored_df, ignore_case),
        "recent_readmitted": panels.get_latest_readmissions(scored_df),
        "readmissions_per_batch": panels.build_batch_series(scored_df),
    }

    def write_version(path: str) -> None:
        run_concurrently(
            spark,
            *(
                partial(df.write.parquet, f"{path}/{name}")
                for name, df in panel_dfs.items()
            ),
        )

    return read_files(
        spark,
        f"{VersionedDirectory(spark, output_dir).replace(write_version)}/figures",
        panel_dfs["figures"].schema,
    )


def export_metrics(
    spark: SparkSession, source: str, output_dir: str, run: StreamRun
) -> DataFrame:
    """Stream the metrics files and export the gauges to ``output_dir`` as a table and in Prometheus text format."""

    def write_prometheus_text(gauges_df: DataFrame) -> None:
        VersionedDirectory(spark, f"{output_dir}/text").replace(
            format_prometheus_exposition(gauges_df).write.text
        )

    metric_files_df = stream_files(spark, source, SCHEMAS["metric_files"])
    return export_gauges(
        metric_files_df, f"{output_dir}/table", run, on_change=write_prometheus_text
    )

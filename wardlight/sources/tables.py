"""Input table schemas and readers, plus helpers for creating and collecting small DataFrames."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlight.fields import FEATURES, FIELDS, ID_FIELDS, field_ddl
from wardlight.session import cores
from wardlight.sources.files import Folder

SCHEMAS = {
    "encounter_history": f"row_no bigint, {field_ddl(FIELDS)}, readmitted string",
    "encounter_feed": f"row_no bigint, {field_ddl(FIELDS)}",
    "encounter_messages": "message_id bigint, sent_at timestamp, payload string",
    "history_lines": "line_id bigint, file_name string, line_text string",
    "scored_encounters": (
        f"{field_ddl((*ID_FIELDS, 'admission_type_id', *FEATURES))}, "
        "scored_at timestamp, prediction int, proba_0 double, proba_1 double"
    ),
    "holdout_scores": "cycle_id bigint, model_name string, sample_no bigint, readmitted int, proba_1 double",
    "model_runs": (
        "run_id bigint, cycle_id bigint, model_name string, kind string, entry_key string, "
        "num_value double, str_value string, logged_at timestamp"
    ),
    "metric_files": "file_id bigint, site_id bigint, written_at timestamp, body string",
    "metric_samples": (
        "site_id bigint, model_name string, metric string, metric_value double, scraped_at timestamp"
    ),
    "diagnosis_ranges": "diagnosis_group string, low_code int, high_code int",
    "model_encoder": "feature string, categories array<string>",
    "model_nodes": (
        "tree_no bigint, node_no bigint, is_leaf boolean, feature string, threshold double, leaf_proba double"
    ),
}

_BATCH_BYTES_PER_CORE = 2**29


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema."""
    return read_files(spark, table_path(data_dir, name), SCHEMAS[name])


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` as a stream."""
    return stream_files(spark, table_path(data_dir, name), SCHEMAS[name])


def read_files(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read only the declared columns from a Parquet file or an optionally partitioned directory."""
    parsed_schema = parse_schema(schema)
    return (
        spark.read.schema(parsed_schema).parquet(path).selectExpr(*parsed_schema.names)
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    repartition_by: str | None = None,
    **options: str,
) -> DataFrame:
    """Stream the Parquet files at ``path``, processing any backlog in micro-batches of bounded size.

    A path that doesn't exist yet yields an empty stream. For ``repartition_by``, see ``repartition_if_small``.
    """
    if "maxFilesPerTrigger" not in options:
        options = {
            "maxBytesPerTrigger": str(cores(spark) * _BATCH_BYTES_PER_CORE),
            **options,
        }
    # By default, Spark ignores new files modified more than a week before the latest file.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup="true", maxFileAge="36500d", **options
    )
    # The file source rejects a single file or a missing directory, but accepts a glob matching only that path.
    parent, separator, name = path.rstrip("/").rpartition("/")
    stream_df = reader.parquet(f"{parent}{separator}{{{name}}}")
    if (
        repartition_by
        and Folder(spark, path).exists()
        and _is_underpartitioned(read_files(spark, path, schema))
    ):
        return stream_df.repartition(cores(spark), repartition_by)
    return stream_df


def repartition_if_small(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a small DataFrame across all cores before expensive per-row work.

    Encounters compress so well that one input split can take minutes to parse. A DataFrame with at
    least one partition per core is returned unchanged, so large inputs avoid the shuffle.
    """
    return (
        df.repartition(cores(df.sparkSession), *partition_cols)
        if _is_underpartitioned(df)
        else df
    )


def _is_underpartitioned(df: DataFrame) -> bool:
    return 0 < df.rdd.getNumPartitions() < cores(df.sparkSession)


def parse_schema(schema: str | StructType) -> StructType:
    """Parse a DDL schema string, or return a ``StructType`` unchanged."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a DataFrame to the driver. Raise if it has more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return rows


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows via Arrow, so reading it needs no Python worker."""
    parsed_schema = parse_schema(schema)
    records = [dict(zip(parsed_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(parsed_schema)), parsed_schema
    )


def materialise_summary(summary_df: DataFrame) -> DataFrame:
    """Materialise a summary with a fixed row count, such as one row per column or candidate, on the driver."""
    return create_small_dataframe(
        summary_df.sparkSession, summary_df.collect(), summary_df.schema
    )

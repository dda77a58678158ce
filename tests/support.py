"""Helpers for building small inputs and comparing results. All encounters are synthetic."""

import io
import json
import math
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlight.fields import FEATURES, FIELDS, INTEGER_FIELDS, SOURCE_NAMES
from wardlight.sources.tables import SCHEMAS

START = datetime(2025, 3, 3, tzinfo=UTC)


def at(**offset):
    """Return a timestamp offset from ``START`` (midnight UTC on a Monday)."""
    return START + timedelta(**offset)


def encounter(**changes):
    """Build a raw encounter that passes every filter by default."""
    defaults = {name: 1 if name in INTEGER_FIELDS else "No" for name in FIELDS}
    demographics = {"race": "White", "gender": "Female", "age": "[50-60)"}
    return (
        defaults
        | demographics
        | {"diag_1": "428", "diag_2": "250.1", "diag_3": "V45"}
        | changes
    )


def scored_row(**changes):
    """Build a scored encounter row that defaults to a positive readmission prediction."""
    raw = encounter(diag_1="circulatory", diag_2="endocrine", diag_3="supplemental")
    selected_fields = {
        name: raw[name]
        for name in ("encounter_id", "patient_nbr", "admission_type_id", *FEATURES)
    }
    return (
        selected_fields
        | {"scored_at": START, "prediction": 1, "proba_0": 0.25, "proba_1": 0.75}
        | changes
    )


def make_message(message_id, sent_at=START, **changes):
    """Build a message with an encounter as its JSON payload."""
    payload = json.dumps(
        {SOURCE_NAMES[name]: value for name, value in encounter(**changes).items()}
    )
    return {"message_id": message_id, "sent_at": sent_at, "payload": payload}


def make_arrow_table(table_name, rows):
    """Convert dicts to an Arrow table with the named input table's schema."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def make_input_df(spark, table_name, rows):
    """Create a DataFrame with the named input table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def append_input_rows(data_dir, table_name, rows):
    """Append rows to an input table as a new Parquet part file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else make_arrow_table(table_name, rows)
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    )


def copy_model_tables(data_dir, source_dir):
    """Copy the diagnosis range and deployed model tables into ``data_dir``."""
    for table_name in ("diagnosis_ranges", "model_encoder", "model_nodes"):
        append_input_rows(
            data_dir, table_name, pq.read_table(f"{source_dir}/{table_name}.parquet")
        )


def run_sql(data_dir, sql):
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/**/*.parquet" if path.is_dir() else str(path)
            connection.read_parquet(files, hive_partitioning=False).create_view(
                path.stem
            )
        return pa.table(connection.sql(sql))


def collect_dicts(result):
    """Collect a DataFrame or Arrow table as a list of dicts, with timestamps in UTC."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def collect_sorted_tuples(result):
    """Collect a result as tuples, sorted by non-float values first and then by floats."""

    def sort_key(row):
        non_float_keys = [
            (value is not None, str(value))
            for value in row
            if not isinstance(value, float)
        ]
        return non_float_keys, [value for value in row if isinstance(value, float)]

    return sorted(
        (tuple(record.values()) for record in collect_dicts(result)), key=sort_key
    )


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def assert_results_equal(actual, expected):
    """Assert that two results have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert len(actual) == len(expected), (len(actual), len(expected))
    for actual_row, expected_row in zip(
        collect_sorted_tuples(actual), collect_sorted_tuples(expected)
    ):
        assert all(map(_is_close, actual_row, expected_row)), (actual_row, expected_row)


def pairwise_auc(labels, scores):
    """Compute ROC AUC by comparing every positive-negative pair."""
    positives = scores[labels == 1][:, None]
    negatives = scores[labels == 0][None, :]
    return ((positives > negatives) + (positives == negatives) / 2).mean()


def make_vectors_df(spark, features, **columns):
    """Create a DataFrame with the given columns, followed by a ``vector`` column of feature matrix rows."""
    return spark.createDataFrame(
        pa.table(columns | {"vector": pa.array(list(features), pa.list_(pa.float64()))})
    )


def get_physical_plan(df):
    """Return a DataFrame's formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


class Crash(Exception):
    """A failure injected by a test."""


def crash(*args, **kwargs):
    """Raise ``Crash`` to simulate a failing job step."""
    raise Crash

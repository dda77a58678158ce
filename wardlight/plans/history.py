"""Queries and jobs that prepare and validate the labelled history and merge scored encounters into it."""

import logging

from pyspark.sql import DataFrame, SparkSession

from wardlight import jobs
from wardlight.operators import history, quality
from wardlight.operators.cleaning import IS_NOT_LATE
from wardlight.plans import inputs
from wardlight.session import new_scratch_path, run_concurrently
from wardlight.sources.csv_files import read_csv, write_csv
from wardlight.sources.files import JsonStateStore, VersionedDirectory
from wardlight.sources.stored import replace_table
from wardlight.sources.tables import materialise_summary, read_table, table_path

log = logging.getLogger(__name__)


def _read_raw_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "encounter_history")


def history_prepare(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the prepared training history and report columns that exceed the missing-value threshold."""
    work_dir = work_dir or new_scratch_path(spark, "history")
    sparse_cols, prepared_df = run_concurrently(
        spark,
        lambda: quality.sparse_columns(
            quality.compute_missing_shares(_read_raw_history(spark, data_dir))
        ),
        lambda: replace_table(
            inputs.read_prepared_history(spark, data_dir), f"{work_dir}/prepared"
        ),
    )
    log.info(
        "missing in over %.0f%% of the rows: %s",
        100 * quality.MAX_MISSING_SHARE,
        ", ".join(sparse_cols),
    )
    JsonStateStore(spark, f"{work_dir}/prepared_report").write(
        {"sparse_columns": sparse_cols}
    )
    return prepared_df


def history_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge scored rows for new patients into the cumulative history, using their predictions as labels."""
    raw_path, scored_path = (
        table_path(data_dir, name)
        for name in ("encounter_history", "scored_encounters")
    )
    output_dir = work_dir or new_scratch_path(spark, "history")
    return jobs.merge_history(
        spark,
        raw_path,
        scored_path,
        output_dir,
        inputs.load_diagnosis_groups(spark, data_dir),
    ).read()


def history_csv_export(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the merged history as CSV files for tools outside Spark, and read the export back."""
    work_dir = work_dir or new_scratch_path(spark, "history")
    merged_df = history_merge(spark, data_dir, work_dir)
    export_path = VersionedDirectory(spark, f"{work_dir}/history_csv").replace(
        lambda path: write_csv(merged_df, path)
    )
    # String columns in the history are never null, so an empty CSV field is an empty string.
    return read_csv(spark, export_path, merged_df.schema).fillna("")


def history_upsert_by_encounter(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert labelled rows by encounter: insert new encounters and replace predictions with observed outcomes."""
    path = f"{work_dir or new_scratch_path(spark, 'history')}/by_encounter"
    encounter_history = history.EncounterHistory(spark, path)
    encounter_history.load_observed(
        _read_raw_history(spark, data_dir),
        inputs.load_diagnosis_groups(spark, data_dir),
    )
    encounter_history.load_predicted(inputs.scored(spark, data_dir))
    return encounter_history.read().select(
        "encounter_id", "patient_nbr", "readmitted", "label_source"
    )


def history_merge_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the growth of the history with one merge per day."""
    return history.daily_merges(
        inputs.read_history_labels(spark, data_dir), inputs.scored(spark, data_dir)
    )


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class balance of the merged history by label source (observed or predicted)."""
    return history.merged_label_shares(
        inputs.read_history_labels(spark, data_dir), inputs.scored(spark, data_dir)
    )


def observed_rate_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed readmission rate by principal diagnosis group and age band."""
    return history.observed_rates(inputs.read_prepared_history(spark, data_dir))


def sparse_column_drop(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute each column's missing-value rate and write the history without the columns above 30%."""
    raw_df = _read_raw_history(spark, data_dir)
    missing_rates_df = materialise_summary(quality.compute_missing_shares(raw_df))
    dense_df = raw_df.filter(IS_NOT_LATE).drop(
        *quality.sparse_columns(missing_rates_df)
    )
    replace_table(dense_df, f"{work_dir or new_scratch_path(spark, 'history')}/dense")
    return missing_rates_df


def unmapped_diagnosis_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List diagnosis codes in the history that don't map to a diagnosis group."""
    return quality.count_unmapped_codes(
        _read_raw_history(spark, data_dir),
        inputs.load_diagnosis_groups(spark, data_dir),
    )


def disposition_filter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that pass the scoring and training filters, per discharge disposition."""
    return quality.build_disposition_report(_read_raw_history(spark, data_dir))


def invalid_label_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the history rows whose label is missing or misspelt."""
    return quality.find_invalid_labels(_read_raw_history(spark, data_dir))

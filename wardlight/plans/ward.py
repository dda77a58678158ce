"""Ward dashboard panels and alerts computed from the scored table."""

from pyspark.sql import DataFrame, SparkSession

from wardlight import jobs
from wardlight.operators import alerts, panels, quality
from wardlight.plans.inputs import scored
from wardlight.session import new_scratch_path
from wardlight.sources.tables import read_table, table_path


def ward_dashboard_refresh(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Refresh all ward dashboard panels from a single snapshot of the scored table."""
    path = f"{work_dir or new_scratch_path(spark, 'ward')}/dashboard"
    return jobs.refresh_dashboard(
        spark, table_path(data_dir, "scored_encounters"), path
    )


def ward_dashboard_caseless(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Refresh the ward dashboard using case- and accent-insensitive string comparison."""
    path = f"{work_dir or new_scratch_path(spark, 'ward')}/caseless_dashboard"
    return jobs.refresh_dashboard(
        spark, table_path(data_dir, "scored_encounters"), path, ignore_case=True
    )


def demographic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scored encounters by race, by gender and by age band."""
    counts = panels.aggregate_by_panel(
        scored(spark, data_dir), panels.DEMOGRAPHICS, "n_rows"
    )
    return counts.toDF("dimension", "category", "n_rows")


def insulin_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scored encounters by insulin dosage status."""
    return panels.aggregate_by_column(scored(spark, data_dir), "insulin", "n_rows")


def avg_stay_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean length of stay by race."""
    return panels.aggregate_by_column(scored(spark, data_dir), "race", "avg_stay")


def medication_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scored encounters that use each of five oral medications."""
    return panels.count_medication_usage(scored(spark, data_dir))


def top_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most frequent principal diagnosis groups among scored encounters."""
    return panels.rank_most_frequent(scored(spark, data_dir), "diag_1")


def headline_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the encounter count, predicted readmission rate and mean readmission probability."""
    return panels.compute_headline_stats(scored(spark, data_dir))


def readmissions_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predicted readmissions and non-readmissions by race."""
    return panels.aggregate_by_column(
        scored(spark, data_dir), "race", "readmitted", "not_readmitted"
    )


def readmissions_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predicted readmissions and non-readmissions by age band, in band order."""
    return panels.count_predictions_by_column(scored(spark, data_dir), "age")


def recent_readmitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 20 most recent encounters with a predicted readmission."""
    return panels.get_latest_readmissions(scored(spark, data_dir))


def readmissions_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predicted readmissions and scored encounters per scoring batch."""
    return panels.build_batch_series(scored(spark, data_dir))


def readmitted_last_30h(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all encounters scored in the last 30 hours with a predicted readmission."""
    return panels.get_readmissions_within(scored(spark, data_dir), hours=30)


def readmissions_last_30_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily time series of predicted readmissions over the last 30 days."""
    return panels.build_daily_series(scored(spark, data_dir), days=30)


def distinct_patients_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily and cumulative distinct patient counts."""
    return panels.estimate_distinct_patients(scored(spark, data_dir))


def scored_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily data quality issues that affect the panels: scoring failures, duplicates and rescored encounters."""
    return quality.audit_scored(scored(spark, data_dir))


def alert_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases for each of the four ward alerts as of the latest scoring timestamp."""
    return alerts.build_alert_board(
        scored(spark, data_dir), read_table(spark, data_dir, "encounter_messages")
    )


def alert_urgent_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count emergency patients with a predicted readmission over a 24-hour window that slides hourly."""
    return alerts.count_urgent_patients_by_window(scored(spark, data_dir))


def alert_circulatory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the patients predicted to be readmitted after a circulatory principal diagnosis."""
    return alerts.summarise_circulatory_patients(scored(spark, data_dir))


def alert_multi_readmit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each timestamp at which a patient exceeds three predicted readmissions in a rolling 30-day window."""
    return alerts.find_repeated_readmissions(
        alerts.get_readmission_events(scored(spark, data_dir))
    )

"""Input readers shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from wardlight.functions.diagnosis import DiagnosisGroups
from wardlight.operators.cleaning import (
    clean_for_scoring,
    prepare_history,
    get_training_labels,
)
from wardlight.sources.tables import read_table, repartition_if_small, table_path
from wardlight.sources.topics import FolderTopic


def load_diagnosis_groups(spark: SparkSession, data_dir: str) -> DiagnosisGroups:
    """Load the mapping from diagnosis code ranges to groups."""
    return DiagnosisGroups.from_table(read_table(spark, data_dir, "diagnosis_ranges"))


def read_cleaned_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed and clean it for scoring."""
    feed_df = read_table(spark, data_dir, "encounter_feed")
    return clean_for_scoring(
        feed_df, load_diagnosis_groups(spark, data_dir), keep=["row_no"]
    )


def read_prepared_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw history and prepare it for training."""
    history_df = read_table(spark, data_dir, "encounter_history")
    return prepare_history(history_df, load_diagnosis_groups(spark, data_dir))


def read_history_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the row number, patient ID and label of each training row in the raw history."""
    return get_training_labels(read_table(spark, data_dir, "encounter_history"))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the messages, repartitioning small inputs so that parsing uses all cores."""
    return repartition_if_small(
        read_table(spark, data_dir, "encounter_messages"), "message_id"
    )


def read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the messages as a streaming DataFrame."""
    return FolderTopic(spark, table_path(data_dir, "encounter_messages")).stream()


def scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scored encounters table."""
    return read_table(spark, data_dir, "scored_encounters")

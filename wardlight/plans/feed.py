"""Queries and jobs that profile, clean, score and publish the raw encounter feed."""

import logging

from pyspark.sql import DataFrame, SparkSession

from wardlight import jobs
from wardlight.fields import FIELDS, ID_FIELDS, INTEGER_FIELDS
from wardlight.operators import cleaning, panels, profile, quality
from wardlight.operators.messages import decode_messages
from wardlight.operators.scoring import Forest
from wardlight.plans import inputs
from wardlight.session import new_scratch_path
from wardlight.sources.files import Folder, VersionedDirectory
from wardlight.sources.tables import (
    SCHEMAS,
    read_table,
    create_small_dataframe,
    table_path,
)
from wardlight.sources.topics import FolderTopic
from wardlight.streaming.replay import RunLimits, rows_per_run

log = logging.getLogger(__name__)


def feed_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the feed."""
    return profile.get_first_rows(read_table(spark, data_dir, "encounter_feed"))


def feed_profile(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute exact statistics for the feed's integer fields and write them to a text report with a row preview."""
    if Folder(spark, table_path(data_dir, "encounter_feed")).exists():
        feed_df = read_table(spark, data_dir, "encounter_feed")
        stats_df = profile.compute_exact_profile(feed_df, INTEGER_FIELDS)
        report = f"Numeric fields\n{_format_table(stats_df)}\n\nFirst rows\n{_format_table(profile.get_first_rows(feed_df))}\n"
    else:
        stats_df = profile.compute_exact_profile(
            create_small_dataframe(spark, [], SCHEMAS["encounter_feed"]), INTEGER_FIELDS
        )
        report = f"There is no encounter feed in {data_dir}.\n"
        log.warning(report.strip())
    report_dir = VersionedDirectory(
        spark, f"{work_dir or new_scratch_path(spark, 'profile')}/briefing"
    )
    report_dir.replace(lambda path: Folder(spark, path).write_text("feed.txt", report))
    return stats_df


def _format_table(small_df: DataFrame) -> str:
    return (
        small_df.toArrow().to_pandas(integer_object_nulls=True).to_string(index=False)
    )


def feed_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of the feed's integer fields in one pass."""
    return profile.approximate_quartiles(
        read_table(spark, data_dir, "encounter_feed"), INTEGER_FIELDS
    )


def feed_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed with the same rules as the scoring stream, producing the 41 features."""
    return inputs.read_cleaned_feed(spark, data_dir)


def diagnosis_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw diagnosis code in the feed to its diagnosis group."""
    feed_df = read_table(spark, data_dir, "encounter_feed")
    return cleaning.explode_diagnosis_codes(
        feed_df, inputs.load_diagnosis_groups(spark, data_dir)
    )


def feed_top_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most frequent principal diagnosis groups in the feed."""
    diagnoses_df = inputs.read_cleaned_feed(spark, data_dir).selectExpr(
        "diag_1 AS diagnosis_group"
    )
    return panels.rank_most_frequent(diagnoses_df, "diagnosis_group")


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories in the feed that are missing from the deployed encoder and would fail scoring."""
    encoder_df = read_table(spark, data_dir, "model_encoder")
    return quality.count_unseen_categories(
        inputs.read_cleaned_feed(spark, data_dir), encoder_df
    )


def feed_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the whole feed with the deployed model, flagging rows that can't be scored."""
    scored_df = Forest.load(spark, data_dir).score(
        inputs.read_cleaned_feed(spark, data_dir)
    )
    return scored_df.selectExpr(
        "row_no", *ID_FIELDS, "prediction", "proba_0", "proba_1", "score_status"
    )


def feed_replay(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the feed as JSON messages in two resumable runs, and read the messages back."""
    work_dir = work_dir or new_scratch_path(spark, "replay")
    source_path = table_path(data_dir, "encounter_feed")
    topic_path = f"{work_dir}/topic"
    limits = RunLimits(
        rows_per_run(read_table(spark, data_dir, "encounter_feed"), runs=2)
    )
    jobs.publish_feed(spark, source_path, topic_path, f"{work_dir}/position", limits)
    published_df = decode_messages(FolderTopic(spark, topic_path).read())
    return published_df.selectExpr("message_id AS row_no", "run_no", "payload", *FIELDS)

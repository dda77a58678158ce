"""Model monitoring queries: evaluation on holdout and observed outcomes, the run log and Prometheus gauges."""

from pyspark.sql import DataFrame, SparkSession

from wardlight.fields import METRICS
from wardlight.learning.retraining import finish_cycles
from wardlight.learning.store import TrainingStore
from wardlight.operators import drift, evaluation, model_metrics, run_log, selection
from wardlight.operators.scoring import Forest, compare_with_stored
from wardlight.plans import inputs
from wardlight.session import new_scratch_path
from wardlight.sources.tables import read_table

_RUN = ("cycle_id", "model_name")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and derived rates per cycle and model."""
    return evaluation.compute_confusion_metrics(
        read_table(spark, data_dir, "holdout_scores"), _RUN
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per cycle and model."""
    valid_df = read_table(spark, data_dir, "holdout_scores").filter(
        evaluation.IS_VALID_SCORE
    )
    return evaluation.evaluate(valid_df, _RUN).selectExpr(
        *_RUN, "n_positive", "n_negative", "auc"
    )


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC, pooled across all cycles, to within 0.001."""
    return evaluation.estimate_auc(
        read_table(spark, data_dir, "holdout_scores"), ["model_name"]
    )


def recall_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's cutoffs for the yellow and green recall targets, with the resulting false positives."""
    recall_targets = dict(
        zip(("yellow", "green"), model_metrics.QUALITY_THRESHOLDS["recall"])
    )
    return evaluation.find_cutoffs_for_recall(
        read_table(spark, data_dir, "holdout_scores"), _RUN, recall_targets
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly feature drift of the scored encounters relative to the training history."""
    return drift.compute_weekly_drift(
        inputs.scored(spark, data_dir), inputs.read_prepared_history(spark, data_dir)
    )


def evaluate_log_select(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute and log metrics from the holdout scores, and select each cycle's best model."""
    store = TrainingStore(spark, work_dir or new_scratch_path(spark, "evaluation"))
    return finish_cycles(read_table(spark, data_dir, "holdout_scores"), store)


def deployed_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the deployed model against historical outcomes, overall and by race and age band."""
    scored_df = Forest.load(spark, data_dir).score(
        inputs.read_prepared_history(spark, data_dir)
    )
    return evaluation.evaluate_by_group(scored_df, ["race", "age"]).selectExpr(
        "dimension",
        "bucket",
        "n_unusable AS n_failed",
        *evaluation.CONFUSION_COLUMNS,
        *evaluation.RATES,
        "auc"
    )


def prediction_outcome_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate stored predictions against subsequently observed outcomes, by week."""
    outcomes_df = read_table(spark, data_dir, "encounter_history")
    return evaluation.evaluate_weekly_outcomes(
        inputs.scored(spark, data_dir), outcomes_df
    )


def rescore_stored_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore stored encounters with the currently deployed model and count how many predictions change."""
    return compare_with_stored(
        inputs.scored(spark, data_dir), Forest.load(spark, data_dir)
    )


def run_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the run log to one row per training run and flag incomplete runs."""
    return run_log.build_runs_table(read_table(spark, data_dir, "model_runs"))


def _load_marked_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    candidates_df = run_log.get_cycle_candidates(
        read_table(spark, data_dir, "model_runs")
    )
    return selection.mark_best(
        candidates_df.drop("precision", "false_positive_rate"), ties="first_run_id"
    )


def best_model_per_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each cycle's best model from the run log."""
    best_models_df = _load_marked_candidates(spark, data_dir).filter("is_best")
    return best_models_df.selectExpr(
        "cycle_id",
        "model_name AS best_model",
        "recall",
        "auc",
        "accuracy",
        "n_candidates",
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models across all cycles by win count, mean metrics and total training time."""
    return selection.build_leaderboard(_load_marked_candidates(spark, data_dir))


def metrics_documents(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write each cycle's metrics document from the run log, and read the documents back."""
    store = TrainingStore(spark, work_dir or new_scratch_path(spark, "documents"))
    store.write_documents(
        run_log.get_cycle_candidates(read_table(spark, data_dir, "model_runs"))
    )
    return model_metrics.from_documents(store.documents()).selectExpr(
        *_RUN, *METRICS, "body"
    )


def metric_files_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all versions of the metrics files into one long-format table."""
    return model_metrics.flatten_documents(read_table(spark, data_dir, "metric_files"))


def gauge_exposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each site's current model gauges in the Prometheus text exposition format."""
    return model_metrics.format_prometheus_samples(
        model_metrics.gauges(read_table(spark, data_dir, "metric_files"))
    )


def model_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's latest metrics, with red, yellow and green quality bands."""
    return model_metrics.get_latest_metrics(
        read_table(spark, data_dir, "metric_samples")
    )

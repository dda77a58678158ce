"""Training on the history: feature encoding, train/test split, oversampling, five candidate models and retraining."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from wardlight import jobs
from wardlight.fields import COUNT_FEATURES
from wardlight.learning import oversampling
from wardlight.learning.candidates import CANDIDATES
from wardlight.learning.features import (
    CategoryCodes,
    Scaling,
    TrainingMatrix,
    vector_to_columns,
    with_train_test_split,
)
from wardlight.learning.model import ODDS_RATIOS_SCHEMA, compute_odds_ratios
from wardlight.learning.neighbours import APPROXIMATE, EXACT
from wardlight.learning.retraining import Retraining, fit_on_all_rows, train_one
from wardlight.learning.store import TrainingStore
from wardlight.operators.cleaning import get_training_labels
from wardlight.plans import inputs
from wardlight.session import new_scratch_path
from wardlight.sources.files import Folder, JsonStateStore, VersionedDirectory
from wardlight.sources.tables import read_table, create_small_dataframe, table_path


def _build_training_matrix(spark: SparkSession, data_dir: str) -> TrainingMatrix:
    return TrainingMatrix.of(inputs.read_prepared_history(spark, data_dir))


def standardise_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Standardise the eight count features of the training rows and save their means and standard deviations."""
    fill_null_exprs = (f"coalesce({name}, 0) AS {name}" for name in COUNT_FEATURES)
    train_df = get_training_labels(
        read_table(spark, data_dir, "encounter_history"), *fill_null_exprs
    )
    scaling = Scaling.fit(train_df)
    JsonStateStore(
        spark, f"{work_dir or new_scratch_path(spark, 'features')}/scaling"
    ).write(scaling.moments)
    return train_df.selectExpr(
        "row_no", *(f"{scaling.scaled(name)} AS {name}" for name in COUNT_FEATURES)
    )


def category_codes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit and save an ordinal encoding for each categorical training feature, in sorted category order."""
    codes = CategoryCodes.fit(inputs.read_prepared_history(spark, data_dir))
    versioned_dir = VersionedDirectory(
        spark, f"{work_dir or new_scratch_path(spark, 'features')}/codes"
    )
    versioned_dir.replace(lambda path: codes.save(Folder(spark, path)))
    return codes.as_table(spark)


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the numeric training matrix: standardised counts, category codes and the label."""
    return vector_to_columns(_build_training_matrix(spark, data_dir).rows)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training rows to a reproducible random 70/30 train/test split."""
    return with_train_test_split(
        inputs.read_history_labels(spark, data_dir), "row_no"
    ).drop("patient_nbr")


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact five nearest neighbours of each minority-class training row."""
    matrix = _build_training_matrix(spark, data_dir)
    return oversampling.minority_neighbours(matrix.rows, matrix.counts, EXACT)


def minority_neighbours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five nearest neighbours of each minority-class training row using a much cheaper approximate search."""
    matrix = _build_training_matrix(spark, data_dir)
    return oversampling.minority_neighbours(matrix.rows, matrix.counts, APPROXIMATE)


def oversample_minority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the training matrix with synthetic rows interpolated between minority-class neighbours (SMOTE)."""
    matrix = _build_training_matrix(spark, data_dir)
    return vector_to_columns(oversampling.balance(matrix.rows, matrix.counts))


def _train_candidate(
    spark: SparkSession, data_dir: str, work_dir: str | None, name: str
) -> DataFrame:
    store = TrainingStore(spark, work_dir or new_scratch_path(spark, "training"))
    return train_one(
        inputs.read_prepared_history(spark, data_dir), CANDIDATES[name], store
    )


def train_random_forest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train, save and log the random forest, and score the history with it."""
    return _train_candidate(spark, data_dir, work_dir, "random_forest")


def train_leafwise_boosting(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train, save and log the leaf-wise boosting model, and score the history with it."""
    return _train_candidate(spark, data_dir, work_dir, "leafwise_boosting")


def train_depthwise_boosting(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train, save and log the depth-wise boosting model, and score the history with it."""
    return _train_candidate(spark, data_dir, work_dir, "depthwise_boosting")


def train_logistic_regression(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train, save and log the logistic regression, and score the history with it."""
    return _train_candidate(spark, data_dir, work_dir, "logistic_regression")


def train_decision_tree(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train, save and log the decision tree, and score the history with it."""
    return _train_candidate(spark, data_dir, work_dir, "decision_tree")


def logistic_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic regression on the full history and return each feature's odds ratio."""
    matrix = _build_training_matrix(spark, data_dir)
    if not matrix.counts.minority:
        return create_small_dataframe(spark, [], ODDS_RATIOS_SCHEMA)
    model, train_df = fit_on_all_rows(matrix, CANDIDATES["logistic_regression"])
    return compute_odds_ratios(model.fitted, train_df, model.encoder.features)


def train_without_sparse_columns(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    missing_limits: tuple[float, ...] = (0.02, 0.3, 0.6),
) -> DataFrame:
    """For each missing-value threshold, drop sparse columns, fit the logistic regression and return odds ratios."""
    history_path = table_path(data_dir, "encounter_history")
    output_dir = work_dir or new_scratch_path(spark, "training")
    candidates = [CANDIDATES["logistic_regression"]]
    groups = inputs.load_diagnosis_groups(spark, data_dir)
    result_dfs = [
        create_small_dataframe(spark, [], f"missing_limit double, {ODDS_RATIOS_SCHEMA}")
    ]
    for limit in missing_limits:
        models, train_df = jobs.train_on_populated_columns(
            spark, history_path, output_dir, candidates, limit, groups
        )
        for model in models:
            odds_ratios = compute_odds_ratios(
                model.fitted, train_df, model.encoder.features
            )
            result_dfs.append(odds_ratios.selectExpr(f"{limit}D AS missing_limit", "*"))
    return reduce(DataFrame.unionByName, result_dfs)


def retrain_and_select(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    choices: Retraining = Retraining(),
) -> DataFrame:
    """Merge the history, train and evaluate the five candidates on it, and select the best."""
    history_path, scored_path = (
        table_path(data_dir, name)
        for name in ("encounter_history", "scored_encounters")
    )
    output_dir = work_dir or new_scratch_path(spark, "retraining")
    groups = inputs.load_diagnosis_groups(spark, data_dir)
    return jobs.retrain_models(
        spark, history_path, scored_path, output_dir, groups, choices
    )


def retrain_on_real_holdout(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Retrain and select a model, splitting off the holdout before oversampling so metrics reflect real encounters."""
    return retrain_and_select(
        spark, data_dir, work_dir, Retraining(hold_out_first=True)
    )

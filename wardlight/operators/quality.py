"""Data quality reports on values that cleaning would silently drop, fill or misinterpret."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, explode, expr, min_by

from wardlight.fields import (
    CATEGORICAL_FEATURES,
    DIAGNOSIS_FIELDS,
    FIELDS,
    INTEGER_FIELDS,
    UNKNOWN,
)
from wardlight.functions.diagnosis import DiagnosisGroups
from wardlight.functions.literals import to_sql_literals
from wardlight.functions.utc import utc_day
from wardlight.operators.cleaning import (
    IS_NOT_EXCLUDED,
    IS_NOT_LATE,
    IS_SCORABLE,
    IS_TRAINABLE,
    LABELS,
    MISSING_PLACEHOLDER,
)
from wardlight.operators.profile import count_categories, summarise_columns
from wardlight.operators.scoring import FAILED_PREDICTION
from wardlight.session import materialise

MAX_MISSING_SHARE = 0.3


def compute_missing_shares(
    history_df: DataFrame, max_share: float = MAX_MISSING_SHARE
) -> DataFrame:
    """Compute the share of null or '?' values in each column, excluding late readmissions."""
    columns = (*FIELDS, "readmitted")
    is_missing_exprs = (
        (
            f"{name} IS NULL AS {name}"
            if name in INTEGER_FIELDS
            else f"({name} IS NULL OR {name} <=> '{MISSING_PLACEHOLDER}') AS {name}"
        )
        for name in columns
    )
    flags_df = history_df.filter(IS_NOT_LATE).selectExpr(*is_missing_exprs)
    counts_df = summarise_columns(
        flags_df, columns, {"n_rows": "count(*)", "n_missing": "count_if({column})"}
    )
    return counts_df.selectExpr(
        "*", "try_divide(n_missing, n_rows) AS missing_share"
    ).selectExpr("*", f"coalesce(missing_share > {max_share}D, false) AS is_dropped")


def sparse_columns(shares_df: DataFrame) -> list[str]:
    """Return the names of the columns that ``compute_missing_shares`` flagged as having too many missing values."""
    return [row.column_name for row in shares_df.collect() if row.is_dropped]


def build_disposition_report(history_df: DataFrame) -> DataFrame:
    """Count the rows retained for scoring and training, per discharge disposition."""
    return history_df.groupBy("discharge_disposition_id").agg(
        count("*").alias("n_rows"),
        expr(f"count_if({IS_SCORABLE}) AS kept_for_scoring"),
        expr(f"count_if({IS_NOT_EXCLUDED}) AS kept_by_disposition"),
        expr(f"count_if({IS_TRAINABLE}) AS kept_for_training"),
    )


def find_invalid_labels(history_df: DataFrame) -> DataFrame:
    """Return the rows whose label is missing or misspelt; training treats them as readmitted."""
    return history_df.filter(
        f"readmitted IS NULL OR readmitted NOT IN ({to_sql_literals(LABELS)})"
    ).selectExpr(
        "row_no",
        "encounter_id",
        "patient_nbr",
        "readmitted",
        f"IF(readmitted != '{MISSING_PLACEHOLDER}', 'misspelt', 'missing') AS fault",
        f"{IS_NOT_EXCLUDED} AS enters_training",
    )


def count_unmapped_codes(
    encounters_df: DataFrame, groups: DiagnosisGroups
) -> DataFrame:
    """Count the non-missing diagnosis codes that do not map to any group."""
    codes_expr = f"array({', '.join(DIAGNOSIS_FIELDS)})"
    exploded_df = encounters_df.selectExpr(
        "row_no", *DIAGNOSIS_FIELDS, f"posexplode({codes_expr}) AS (place, raw_code)"
    )
    unmapped_df = exploded_df.filter(
        f"raw_code NOT IN ('{MISSING_PLACEHOLDER}', '{UNKNOWN}') AND {groups.of('raw_code')} = '{UNKNOWN}'"
    )
    return unmapped_df.groupBy("raw_code").agg(
        count("*").alias("n_uses"),
        # Count only a code's first occurrence in each row to avoid the extra shuffle of a distinct count.
        expr(f"count_if(array_position({codes_expr}, raw_code) = place + 1) AS n_rows"),
        F.min("row_no").alias("first_row_no"),
    )


def count_unseen_categories(cleaned_df: DataFrame, encoder_df: DataFrame) -> DataFrame:
    """Count the categorical feature values that are not in the encoder's vocabulary."""
    observed_df = count_categories(
        cleaned_df, CATEGORICAL_FEATURES, F.min("row_no").alias("first_row_no")
    )
    vocabulary_df = encoder_df.select(
        "feature", explode("categories").alias("category")
    )
    return observed_df.join(vocabulary_df, ["feature", "category"], "left_anti")


def audit_scored(scored_df: DataFrame) -> DataFrame:
    """Count failed predictions, exact duplicate rows, rescored encounters and batches per day.

    Every step is an aggregation, so heavily duplicated rows and frequently rescored encounters do not cause
    skew. Rescored rows are those with an encounter ID, excluding the rows from each encounter's first batch.
    """
    # Concatenating the 31 strings with a delimiter byte that none contains keeps comparisons exact in a third of the space.
    packed_categoricals = expr(
        f"binary(concat_ws(string(X'FF'), {', '.join(CATEGORICAL_FEATURES)})) AS texts"
    )
    other_columns = (
        name for name in scored_df.columns if name not in CATEGORICAL_FEATURES
    )
    distinct_df = scored_df.groupBy(*other_columns, packed_categoricals).count()
    encounter_batches_df = materialise(
        distinct_df.groupBy("encounter_id", "scored_at").agg(
            F.sum("count").alias("n_rows"),
            expr(f"sum(IF(prediction = {FAILED_PREDICTION}, count, 0)) AS n_failed"),
            expr("sum(count - 1) AS n_copies"),
        )
    )
    day_expr = expr(f"{utc_day('scored_at')} AS scored_day")
    daily_df = encounter_batches_df.groupBy(day_expr).agg(
        *(F.sum(name).alias(name) for name in ("n_rows", "n_failed", "n_copies")),
        expr("sum(IF(encounter_id IS NULL, 0, n_rows)) AS n_identified"),
        count_distinct("scored_at").alias("n_batches"),
    )
    daily_first_scored_df = (
        encounter_batches_df.filter("encounter_id IS NOT NULL")
        .groupBy("encounter_id")
        .agg(
            F.min("scored_at").alias("scored_at"),
            min_by("n_rows", "scored_at").alias("n_rows"),
        )
        .groupBy(day_expr)
        .agg(F.sum("n_rows").alias("n_first"))
    )
    return daily_df.join(daily_first_scored_df, "scored_day", "left").selectExpr(
        "scored_day",
        "n_rows",
        "n_failed",
        "n_copies",
        "n_identified - coalesce(n_first, 0) AS n_rescored",
        "n_batches",
    )

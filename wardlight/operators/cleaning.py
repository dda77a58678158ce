"""Cleaning rules that transform raw encounters into the 41 model features for scoring and training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardlight.fields import (
    DIAGNOSIS_FIELDS,
    FEATURES,
    ID_FIELDS,
    INTEGER_FIELDS,
    UNKNOWN,
)
from wardlight.functions.diagnosis import DiagnosisGroups
from wardlight.functions.literals import to_sql_literals

# Discharge dispositions after which no readmission is expected: death and hospice care.
EXCLUDED_DISPOSITIONS = (11, 13, 14, 19, 20, 21)

# Placeholder strings for missing values. The second is a bare JSON NaN parsed as a string.
MISSING_PLACEHOLDER = "?"
NAN_TEXT = '"NaN"'

# Labels in the history table: not readmitted, readmitted within 30 days, readmitted later.
NOT_READMITTED, READMITTED_EARLY, READMITTED_LATE = LABELS = ("NO", "<30", ">30")

# Scoring requires a non-null disposition, while training treats null as an ordinary discharge.
IS_SCORABLE = (
    f"discharge_disposition_id NOT IN ({to_sql_literals(EXCLUDED_DISPOSITIONS)})"
)
IS_NOT_EXCLUDED = f"(discharge_disposition_id IS NULL OR {IS_SCORABLE})"
IS_NOT_LATE = f"(readmitted IS NULL OR readmitted != '{READMITTED_LATE}')"
IS_TRAINABLE = f"{IS_NOT_EXCLUDED} AND {IS_NOT_LATE}"
BINARY_LABEL = f"IF(readmitted = '{NOT_READMITTED}', 0, 1)"


def cleaned_feature_exprs(
    groups: DiagnosisGroups,
    placeholders: Sequence[str] = (MISSING_PLACEHOLDER,),
    features: Sequence[str] = FEATURES,
) -> list[str]:
    """Return SQL expressions that fill missing feature values and map diagnosis codes to groups."""

    def build_cleaning_expr(name: str) -> str:
        if name in INTEGER_FIELDS:
            return f"coalesce({name}, 0)"
        if name in DIAGNOSIS_FIELDS:
            return groups.of(name)
        is_present = " AND ".join(
            f"{name} != {to_sql_literals([placeholder])}"
            for placeholder in placeholders
        )
        return f"IF({is_present}, {name}, '{UNKNOWN}')"

    return [f"{build_cleaning_expr(name)} AS {name}" for name in features]


def clean_for_scoring(
    encounters_df: DataFrame, groups: DiagnosisGroups, keep: Sequence[str]
) -> DataFrame:
    """Filter to scorable encounters and return the ``keep`` columns, both IDs and the cleaned features."""
    feature_exprs = cleaned_feature_exprs(groups, (MISSING_PLACEHOLDER, NAN_TEXT))
    return encounters_df.filter(IS_SCORABLE).selectExpr(
        *keep, *ID_FIELDS, *feature_exprs
    )


def get_training_labels(history_df: DataFrame, *columns: str) -> DataFrame:
    """Return the row number, patient ID, ``columns`` and binary label of each trainable raw history row."""
    return history_df.filter(IS_TRAINABLE).selectExpr(
        "row_no",
        "coalesce(patient_nbr, 0) AS patient_nbr",
        *columns,
        f"{BINARY_LABEL} AS readmitted",
    )


def prepare_history(
    history_df: DataFrame, groups: DiagnosisGroups, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Transform the raw labelled history into training rows with no nulls."""
    return get_training_labels(
        history_df, *cleaned_feature_exprs(groups, features=features)
    )


def explode_diagnosis_codes(
    encounters_df: DataFrame, groups: DiagnosisGroups
) -> DataFrame:
    """Explode each encounter's three raw diagnosis codes into rows with their diagnosis groups."""
    codes_df = encounters_df.selectExpr(
        "row_no",
        f"posexplode(array({', '.join(DIAGNOSIS_FIELDS)})) AS (place, raw_code)",
    )
    return codes_df.selectExpr(
        "row_no",
        "place + 1 AS diag_no",
        "raw_code",
        f"{groups.of('raw_code')} AS diagnosis_group",
    )

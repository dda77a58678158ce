"""Encounter fields, model features, and model and metric names."""

from collections.abc import Iterable

# Diabetes medications, in message order. Each holds a dosage status: No, Steady, Up or Down.
SINGLE_MEDICATIONS = (
    "metformin",
    "repaglinide",
    "nateglinide",
    "chlorpropamide",
    "glimepiride",
    "acetohexamide",
    "glipizide",
    "glyburide",
    "tolbutamide",
    "pioglitazone",
    "rosiglitazone",
    "acarbose",
    "miglitol",
    "troglitazone",
    "tolazamide",
    "examide",
    "citoglipton",
    "insulin",
)
COMBINED_MEDICATIONS = (
    "glyburide_metformin",
    "glipizide_metformin",
    "glimepiride_pioglitazone",
    "metformin_rosiglitazone",
    "metformin_pioglitazone",
)

# The 49 encounter fields and their types, in the order used by messages and CSV files.
FIELD_TYPES = {
    "encounter_id": "bigint",
    "patient_nbr": "bigint",
    "race": "string",
    "gender": "string",
    "age": "string",
    "weight": "string",
    "admission_type_id": "int",
    "discharge_disposition_id": "int",
    "admission_source_id": "int",
    "time_in_hospital": "int",
    "payer_code": "string",
    "medical_specialty": "string",
    "num_lab_procedures": "int",
    "num_procedures": "int",
    "num_medications": "int",
    "number_outpatient": "int",
    "number_emergency": "int",
    "number_inpatient": "int",
    "diag_1": "string",
    "diag_2": "string",
    "diag_3": "string",
    "number_diagnoses": "int",
    "max_glu_serum": "string",
    "a1c_result": "string",
    **dict.fromkeys(SINGLE_MEDICATIONS + COMBINED_MEDICATIONS, "string"),
    "med_change": "string",
    "diabetes_med": "string",
}
FIELDS = tuple(FIELD_TYPES)
INTEGER_FIELDS = tuple(name for name in FIELDS if FIELD_TYPES[name] != "string")

# Maps each field to its name in JSON messages and CSV headers.
SOURCE_NAMES = {
    **{name: name for name in FIELDS},
    **{name: name.replace("_", "-") for name in COMBINED_MEDICATIONS},
    "a1c_result": "A1Cresult",
    "med_change": "change",
    "diabetes_med": "diabetesMed",
}

ID_FIELDS = ("encounter_id", "patient_nbr")
DIAGNOSIS_FIELDS = ("diag_1", "diag_2", "diag_3")
# Fields with too many missing values to use for training.
SPARSE_FIELDS = (
    "weight",
    "payer_code",
    "medical_specialty",
    "max_glu_serum",
    "a1c_result",
)

CANDIDATE_FEATURES = tuple(
    name for name in FIELDS if name not in (*ID_FIELDS, "admission_type_id")
)
FEATURES = tuple(name for name in CANDIDATE_FEATURES if name not in SPARSE_FIELDS)
NUMERIC_FEATURES = tuple(name for name in FEATURES if name in INTEGER_FIELDS)
CATEGORICAL_FEATURES = tuple(name for name in FEATURES if name not in INTEGER_FIELDS)
# Numeric features that represent counts; the other two are codes.
COUNT_FEATURES = tuple(name for name in NUMERIC_FEATURES if not name.endswith("_id"))

# Placeholder that replaces missing strings during cleaning.
UNKNOWN = "unknown"

# The candidate models in training order, which also breaks ties between them.
MODEL_NAMES = (
    "random_forest",
    "leafwise_boosting",
    "depthwise_boosting",
    "logistic_regression",
    "decision_tree",
)
QUALITY_METRICS = ("accuracy", "auc", "recall", "precision", "false_positive_rate")
METRICS = (*QUALITY_METRICS, "training_time_seconds")


def field_ddl(names: Iterable[str]) -> str:
    """Return a DDL schema string for the given encounter fields."""
    return ", ".join(f"{name} {FIELD_TYPES[name]}" for name in names)

"""Ward alerts. All unidentified patients may share one patient number, so to handle key skew no step
here requires all of a patient's rows to fit in one task."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    lag,
    least,
    lit,
    unix_micros,
)

from wardlight.fields import ID_FIELDS
from wardlight.functions.literals import to_sql_literals
from wardlight.functions.utc import DAY_MICROS, HOUR_MICROS, MINUTE_MICROS, epoch_hour
from wardlight.operators.membership import KnownKeys
from wardlight.operators.messages import parse_messages
from wardlight.operators.ordering import SLICE_COLUMN, add_running_aggregates
from wardlight.operators.panels import latest_scored_at
from wardlight.session import materialise

HIGH_GLUCOSE_BANDS = (">200", ">300")
URGENT_WINDOW_HOURS = 24
# More than this many predicted readmissions within this many days put a patient on the watch list.
READMISSION_ALERT_THRESHOLD = 3
READMISSION_WINDOW_DAYS = 30
# Patients with more total readmissions than this are treated as hot keys and split across tasks.
MAX_EVENTS_PER_TASK = 2_000

_IS_EMERGENCY = "admission_type_id = 1"
_IS_CIRCULATORY = "diag_1 = 'circulatory'"
_IS_READMITTED_PATIENT = "prediction = 1 AND patient_nbr IS NOT NULL"


def filter_high_glucose(messages: DataFrame) -> DataFrame:
    """Keep the messages that report a high serum glucose band."""
    # A band can only appear in JSON literally or with \u escapes, so skip parsing all other messages.
    prefilters = [
        *(f"contains(payload, '{band}')" for band in HIGH_GLUCOSE_BANDS),
        r"contains(payload, r'\u')",
    ]
    parsed = parse_messages(
        messages.filter(" OR ".join(prefilters)), fields=(*ID_FIELDS, "max_glu_serum")
    )
    return parsed.filter(
        f"max_glu_serum IN ({to_sql_literals(HIGH_GLUCOSE_BANDS)})"
    ).drop("is_readable")


def count_urgent_patients_by_window(
    scored: DataFrame, window_hours: int = URGENT_WINDOW_HOURS
) -> DataFrame:
    """Count distinct emergency patients predicted to be readmitted, in trailing windows that end on each hour.

    Exploding each row into all its windows would multiply the shuffle size. Instead, a patient is counted
    only at their first hour in each window, identified by the gap since their previous hour. Only
    the totals per (hour, gap) then need to be exploded into windows.
    """
    patient_hours = (
        scored.filter(f"{_IS_READMITTED_PATIENT} AND {_IS_EMERGENCY}")
        .groupBy("patient_nbr", expr(f"{epoch_hour('scored_at')} AS hour"))
        .count()
    )
    # A patient has at most one row per calendar hour here, which bounds the window partition size.
    previous_hour = lag("hour").over(Window.partitionBy("patient_nbr").orderBy("hour"))
    totals = (
        patient_hours.withColumn(
            "gap", least(col("hour") - previous_hour, lit(window_hours))
        )
        .groupBy("hour", "gap")
        .agg(count("*").alias("n_patients"), F.sum("count").alias("n_rows"))
    )
    return (
        totals.selectExpr("*", f"explode(sequence(1, {window_hours})) AS hours_later")
        .groupBy(
            expr(
                f"timestamp_micros((hour + hours_later) * {HOUR_MICROS}) AS window_end"
            )
        )
        .agg(
            expr(
                f"sum(IF(hours_later + gap > {window_hours}, n_patients, 0)) AS n_patients"
            ),
            F.sum("n_rows").alias("n_rows"),
        )
    )


def summarise_circulatory_patients(scored: DataFrame) -> DataFrame:
    """Aggregate predicted readmissions with a circulatory principal diagnosis by patient."""
    return (
        scored.filter(f"{_IS_READMITTED_PATIENT} AND {_IS_CIRCULATORY}")
        .groupBy("patient_nbr")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("encounter_id").alias("n_encounters"),
            F.max("proba_1").alias("max_proba"),
            F.max("scored_at").alias("last_scored_at"),
        )
    )


def get_readmission_events(scored: DataFrame) -> DataFrame:
    """Return predicted readmissions, deduplicated by patient and timestamp."""
    return (
        scored.filter(_IS_READMITTED_PATIENT)
        .select("patient_nbr", "scored_at")
        .distinct()
    )


def find_repeated_readmissions(events: DataFrame) -> DataFrame:
    """Keep the distinct events at which a patient's trailing readmission count exceeds the alert threshold.

    Most patients are counted with a sliding window. Hot keys use a sweep line to avoid skew.
    """
    events = materialise(events)
    hot_key_counts = materialise(
        events.groupBy("patient_nbr").count().filter(f"count > {MAX_EVENTS_PER_TASK}")
    )
    hot_keys = KnownKeys.of(hot_key_counts, "patient_nbr")
    if not hot_keys.n_rows:
        return _count_with_sliding_window(events)
    return _count_with_sliding_window(hot_keys.keep_unknown(events)).unionByName(
        _count_with_sweep_line(hot_keys.keep_known(events))
    )


def _count_with_sliding_window(events: DataFrame) -> DataFrame:
    patient_window = Window.partitionBy("patient_nbr").orderBy(unix_micros("scored_at"))
    lookback = patient_window.rangeBetween(-READMISSION_WINDOW_DAYS * DAY_MICROS, 0)
    aggregates = {
        "n_in_30_days": count("*").over(lookback),
        "window_first_at": F.min("scored_at").over(lookback),
    }
    return events.withColumns(aggregates).filter(
        f"n_in_30_days > {READMISSION_ALERT_THRESHOLD}"
    )


def _count_with_sweep_line(events: DataFrame) -> DataFrame:
    """Compute the same result as ``_count_with_sliding_window`` without sorting a patient's events in one task.

    In reverse time order, a readmission enters the count at its expiry and leaves just after its own
    timestamp, so a running sum over these two endpoints gives the same count. The sum is sliced by
    minute, so the time span bounds both the events per slice and the slices per patient.
    """
    micros = "unix_micros(scored_at)"
    expiry = f"{micros} + {READMISSION_WINDOW_DAYS * DAY_MICROS}"
    endpoints = events.selectExpr(
        "*", f"stack(2, {expiry}, 1, {micros}, -1) AS (event_at, change)"
    )
    running_totals = add_running_aggregates(
        endpoints.withColumn(SLICE_COLUMN, expr(f"-(event_at div {MINUTE_MICROS})")),
        keys=["patient_nbr"],
        order=[desc("event_at"), desc("change")],
        sums={"n_others": "change"},
        minima={"window_first_at": "scored_at"},
    )
    return running_totals.filter(
        f"change = -1 AND n_others >= {READMISSION_ALERT_THRESHOLD}"
    ).selectExpr(
        "patient_nbr", "scored_at", "n_others + 1 AS n_in_30_days", "window_first_at"
    )


def watch_list(alerts: DataFrame) -> DataFrame:
    """Aggregate the alerts from ``find_repeated_readmissions`` by patient."""
    return alerts.groupBy("patient_nbr").agg(
        F.min("scored_at").alias("first_alert_at"),
        F.max("scored_at").alias("last_alert_at"),
        count("*").alias("n_alerts"),
        F.max("n_in_30_days").alias("peak_count"),
    )


def build_alert_board(scored: DataFrame, messages: DataFrame) -> DataFrame:
    """Count the cases for each of the four alert types as of the latest ``scored_at``."""
    as_of = latest_scored_at(scored)

    def is_within_last(hours: int) -> Column:
        return col("scored_at") >= as_of - expr(f"INTERVAL {hours} HOURS")

    urgent = scored.filter(is_within_last(URGENT_WINDOW_HOURS)).filter(
        f"{_IS_READMITTED_PATIENT} AND {_IS_EMERGENCY}"
    )
    readmissions = get_readmission_events(
        scored.filter(is_within_last(24 * READMISSION_WINDOW_DAYS))
    )
    cases = {
        "glucose_peak": filter_high_glucose(messages)
        .select("patient_nbr")
        .dropna()
        .distinct(),
        "urgent_24h": urgent.select("patient_nbr").distinct(),
        "circulatory": scored.filter(f"prediction = 1 AND {_IS_CIRCULATORY}"),
        "multi_readmit": readmissions.groupBy("patient_nbr")
        .count()
        .filter(f"count > {READMISSION_ALERT_THRESHOLD}"),
    }
    counts = (
        df.selectExpr(f"'{alert}' AS alert", "count(*) AS n_cases")
        for alert, df in cases.items()
    )
    return reduce(DataFrame.unionByName, counts).withColumn("as_of", as_of)

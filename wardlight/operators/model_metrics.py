"""Model metric transformations for dashboards: nested JSON documents, gauges and quality bands."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardlight.fields import METRICS
from wardlight.functions.json_text import with_parsed_json, mask_string_values
from wardlight.functions.literals import to_sql_literals
from wardlight.operators.ordering import keep_greatest

# Minimum values for the yellow and green bands; anything lower is red.
QUALITY_THRESHOLDS = {
    "accuracy": (0.7, 0.85),
    "auc": (0.7, 0.85),
    "recall": (0.6, 0.8),
    "precision": (0.7, 0.85),
}

# A stale gauge is sampled as null or NaN.
IS_FRESH = "metric_value IS NOT NULL AND NOT isnan(metric_value)"
# Sort key that orders metrics files from oldest to newest.
FILE_ORDER = ("written_at", "file_id")

_LABEL_ESCAPES = {"\\": r"\\", '"': r"\"", "\n": r"\n"}


def to_documents(models_df: DataFrame) -> DataFrame:
    """Build one JSON ``body`` per cycle as ``{model_name: {metric: value}}``, filling missing values with 0.

    ``models_df`` has one row per ``cycle_id`` and ``model_name``, so a document grows only with the
    number of model names.
    """
    metrics_sql = ", ".join(
        f"coalesce({name}, 0D) AS {name}"
        for name in METRICS
        if name in models_df.columns
    )
    entries_expr = (
        f"sort_array(collect_list(struct(model_name, struct({metrics_sql}))))"
    )
    return models_df.groupBy("cycle_id").agg(
        expr(f"to_json(map_from_entries({entries_expr})) AS body")
    )


def _deduplicate_json_keys(map_expr: str) -> str:
    """Keep the last value of each duplicate JSON key; the parser keeps all, and lookups would return the first."""
    keys_expr = f"map_keys({map_expr})"
    is_last = f"NOT array_contains(slice({keys_expr}, place + 2, size({map_expr})), entry.key)"
    deduplicated_expr = f"map_from_entries(filter(map_entries({map_expr}), (entry, place) -> {is_last}))"
    return f"IF(size(array_distinct({keys_expr})) = size({map_expr}), {map_expr}, {deduplicated_expr})"


def _parse_document_models(documents_df: DataFrame) -> DataFrame:
    """Return one row per model with its ``metrics`` map, for each body shaped as ``{model: {metric: number}}``.

    Only the last value of a duplicate key is used, so values are validated after deduplication.
    """
    parsed_df = with_parsed_json(
        documents_df, "models", mask_string_values("body"), None, allow_nan=False
    )
    metrics_expr = (
        "IF(startswith(text, '{'), from_json(text, 'map<string, string>'), NULL)"
    )
    is_numeric = "forall(map_values(members), text -> text IS NULL OR try_cast(text AS double) IS NOT NULL)"
    valid_models_expr = f"IF(NOT models_faulty AND forall(map_values(models), members -> {is_numeric}), models, NULL)"
    return (
        parsed_df.withColumn(
            "models",
            expr(
                f"transform_values({_deduplicate_json_keys('models')}, (_, text) -> {metrics_expr})"
            ),
        )
        .withColumn(
            "models",
            expr(
                f"transform_values(models, (_, members) -> {_deduplicate_json_keys('members')})"
            ),
        )
        .selectExpr(
            *documents_df.columns,
            f"explode({valid_models_expr}) AS (model_name, metrics)",
        )
        .withColumn(
            "metrics", expr("transform_values(metrics, (_, text) -> double(text))")
        )
    )


def from_documents(documents_df: DataFrame) -> DataFrame:
    """Return one row per valid document and model with the six metrics, filling missing ones with 0."""
    metric_exprs = (f"coalesce(metrics['{name}'], 0D) AS {name}" for name in METRICS)
    return _parse_document_models(documents_df).selectExpr(
        *documents_df.columns, "model_name", *metric_exprs
    )


def flatten_documents(documents_df: DataFrame) -> DataFrame:
    """Return one row per valid document, model and metric, including unrecognised metrics."""
    models_df = _parse_document_models(documents_df)
    return models_df.selectExpr(
        "* EXCEPT (body, metrics)", "explode(metrics) AS (metric, metric_value)"
    )


def gauges(files_df: DataFrame) -> DataFrame:
    """Return six gauges per site and model, from the latest valid file that contains the model."""
    latest_df = keep_greatest(
        from_documents(files_df).drop("body"), ["site_id", "model_name"], FILE_ORDER
    )
    unpivoted_df = latest_df.unpivot(
        ["site_id", "model_name", *FILE_ORDER], list(METRICS), "metric", "gauge_value"
    )
    return unpivoted_df.selectExpr(
        "site_id",
        "model_name",
        "'model_' || metric AS gauge",
        "gauge_value",
        "file_id",
        "written_at",
    )


def format_prometheus_samples(gauges_df: DataFrame) -> DataFrame:
    """Format each row from ``gauges`` as a sample ``line`` in the Prometheus text format."""
    label_expr = "model_name"
    for character, escaped in _LABEL_ESCAPES.items():
        label_expr = f"replace({label_expr}, {to_sql_literals([character, escaped])})"
    line_expr = f"""concat(gauge, '{{site_id="', site_id, '",model_name="', {label_expr}, '"}} ', gauge_value)"""
    return gauges_df.selectExpr(
        "site_id", "model_name", "gauge", f"{line_expr} AS line"
    )


def format_prometheus_exposition(gauges_df: DataFrame) -> DataFrame:
    """Return the sorted Prometheus exposition lines, with HELP and TYPE lines before each gauge's samples."""
    samples_df = format_prometheus_samples(gauges_df).select("gauge", "line")
    description_expr = "replace(substring(gauge, 7), '_', ' ')"
    help_expr = f"concat('# HELP ', gauge, ' The ', {description_expr}, ' of a model.')"
    headers_expr = f"array({help_expr}, concat('# TYPE ', gauge, ' gauge'))"
    headers_df = (
        samples_df.select("gauge")
        .distinct()
        .selectExpr("gauge", f"explode({headers_expr}) AS line")
    )
    return headers_df.union(samples_df).orderBy("gauge", "line").select("line")


def get_latest_metrics(samples_df: DataFrame) -> DataFrame:
    """Return the latest non-stale value of each metric, with quality bands, per site and model."""

    def build_latest_expr(name: str) -> str:
        return f"(max(struct(scraped_at, metric_value)) FILTER (WHERE metric = '{name}')).metric_value"

    def build_band_expr(name: str, yellow_min: float, green_min: float) -> str:
        return f"""CASE
            WHEN {name} >= {green_min}D THEN 'green'
            WHEN {name} >= {yellow_min}D THEN 'yellow'
            WHEN {name} IS NOT NULL THEN 'red'
        END"""

    latest_df = (
        samples_df.filter(f"metric IN ({to_sql_literals(METRICS)}) AND {IS_FRESH}")
        .groupBy("site_id", "model_name")
        .agg(
            *(expr(f"{build_latest_expr(name)} AS {name}") for name in METRICS),
            expr("max(scraped_at) AS newest"),
        )
    )
    band_exprs = (
        f"{build_band_expr(name, *thresholds)} AS {name}_band"
        for name, thresholds in QUALITY_THRESHOLDS.items()
    )
    return latest_df.selectExpr(
        "site_id", "model_name", *METRICS, *band_exprs, "newest AS last_scraped_at"
    )

"""Tests for physical plans: column pruning, predicate pushdown, shuffle counts and the absence of Python UDFs."""

import re

import pytest

from tests.support import get_physical_plan
from wardlight.operators.evaluation import estimate_auc
from wardlight.plans import feed, history, ward
from wardlight.session import overridden


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def get_scanned_columns(plan):
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


@pytest.mark.parametrize(
    "query", [feed.feed_clean, feed.feed_score, feed.diagnosis_groups]
)
def test_row_level_transforms_on_large_table_run_in_single_jvm_stage(
    spark, small, query
):
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        plan = get_physical_plan(query(spark, small))
    assert count_shuffles(plan) == 0 and "Python" not in plan and "Join" not in plan


@pytest.mark.parametrize(
    "query, columns",
    [
        (
            ward.medication_usage,
            {"metformin", "glipizide", "glyburide", "pioglitazone", "rosiglitazone"},
        ),
        (ward.demographic_counts, {"race", "gender", "age"}),
        (ward.readmissions_last_30_days, {"scored_at", "prediction"}),
        (feed.feed_top_diagnoses, {"diag_1", "discharge_disposition_id"}),
        (history.unmapped_diagnosis_codes, {"row_no", "diag_1", "diag_2", "diag_3"}),
    ],
)
def test_panel_query_prunes_columns_with_single_scan_and_shuffle(
    spark, tiny, query, columns
):
    plan = get_physical_plan(query(spark, tiny))
    assert get_scanned_columns(plan) == [columns] and count_shuffles(plan) == 1


def test_top_n_query_pushes_down_filter_and_avoids_global_sort(spark, tiny):
    plan = get_physical_plan(ward.recent_readmitted(spark, tiny))
    assert (
        "EqualTo(prediction,1)" in plan
        and "TakeOrderedAndProject" in plan
        and count_shuffles(plan) == 0
    )


def test_last_30_days_filter_is_pushed_down(spark, tiny):
    plan = get_physical_plan(ward.readmissions_last_30_days(spark, tiny))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(scored_at", plan)


def test_estimate_auc_ranks_only_models_with_concentrated_scores(spark):
    proba_expr = "IF(id % 3 = 0, 0.5 + id / 1e9, id / 300) AS proba_1"
    scores_df = spark.range(300).selectExpr(
        "id % 3 AS model", "int(id % 2) AS readmitted", proba_expr
    )
    plan_tree = get_physical_plan(estimate_auc(scores_df, ["model"])).split("\n\n")[0]
    assert plan_tree.index("LeftSemi") > max(
        plan_tree.rindex("Window"), plan_tree.rindex("HashAggregate")
    )


def test_multi_readmit_alert_shuffles_at_most_once_without_skew(spark, tiny):
    assert count_shuffles(get_physical_plan(ward.alert_multi_readmit(spark, tiny))) <= 1

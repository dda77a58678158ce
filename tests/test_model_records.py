"""Tests for model evaluation, selection, the run log and metrics documents. Malformed documents are synthetic."""

import json
import random
from pathlib import Path

import numpy as np
import pytest

from tests.support import (
    at,
    append_input_rows,
    make_input_df,
    collect_dicts,
    collect_sorted_tuples,
)
from wardlight import jobs
from wardlight.fields import METRICS, MODEL_NAMES
from wardlight.operators import model_metrics
from wardlight.operators.selection import MetricTolerances, mark_best
from wardlight.plans import models
from wardlight.sources.files import VersionedDirectory
from wardlight.sources.tables import create_small_dataframe
from wardlight.streaming.runner import StreamRun


def select_best_model_indices(spark, cycles, tolerances=MetricTolerances()):
    rows = [
        (i, name, *metrics)
        for i, cycle in enumerate(cycles)
        for name, metrics in zip(MODEL_NAMES, cycle)
    ]
    random.Random(0).shuffle(rows)
    df = create_small_dataframe(
        spark,
        rows,
        "cycle_id int, model_name string, recall double, auc double, accuracy double",
    )
    best_df = mark_best(df, tolerances).filter("is_best").orderBy("cycle_id")
    return [MODEL_NAMES.index(row.model_name) for row in best_df.collect()]


def test_best_model_changes_only_when_improvement_exceeds_tolerance(spark):
    cases = {
        "recall comes first": ([(0.7, 0.99, 0.99), (0.8, 0.6, 0.6)], 1),
        "equal recalls go by training order": (
            [(0.8, 0.7, 0.7), (0.8, 0.705, 0.705)],
            0,
        ),
        "then the area": ([(0.8, 0.7, 0.9), (0.79, 0.72, 0.5)], 1),
        "then accuracy": ([(0.8, 0.7, 0.7), (0.79, 0.695, 0.72)], 1),
        "accuracy can't make up for the area": (
            [(0.8, 0.7, 0.7), (0.79, 0.68, 0.99)],
            0,
        ),
        "the margin moves with the lead": (
            [(0.8, 0.7, 0.7), (0.785, 0.72, 0.7), (0.77, 0.74, 0.7)],
            2,
        ),
        "a single model": ([(0.0, 0.0, 0.0)], 0),
    }
    actual = select_best_model_indices(spark, [cycle for cycle, _ in cases.values()])
    assert dict(zip(cases, actual, strict=True)) == {
        name: expected for name, (_, expected) in cases.items()
    }


def test_metric_tolerances_are_configurable(spark):
    assert select_best_model_indices(
        spark, [[(0.7, 0.99, 0.99), (0.8, 0.6, 0.6)]], MetricTolerances(recall=0.2)
    ) == [0]


def test_rerun_overwrites_metrics_document_for_cycle(spark, data, work):
    def make_metric_entries(name, hour, **metrics):
        run = {
            "run_id": 1,
            "cycle_id": 1,
            "model_name": name,
            "kind": "metric",
            "logged_at": at(hours=hour),
        }
        return [
            run | {"entry_key": key, "num_value": value}
            for key, value in metrics.items()
        ]

    name = 'a "quoted" \\ é'
    append_input_rows(
        data,
        "model_runs",
        make_metric_entries(name, 0, accuracy=0.1, auc=1 / 3, recall=1e-9)
        + make_metric_entries("b", 0, auc=1.0),
    )
    models.metrics_documents(spark, data, work)
    append_input_rows(
        data, "model_runs", make_metric_entries(name, 1, accuracy=0.7, auc=float("nan"))
    )
    (row,) = collect_dicts(models.metrics_documents(spark, data, work))

    expected_metrics = dict.fromkeys(METRICS, 0.0) | {
        "accuracy": 0.7,
        "auc": 1 / 3,
        "recall": 1e-9,
    }
    assert json.loads(row.pop("body")) == {name: expected_metrics}
    assert row == {"cycle_id": 1, "model_name": name, **expected_metrics}


def files(bodies):
    return [
        {"file_id": i, "site_id": 3, "written_at": at(), "body": body}
        for i, body in enumerate(bodies)
    ]


def test_flatten_documents_accepts_only_nested_objects_of_numbers(spark):
    valid_entry = '"ok": {"auc": 1}'
    invalid_values = [
        "null",
        "1",
        "[]",
        '{"auc": "1"}',
        '{"auc": "NaN"}',
        '{"auc": true}',
        '{"auc": {}}',
        '{"auc": ""}',
    ]
    bodies = [
        None,
        "",
        "{}",
        f"[{{{valid_entry}}}]",
        f"{{{valid_entry}",
        f"{{{valid_entry}}} x",
        *(f'{{{valid_entry}, "m": {value}}}' for value in invalid_values),
    ]
    duplicate_keys_body = (
        '{"m": {"gone": 1}, "e": {}, "m": {"auc": 1, "x": null, "auc": 2e-1}}'
    )
    flattened_df = model_metrics.flatten_documents(
        make_input_df(spark, "metric_files", files([*bodies, duplicate_keys_body]))
    )
    assert collect_sorted_tuples(
        flattened_df.select("model_name", "metric", "metric_value")
    ) == [("m", "auc", 0.2), ("m", "x", None)]


def test_exports_gauges_as_text_after_first_metrics_file_arrives(spark, data, work):
    def export():
        return jobs.export_metrics(
            spark, f"{data}/metric_files.parquet", work, StreamRun(f"{work}/progress")
        )

    assert export().isEmpty()
    append_input_rows(
        data, "metric_files", files([json.dumps({'a"\\\nb': {"auc": 0.5}}), "broken"])
    )
    assert export().count() == 6

    part_files = sorted(
        Path(VersionedDirectory(spark, f"{work}/text").current()).glob("part-*")
    )
    lines = [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]
    assert r'model_auc{site_id="3",model_name="a\"\\\nb"} 0.5' in lines
    assert lines[2::3] == sorted(
        row.line for row in models.gauge_exposition(spark, data).collect()
    )
    gauges = [sample.partition("{")[0] for sample in lines[2::3]]
    assert [line.split()[:3] for line in lines[::3]] == [
        ["#", "HELP", gauge] for gauge in gauges
    ]
    assert lines[1::3] == [f"# TYPE {gauge} gauge" for gauge in gauges]

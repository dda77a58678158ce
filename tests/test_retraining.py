"""End-to-end tests for retraining and the retraining loop."""

from dataclasses import replace

import pytest

from tests.support import Crash, crash
from wardlight.learning.candidates import CANDIDATES
from wardlight.operators.evaluation import CONFUSION_COLUMNS
from wardlight.plans import models, training
from wardlight.plans.history_sql import HISTORY_MERGE
from wardlight.session import overridden

TREE = CANDIDATES["decision_tree"]
METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"


def capture_method_limit(spark, monkeypatch, step, job):
    """Start ``job`` with Spark's default ``hugeMethodLimit``, abort at ``step`` and return the limit active there."""
    limits = []
    monkeypatch.setattr(
        step, lambda *_: crash(limits.append(spark.conf.get(METHOD_LIMIT_KEY)))
    )
    with overridden(spark, {METHOD_LIMIT_KEY: "65535"}):
        with pytest.raises(Crash):
            job()
        assert spark.conf.get(METHOD_LIMIT_KEY) == "65535"
    return int(*limits)


@pytest.mark.parametrize(
    "step",
    ["wardlight.jobs.merge_history", "wardlight.learning.features.TrainingMatrix.of"],
)
def test_retraining_caps_codegen_method_size_at_jit_limit(
    spark, tiny, work, monkeypatch, step
):
    limit = capture_method_limit(
        spark,
        monkeypatch,
        step,
        lambda: training.retrain_on_real_holdout(spark, tiny, work),
    )
    assert limit == 8000

"""Fixtures for edge-case and empty inputs, and for forcing large-scale code paths on small data."""

import pytest

from tests.llm.support import EDGE_CASE_ROWS, make_documents_df
from wardlight.session import overridden


@pytest.fixture
def odd_documents(spark):
    return make_documents_df(spark, EDGE_CASE_ROWS)


@pytest.fixture
def no_documents(spark):
    return make_documents_df(spark, [])


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force salted shuffle joins and small Arrow batches."""
    monkeypatch.setattr("wardlight.llm.joins.MOST_BROADCAST_ROWS", -1)
    monkeypatch.setattr("wardlight.llm.joins.SCREEN_ROWS", 2)
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    with overridden(spark, settings):
        yield

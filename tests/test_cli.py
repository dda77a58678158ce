"""End-to-end CLI tests for publishing, scoring, compaction, dashboards and queries."""

import json
import shutil

import pytest

from wardlight.cli import main
from wardlight.plans import feed
from wardlight.sources.tables import read_table


@pytest.fixture
def wardlight(spark, capsys):
    def run_cli(*args, **options):
        main(
            [
                *args,
                *(
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ),
            ]
        )
        return capsys.readouterr().out.strip()

    return run_cli


def test_scoring_and_dashboard_work_after_compaction(spark, tiny, work, wardlight):
    def publish_and_score(**limits):
        paths = {
            "source": f"{tiny}/encounter_feed.parquet",
            "destination": f"{work}/topic",
        }
        wardlight("publish", **paths, state=f"{work}/position", **limits)
        wardlight(
            "score",
            source=f"{work}/topic",
            model=tiny,
            progress=f"{work}/scoring",
            scored=f"{work}/scored",
        )

    for _ in range(2):
        publish_and_score(rows_per_run=100, runs=1)
    assert wardlight("compact", scored=f"{work}/scored") == f"{work}/scored/batch_id=0"
    shutil.rmtree(f"{work}/scored/batch_id=0")
    publish_and_score(rows_per_run=10**6)

    wardlight("dashboard", output=f"{work}/panels", scored=f"{work}/scored")
    total = (
        spark.read.parquet(f"{work}/panels/version=1/figures")
        .filter("panel = 'total'")
        .first()
    )
    assert total.n_rows == feed.feed_clean(spark, tiny).count()


def test_lists_shows_and_exports_queries(spark, tiny, work, wardlight):
    assert "insulin dosage status" in wardlight("list")
    assert "Steady" in wardlight("query", "insulin_counts", data=tiny)
    wardlight("query", "medication_usage", data=tiny, output=work, format="csv")
    assert spark.read.csv(work, header=True).count() == 5
    with pytest.raises(SystemExit, match="takes no --work"):
        wardlight("query", "insulin_counts", data=tiny, work=work)

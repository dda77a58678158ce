"""Tests that stored tables stay consistent across task retries, batch retries and interrupted writes."""

import shutil

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import udf

from tests.support import (
    Crash,
    assert_results_equal,
    at,
    crash,
    encounter,
    make_input_df,
    scored_row,
    collect_sorted_tuples,
)
from wardlight import session
from wardlight.sources.files import Folder
from wardlight.sources.stored import BatchTable, CompactableTable, UpsertTable
from wardlight.sources.tables import read_table, create_small_dataframe


@pytest.fixture
def stop_after_writing(monkeypatch):
    """Return a function that makes every subsequent write crash just before it is committed."""
    write_once = Folder.write_once

    def crash_before_commit(directory, name, write):
        return write_once(directory, name, lambda path: crash(write(path)))

    return lambda: monkeypatch.setattr(Folder, "write_once", crash_before_commit)


def test_batch_is_written_exactly_once_despite_task_retries(spark, work):
    @udf("bigint")
    def fail_on_first_attempt(value):
        if value % 10 == 9 and TaskContext.get().attemptNumber() == 0:
            raise OSError("a lost executor, made up for this test")
        return value

    table = BatchTable(spark, work, "id bigint")
    assert table.read().isEmpty()
    assert table.append(
        spark.range(20, numPartitions=2).select(
            fail_on_first_attempt("id").alias("id")
        ),
        0,
    )
    assert not table.append(spark.range(5), 0)
    assert_results_equal(table.read(), spark.range(20))


def test_reads_have_snapshot_isolation(spark, work):
    table = BatchTable(spark, work, "id bigint")
    table.append(spark.range(2), 0)
    snapshot_df = table.read()
    table.append(spark.range(3), 1)
    assert (snapshot_df.count(), table.read().count()) == (2, 5)


def test_compaction_preserves_data_and_allows_deleting_superseded_batches(spark, work):
    df = spark.range(10).selectExpr("id", "-id AS extra")
    full_table = CompactableTable(spark, work, df.schema)
    id_only_table = CompactableTable(spark, work, "id bigint")
    assert not id_only_table.compact(["id"]) and id_only_table.superseded() == []
    for batch_id in range(5):
        full_table.append(df.filter(f"id % 5 = {batch_id}"), 2 * batch_id)
        if batch_id in (1, 3):
            assert id_only_table.compact(["id"]) and not id_only_table.compact(["id"])
    assert_results_equal(full_table.read(), df)
    assert_results_equal(spark.read.parquet(work).drop("batch_id"), df)

    assert id_only_table.superseded() == [
        f"{work}/batch_id={batch_id}" for batch_id in (0, 2, 4)
    ]
    for batch_dir in id_only_table.superseded():
        shutil.rmtree(batch_dir)
    assert not full_table.append(df, 6) and full_table.next_batch_id() == 9
    assert_results_equal(full_table.read(), df)
    with pytest.raises(ValueError, match="compacted beyond it"):
        full_table.append(df, 5)


def test_interrupted_compaction_leaves_table_unchanged(spark, work, stop_after_writing):
    table = CompactableTable(spark, work, "id bigint")
    table.append(spark.range(3), 0)
    table.append(spark.range(3, 5), 1)
    stop_after_writing()
    with pytest.raises(Crash):
        table.compact(["id"])
    assert table.superseded() == []
    assert_results_equal(table.read(), spark.range(5))


def test_compaction_does_not_double_count_batches(spark, work):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    table = UpsertTable(spark, work, "key int, n bigint", sum_by_key, compact_every=2)
    for batch_id in (0, 1, 1, 2, 4, 4, 5, 6, 7):
        table.upsert(
            create_small_dataframe(
                spark, [(0, 1), (batch_id, 10)], "key int, n bigint"
            ),
            batch_id,
        )
    assert collect_sorted_tuples(table.read()) == [
        (0, 17),
        *((key, 10) for key in (1, 2, 4, 5, 6, 7)),
    ]

    # Each compacted batch holds only the keys from its source batches, not a full copy of the table.
    def count_keys_per_batch(tier_no):
        return dict(
            spark.read.parquet(f"{work}/tier={tier_no}")
            .groupBy("batch_id")
            .count()
            .collect()
        )

    assert (count_keys_per_batch(1), count_keys_per_batch(2)) == (
        {1: 2, 4: 3, 6: 3},
        {4: 4},
    )


def make_raw_history_df(spark, *row_overrides):
    return make_input_df(
        spark,
        "encounter_history",
        [encounter(row_no=i, **overrides) for i, overrides in enumerate(row_overrides)],
    )


def scored(spark, *row_overrides):
    return make_input_df(
        spark,
        "scored_encounters",
        [scored_row(**overrides) for overrides in row_overrides],
    )


def test_read_table_does_not_modify_session_config(spark, tiny):
    method_limit_key = "spark.sql.codegen.hugeMethodLimit"
    with session.overridden(spark, {method_limit_key: "1"}):
        spark.conf.unset(method_limit_key)
        original_conf = spark.conf.getAll
        read_table(spark, tiny, "encounter_feed").count()
        assert spark.conf.getAll == original_conf


def test_materialise_requires_shared_storage_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(session, "SHARED_FOLDER_SETTING", "spark.some.unset.setting")
    with pytest.raises(RuntimeError, match="all executors share"):
        session.materialise(spark.range(1))


def test_overridden_config_is_restored_after_error(spark):
    conf_keys = ("spark.sql.shuffle.partitions", "spark.sql.files.openCostInBytes")
    with pytest.raises(Crash), session.overridden(spark, dict.fromkeys(conf_keys, "3")):
        crash()
    assert [spark.conf.get(key, None) for key in conf_keys] == ["8", None]

"""Tests for scratch storage and keyed tables."""

import dataclasses
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from tallyhouse.errors import MissingSharedFolderError
from tallyhouse.storage.keyed_table import KeyedTable
from tallyhouse.storage.scratch import (
    materialize,
    repeat_until,
    get_shared_folder,
    temporary_folder,
)
from tests.helpers import SimulatedCrash, make_df, collect_rows, crash_at_commit


def session_without_shared_folder(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=spark_context)


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3), "test").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_shared_folder_is_required_outside_local_mode():
    assert get_shared_folder(session_without_shared_folder("local[2]")).startswith(
        "file:"
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(MissingSharedFolderError):
            get_shared_folder(session_without_shared_folder(master))


def test_temporary_folder_cleans_up_on_failure_and_preserves_parent(spark):
    with pytest.raises(SimulatedCrash), temporary_folder(spark, "test") as temp_dir:
        assert Path(temp_dir).is_dir()
        raise SimulatedCrash
    assert not Path(temp_dir).exists() and Path(temp_dir).parent.is_dir()


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path), "key string, cnt bigint", ["key"], max_changes=2
    )


def test_new_table_is_empty(table):
    assert table.read().dtypes == [("key", "string"), ("cnt", "bigint")]
    assert collect_rows(table.read()) == []


def test_upserts_update_and_insert_before_and_after_compaction(spark, table):
    expected = {}
    for step in range(5):
        changes = {
            "always": step,
            f"new{step}": step,
            "new0": None if step % 2 else step,
        }
        table.upsert(make_df(spark, key=changes, cnt=changes.values()))
        expected |= changes
        assert sorted(collect_rows(table.read())) == sorted(expected.items())
    assert collect_rows(table.read(make_df(spark, key=["always", "absent"]))) == [
        ("always", 4)
    ]
    active_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    superseded_dirs = {Path(folder).name for folder in table.superseded_folders()}
    assert (len(active_dirs), len(superseded_dirs), active_dirs & superseded_dirs) == (
        3,
        2,
        set(),
    )


def test_reader_keeps_snapshot_after_table_is_replaced(spark, table):
    table.replace(make_df(spark, key="a", cnt=[1]), load="2024/01: first.try")
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("key", lit("b")))
    assert (collect_rows(snapshot_df), collect_rows(table.read())) == (
        [("a", 1)],
        [("b", 1)],
    )
    assert table.has_load("2024/01: first.try") and not table.has_load("2024")


def test_failed_or_interrupted_write_leaves_table_unchanged(spark, table):
    table.replace(make_df(spark, key="a", cnt=[1]))
    failing_df = spark.range(1).select(
        raise_error("lost").cast("string").alias("key"), "id"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df.toDF("key", "cnt"), load="second")
    with crash_at_commit():
        table.upsert(make_df(spark, key="ax", cnt=[9, 9]), load="second")
    assert collect_rows(table.read()) == [("a", 1)] and not table.has_load("second")
    table.upsert(make_df(spark, key="b", cnt=[2]), load="second")
    assert sorted(collect_rows(table.read())) == [("a", 1), ("b", 2)]


def test_additive_upserts_are_idempotent_per_load_across_compactions(spark, table):
    sum_table = dataclasses.replace(table, combine={"cnt": F.sum})
    applied = [
        sum_table.upsert(make_df(spark, key=["all", load], cnt=[1, 1]), load)
        for load in "abcadeb"
    ]
    assert applied == [True, True, True, False, True, True, False]
    assert dict(collect_rows(sum_table.read())) == {
        "all": 5,
        **dict.fromkeys("abcde", 1),
    }


def test_repeat_until_retains_only_final_table(spark):
    result_df = repeat_until(
        spark.range(1), lambda df: df.union(df), lambda df: df.count() == 8, "doubling"
    )
    assert result_df.count() == 8
    assert len(list(Path(get_shared_folder(spark)).glob("*doubling*"))) == 1

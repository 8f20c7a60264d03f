"""Tests for Parquet tables and the shared checkpoint directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from tripstar.months import Month
from tripstar.schemas import DATE, LONG, build_schema
from tripstar.session import run_concurrently
from tripstar.sources import scratch
from tripstar.sources.parquet_table import MonthlyTable, find_unused_directories
from tripstar.sources.tables import create_literal_df

SCHEMA = build_schema(id=LONG, day=DATE)
JANUARY = Month(2025, 1)
NOVEMBER = Month(2025, 11)


def create_month_df(spark, month, *ids, day=1):
    return create_literal_df(spark, [(key, date(*month, day)) for key in ids], SCHEMA)


def collect_sorted_ids(df):
    return sorted(row.id for row in df.collect())


@pytest.fixture
def table(spark, tmp_path):
    table = MonthlyTable(
        spark, str(tmp_path / "a [table]"), SCHEMA, dated_by="day", key="id"
    )
    assert not table.exists() and table.read().isEmpty() and table.last_key() == 0
    table.append(
        create_month_df(spark, JANUARY, 1).union(create_month_df(spark, NOVEMBER, 2))
    )
    table.append(create_month_df(spark, JANUARY, 3))
    return table


def test_appends_accumulate_and_reads_prune_partitions(table):
    assert collect_sorted_ids(table.read()) == [1, 2, 3]
    assert collect_sorted_ids(table.read([JANUARY])) == [1, 3]
    assert len(table.read([NOVEMBER]).inputFiles()) == 1


def test_table_can_be_overwritten_from_its_own_snapshot(table):
    snapshot_df = table.read()
    table.replace(snapshot_df.where("id > 1"))
    assert collect_sorted_ids(table.read()) == [2, 3]
    assert collect_sorted_ids(snapshot_df) == [1, 2, 3]


def test_empty_partition_overwrite_preserves_last_key(spark, table):
    table.replace_months(create_month_df(spark, JANUARY), [JANUARY])
    assert (
        collect_sorted_ids(table.read()) == [2]
        and collect_sorted_ids(table.read([JANUARY])) == []
    )
    assert table.last_key() == 3
    assert len(table.unused_folders()) == 2
    assert not set(table.unused_folders()) & set(table.folders())


def test_last_key_persists_after_data_files_are_deleted(spark, table):
    table.replace_months(create_month_df(spark, JANUARY), [JANUARY, NOVEMBER])
    assert (
        find_unused_directories(spark, str(Path(table.path).parent))
        == table.unused_folders()
    )

    reopened_table = MonthlyTable(spark, table.path, SCHEMA, dated_by="day", key="id")
    reopened_table.free_own_writes()
    assert len(table.unused_folders()) == 3
    table.free_own_writes()
    assert (
        not list(Path(table.path).rglob("*.parquet")) and reopened_table.last_key() == 3
    )

    backup = MonthlyTable(spark, f"{table.path} copy", SCHEMA, dated_by="day", key="id")
    backup.copy_from(table)
    assert backup.last_key() == 3


def test_materialize_result_cleans_up_only_its_own_scratch_tables(spark):
    def list_scratch_dirs():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/*"))

    def materialize_concurrently():
        dfs = run_concurrently(spark, *[lambda: scratch.materialize(outer_df)] * 2)
        return dfs[0].union(dfs[1])

    outer_df = scratch.materialize(spark.range(3))
    dirs_before = list_scratch_dirs()
    result = scratch.materialize_result(spark, materialize_concurrently)
    assert len(list_scratch_dirs() - dirs_before) == 1 and (
        outer_df.count(),
        result.count(),
    ) == (3, 6)


def test_upsert_updates_and_inserts(spark, table):
    table.upsert(create_month_df(spark, JANUARY, 3, 4, day=9), ["id"])
    assert {row.id: row.day.day for row in table.read().collect()} == {
        1: 1,
        2: 1,
        3: 9,
        4: 9,
    }
    assert table.read().count() == 4


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_expr = when(col("id") == 3, raise_error("made-up failure")).otherwise(
        col("id")
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        table.replace(table.read().withColumn("id", failing_expr))
    table.append(create_month_df(spark, NOVEMBER, 4))
    assert collect_sorted_ids(table.read()) == [1, 2, 3, 4]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_local_session_creates_default_checkpoint_dir():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert (
        scratch.get_checkpoint_dir(session)
        == scratch.get_checkpoint_dir(session)
        == checkpoint_dirs[1]
    )
    assert Path(checkpoint_dirs[1]).is_dir()


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))

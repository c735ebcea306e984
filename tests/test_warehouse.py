"""Tests for atomic warehouse transactions and shared scratch storage cleanup."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import make_df, collect_sorted_rows
from tripyard import scratch
from tripyard.sources.warehouse import Table, Warehouse, build_partition_expr

SCHEMA = {"day": "date", "number": "int"}
UNPARTITIONED_TABLE = Table("plain", SCHEMA)
MONTHLY_TABLE = Table("monthly", SCHEMA, build_partition_expr("day", "month"))


@pytest.fixture
def rows(spark):
    def make_monthly_df(*months):
        records = [
            {"day": month and date(2024, month, 9), "number": month} for month in months
        ]
        return make_df(spark, SCHEMA, records)

    return make_monthly_df


@pytest.fixture
def warehouse(spark, tmp_path, rows):
    seeded_warehouse = Warehouse(spark, str(tmp_path))
    with seeded_warehouse.change() as txn:
        txn.create(UNPARTITIONED_TABLE, MONTHLY_TABLE)
        txn.append(UNPARTITIONED_TABLE.name, rows(1))
        txn.append(MONTHLY_TABLE.name, rows(1, 2, None))
    return seeded_warehouse


def test_new_table_is_empty_with_declared_schema(spark, tmp_path):
    with Warehouse(spark, str(tmp_path)).change() as txn:
        txn.create(UNPARTITIONED_TABLE)
    df = Warehouse(spark, str(tmp_path)).read(UNPARTITIONED_TABLE.name)
    assert (dict(df.dtypes), df.count()) == (SCHEMA, 0)


def test_create_table_is_idempotent(warehouse):
    with warehouse.change() as txn:
        txn.create(UNPARTITIONED_TABLE)
    assert (warehouse.version(), warehouse.read(UNPARTITIONED_TABLE.name).count()) == (
        1,
        1,
    )


def test_failed_transaction_rolls_back_without_orphan_folders(warehouse, rows):
    with pytest.raises(ZeroDivisionError), warehouse.change() as txn:
        txn.replace(UNPARTITIONED_TABLE.name, rows(5))
        assert collect_sorted_rows(txn.read(UNPARTITIONED_TABLE.name), "number") == [
            (5,)
        ]
        raise ZeroDivisionError
    assert collect_sorted_rows(warehouse.read(UNPARTITIONED_TABLE.name), "number") == [
        (1,)
    ]
    assert warehouse.unused_folders() == []


def test_snapshot_is_isolated_from_later_commits(warehouse, rows):
    snapshot = warehouse.snapshot()
    with warehouse.change() as txn:
        txn.replace(UNPARTITIONED_TABLE.name, rows(5))
    assert collect_sorted_rows(snapshot.read(UNPARTITIONED_TABLE.name), "number") == [
        (1,)
    ]


def test_concurrent_write_conflict_rejects_later_commit(spark, warehouse, rows):
    with pytest.raises(FileExistsError), warehouse.change() as slow_txn:
        slow_txn.replace(UNPARTITIONED_TABLE.name, rows(5))
        with Warehouse(spark, warehouse.root).change() as fast_txn:
            fast_txn.replace(UNPARTITIONED_TABLE.name, rows(6))
    assert collect_sorted_rows(warehouse.read(UNPARTITIONED_TABLE.name), "number") == [
        (6,)
    ]


def test_merge_rewrites_only_affected_partitions(warehouse, rows):
    with warehouse.change() as txn:
        txn.merge(
            MONTHLY_TABLE.name, rows(2, 3), lambda merged_df: merged_df.distinct()
        )
    assert collect_sorted_rows(warehouse.read(MONTHLY_TABLE.name), "number") == [
        (1,),
        (2,),
        (3,),
        (None,),
    ]
    assert [Path(folder).name for folder in warehouse.unused_folders()] == [
        "part=2024-02-01"
    ]


def test_compaction_preserves_rows_and_reduces_folder_count(warehouse, rows):
    with warehouse.change() as txn:
        txn.append(MONTHLY_TABLE.name, rows(1))
    rows_before = collect_sorted_rows(warehouse.read(MONTHLY_TABLE.name))
    with warehouse.change() as txn:
        txn.compact(MONTHLY_TABLE.name, max_folders=1)
    assert collect_sorted_rows(warehouse.read(MONTHLY_TABLE.name)) == rows_before
    assert len(warehouse.snapshot().folders(MONTHLY_TABLE.name)) == 3


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = scratch.materialize(spark.range(2))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch.scratch_scope():
        assert scratch.materialize(spark.range(3)).count() == 3
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert outer_df.count() == 2


def test_checkpoint_dir_falls_back_to_local_path_only_in_local_mode():
    def make_session_stub(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(sparkContext=context, conf={})

    assert scratch.get_checkpoint_dir(make_session_stub("local[2]")).startswith(
        "file:///"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(make_session_stub("yarn"))

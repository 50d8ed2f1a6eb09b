"""Tests for warehouse commits, snapshots and scratch folders."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from sitetally.sources.scratch import materialize_and_measure, create_scratch_folder
from sitetally.sources.tables import read_staged_ledgers
from sitetally.sources.warehouse import MissingTable, Table, Warehouse
from tests.compare import collect_multiset


def test_writes_are_not_visible_until_committed(spark, warehouse):
    table = warehouse.write("numbers", spark.range(3))
    with pytest.raises(MissingTable):
        warehouse.read("numbers")
    warehouse.snapshot().commit({"numbers": table})
    assert warehouse.read("numbers").count() == 3


def test_overwriting_table_from_itself_preserves_snapshot_isolation(spark, warehouse):
    snapshot = warehouse.snapshot().commit(
        {"numbers": warehouse.write("numbers", spark.range(3))}
    )
    snapshot.commit(
        {
            "numbers": warehouse.write(
                "numbers", snapshot.read("numbers").filter("id > 0")
            )
        }
    )
    assert (snapshot.read("numbers").count(), warehouse.read("numbers").count()) == (
        3,
        2,
    )


def test_commit_from_stale_snapshot_fails(warehouse):
    snapshot = warehouse.snapshot()
    snapshot.commit({})
    with pytest.raises(FileExistsError, match="Another job"):
        snapshot.commit({})


def test_snapshot_returns_latest_version(warehouse):
    for version in range(20):
        snapshot = warehouse.snapshot()
        assert snapshot.version == version
        snapshot.commit({})


def test_adding_part_replaces_only_part_with_same_label(spark, warehouse):
    table = Table.empty(spark.range(0).schema)
    for label, row_count in (("june", 1), ("july", 2), ("june", 4)):
        table = warehouse.write("numbers", spark.range(row_count), label).added_to(
            table
        )
    assert warehouse.open(table).count() == 6


def test_warehouse_is_readable_after_move(spark, warehouse, tmp_path):
    warehouse.snapshot().commit({"numbers": warehouse.write("numbers", spark.range(3))})
    new_root = (tmp_path / "warehouse").rename(tmp_path / "archive [2024]")
    assert Warehouse(spark, str(new_root)).read("numbers").count() == 3


def test_ledgers_read_from_plain_tables_and_warehouse_match(
    spark, boundary_dir, staged
):
    plain_ledgers, warehouse_ledgers = (
        read_staged_ledgers(spark, str(folder))
        for folder in (boundary_dir, staged.root)
    )
    assert collect_multiset(plain_ledgers.invoices) == collect_multiset(
        warehouse_ledgers.invoices
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    df, max_id, row_count = materialize_and_measure(
        spark.range(5), F.max("id"), F.count("*")
    )
    assert (df.count(), max_id, row_count) == (5, 4, 5)
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", "")
    assert df.inputFiles() and all(checkpoint_dir in file for file in df.inputFiles())


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "step")

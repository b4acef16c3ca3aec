"""Tests for stored tables and scratch folders."""

import json
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from termlens.operators.groups import number_rows
from termlens.sources import scratch, sizes
from termlens.sources.store import (
    ConcurrentWriteError,
    LayoutError,
    MissingTableError,
    Store,
    Table,
)
from tests.support import Stopped, configured, make_df, collect_rows

SCHEMA = "key string, amount bigint"
PLAIN_TABLE = Table("plain", SCHEMA)
PARTITIONED_TABLE = Table("parted", SCHEMA, partition_by=("key",))
SORTED_TABLE = Table("sorted", SCHEMA, sort_by=("key",))


@pytest.fixture
def amounts(spark):
    return lambda **by_key: make_df(spark, SCHEMA, by_key.items())


def test_previous_snapshot_stays_readable_after_replace(store, amounts):
    snapshot = store.replace(PLAIN_TABLE, amounts(a=1))
    store.replace(PLAIN_TABLE, snapshot.withColumn("amount", col("amount") + 1))
    assert collect_rows(snapshot) == [("a", 1)]
    assert collect_rows(store.reopen().read(PLAIN_TABLE)) == [("a", 2)]
    assert len(store.unused_locations()) == 1
    assert collect_rows(store.spark.read.parquet(*store.locations()["plain"])) == [
        ("a", 2)
    ]


def test_distinguishes_empty_table_from_missing_table(store, amounts):
    assert collect_rows(store.replace(PARTITIONED_TABLE, amounts())) == []
    assert collect_rows(store.read_or_empty(PLAIN_TABLE)) == []
    with pytest.raises(MissingTableError, match="plain"):
        store.read(PLAIN_TABLE)


def test_atomic_block_rolls_back_all_writes_on_failure(store, amounts):
    store.replace(PLAIN_TABLE, amounts(a=1))
    with pytest.raises(Stopped), store.atomic():
        store.replace(PLAIN_TABLE, amounts(a=2))
        store.replace(PARTITIONED_TABLE, amounts(a=2))
        assert not store.reopen().has(PARTITIONED_TABLE)
        raise Stopped
    for reader in (store, store.reopen()):
        assert collect_rows(reader.read(PLAIN_TABLE)) == [("a", 1)]
        assert not reader.has(PARTITIONED_TABLE)


def test_appended_table_is_union_of_its_folders(spark, store, amounts):
    for batch in (amounts(a=2, b=1), amounts(a=1), amounts()):
        store.append(PLAIN_TABLE, batch)
        store.append(PARTITIONED_TABLE, batch)
    folders = store.locations()["plain"]
    expected = [("a", 1), ("a", 2), ("b", 1)]
    assert len(folders) == 2
    assert (
        collect_rows(store.read(PLAIN_TABLE))
        == collect_rows(spark.read.parquet(*folders))
        == expected
    )
    assert collect_rows(store.read(PARTITIONED_TABLE)) == expected


@pytest.mark.usefixtures("as_if_large")
def test_files_are_range_partitioned_and_hot_key_is_split(spark, store):
    key_expr = "if(id % 3 = 0, '5', string(id)) AS key"
    df = spark.range(0, 30_000, 1, 12).selectExpr(key_expr, "id AS amount")
    with configured(spark, {sizes.AQE_COALESCE_SETTINGS[-1]: "false"}):
        stored = store.replace(SORTED_TABLE, df)
    keys_per_file = sorted(
        pq.read_table(file)["key"].to_pylist() for file in stored.inputFiles()
    )
    assert len(keys_per_file) == 4
    assert all(
        prev_key <= next_key for prev_key, next_key in pairwise(sum(keys_per_file, []))
    )
    assert sum("5" in keys for keys in keys_per_file) > 1


def test_rejects_incompatible_store_layout(spark, tmp_path):
    (tmp_path / "_manifests").mkdir()
    # The manifest is synthetic test data.
    manifest = {"version": 1, "tables": {}, "notes": {}}
    (tmp_path / "_manifests" / "0000000001.json").write_text(json.dumps(manifest))
    with pytest.raises(LayoutError):
        Store(spark, str(tmp_path))


def test_small_table_is_not_written_as_one_file_per_partition(spark):
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "12",
        sizes.AQE_COALESCE_SETTINGS[-1]: "false",
    }
    with configured(spark, shuffle_conf):
        numbered = scratch.materialize(number_rows(spark.range(99, -1, -1), [], ["id"]))
    assert len(numbered.inputFiles()) <= spark.sparkContext.defaultParallelism
    assert sorted(collect_rows(numbered)) == [(n, n + 1) for n in range(100)]


def test_release_deletes_only_scratch_tables(store, amounts):
    stored = store.replace(PLAIN_TABLE, amounts(a=1))
    temporary = scratch.materialize(amounts(a=1))
    files = [Path(urlparse(df.inputFiles()[0]).path) for df in (stored, temporary)]
    scratch.release(stored, temporary)
    assert [file.exists() for file in files] == [True, False]


def test_rejects_concurrent_write(store, amounts):
    concurrent_writer = store.reopen()
    store.replace(PLAIN_TABLE, amounts(a=1))
    with pytest.raises(ConcurrentWriteError):
        concurrent_writer.replace(PLAIN_TABLE, amounts(a=2))
    assert collect_rows(store.reopen().read(PLAIN_TABLE)) == [("a", 1)]


def test_preserves_unrelated_files_in_store_folder(spark, tmp_path, amounts):
    folder = tmp_path / "with space"
    folder.mkdir()
    (folder / "notes.txt").write_text("keep")
    for amount in (1, 2):
        Store(spark, str(folder)).replace(PLAIN_TABLE, amounts(a=amount))
    assert collect_rows(Store(spark, str(folder)).read(PLAIN_TABLE)) == [("a", 2)]
    assert (folder / "notes.txt").read_text() == "keep"


def test_scratch_scope_removes_only_its_own_folders(spark):
    unscoped_dir = Path(urlparse(scratch.create_scratch_folder(spark)).path)
    with scratch.scratch_scope():
        scoped_dir = Path(urlparse(scratch.create_scratch_folder(spark)).path)
        assert scoped_dir.is_dir()
    assert (
        unscoped_dir.parent
        == scoped_dir.parent
        == Path(spark.conf.get(scratch.CHECKPOINT_SETTING))
    )
    assert unscoped_dir.is_dir()
    assert not scoped_dir.exists()


def test_cluster_does_not_fall_back_to_local_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_materialize_and_count_returns_row_count(amounts):
    assert scratch.materialize_and_count(amounts(a=1, b=2))[1] == 2
    assert scratch.materialize_and_count(amounts())[1] == 0

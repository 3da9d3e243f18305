"""Tests for progress markers, versioned tables and database snapshots."""

import uuid
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rowferry import storage
from rowferry.session import side_by_side
from rowferry.sinks.versioned_table import VersionedTable
from tests.support import collect_rows


def make_key_value_df(spark, *rows):
    return spark.createDataFrame(rows, "key int, value string")


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_marker_cannot_be_overwritten(spark, out):
    assert storage.read_marker(spark, f"{out}/note.json") is None
    storage.write_note(spark, f"{out}/note.json", {"name": "Zo\xeb"})
    with pytest.raises(FileExistsError):
        storage.write_note(spark, f"{out}/note.json", {})
    assert storage.read_marker(spark, f"{out}/note.json") == {"name": "Zo\xeb"}
    assert storage.list_names(spark, out) == ["note.json"]


def test_concurrent_task_failure_is_propagated(spark):
    with pytest.raises(ZeroDivisionError), side_by_side(spark) as submit:
        count_future = submit(spark.range(3).count)
        submit(divmod, 1, 0)
    assert count_future.result() == 3


def test_upserts_by_key_across_compaction(spark, out):
    table = VersionedTable(spark, out, ["key"], max_folders=3)
    assert table.read() is None
    for version, rows in enumerate(
        [[(1, "a"), (2, "b")], [(2, None)], [(3, "c")], [(1, "d")]]
    ):
        table.add(make_key_value_df(spark, *rows), version)
    assert sorted(collect_rows(table.read())) == [(1, "d"), (2, None), (3, "c")]
    assert sorted(collect_rows(table.read(0))) == [(1, "a"), (2, "b")]
    assert collect_rows(table.changes(2)) == [(3, "c")]
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 2


def test_table_without_keys_uses_tiered_compaction(spark, out):
    table = VersionedTable(spark, out, max_folders=2)
    folder_counts = []
    for version in range(8):
        table.add(make_key_value_df(spark, (version, "x")), version)
        folder_counts.append(
            len({file.rpartition("/")[0] for file in table.read().inputFiles()})
        )
    assert folder_counts == [1, 1, 2, 1, 2, 2, 3, 1]
    assert sorted(collect_rows(table.read())) == [(n, "x") for n in range(8)]


def test_add_is_idempotent_and_rejects_version_gaps(spark, out):
    table = VersionedTable(spark, out)
    for version in (0, 1, 1):
        table.add(make_key_value_df(spark, (version, "x")), version)
    assert sorted(collect_rows(table.read())) == [(0, "x"), (1, "x")]
    with pytest.raises(ValueError, match="no version 2"):
        table.add(make_key_value_df(spark, (3, "x")), 3)


def test_failed_write_preserves_previous_version(spark, out):
    table = VersionedTable(spark, out)
    table.replace(spark.range(3))
    failing_col = F.when(
        F.col("id") == 90, F.raise_error(F.lit("disk full"))
    ).otherwise(F.col("id"))
    with pytest.raises(PySparkException, match="disk full"):
        table.replace(spark.range(100).select(failing_col.alias("id")))
    assert sorted(collect_rows(table.read())) == [(0,), (1,), (2,)]


def test_scratch_scope_deletes_only_its_own_temp_tables(spark):
    existing_df = storage.store(spark.range(1))
    result_path = storage.resolve_output_folder(spark, None, "result")
    with pytest.raises(ZeroDivisionError), storage.scratch_tables(spark):
        outer_df = storage.store(spark.range(2))
        with storage.scratch_tables(spark):
            inner_df = storage.store(spark.range(3))
        assert not storage.exists(spark, inner_df.inputFiles()[0])
        result_df = storage.store(outer_df, result_path)
        raise ZeroDivisionError
    assert not storage.exists(spark, outer_df.inputFiles()[0])
    assert (
        existing_df.count(),
        result_df.count(),
        storage.store(spark.range(4)).count(),
    ) == (1, 2, 4)

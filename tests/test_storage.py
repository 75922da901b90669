"""Tests for shared scratch storage, atomic versioned commits and reading tables by name."""

from types import SimpleNamespace

import pytest

from logloom import scratch
from logloom.session import session_setting
from logloom.sources.filesystem import Folder
from logloom.sources.tables import read_table, create_literal_df
from logloom.sources.versions import UpsertTable, VersionStore
from tests.support import assert_same_rows, get_physical_plan


def test_scratch_tables_are_written_under_shared_root(spark):
    shared_root = Folder(spark, scratch.get_shared_root(spark))
    assert all(map(shared_root.holds, scratch.materialize(spark.range(3)).inputFiles()))
    assert scratch.new_scratch_path(spark, "a") != scratch.new_scratch_path(spark, "a")


def test_workspace_cleans_up_only_its_own_tables(spark):
    shared_root = Folder(spark, scratch.get_shared_root(spark))
    external_df = scratch.materialize(spark.range(3))
    names_before = shared_root.names()
    with pytest.raises(KeyError), scratch.workspace(spark) as workspace:
        assert workspace.table(external_df).count() == 3
        [workspace_dir] = set(shared_root.names()) - set(names_before)
        raise KeyError
    assert not shared_root.exists(workspace_dir) and external_df.count() == 3


def test_pin_partitions_preserves_input_splits(spark, tmp_path):
    (tmp_path / "lines").write_text("line\n" * 1000)
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "1000"):
        pinned_df = scratch.pin_partitions(spark.read.text(str(tmp_path)))
    assert pinned_df.selectExpr("spark_partition_id()").distinct().count() == 5


def test_get_shared_root_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(cluster_session)


def test_failed_commit_preserves_previous_version_and_can_be_retried(spark, tmp_path):
    store = VersionStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.latest("first")
    store.commit(0, first=spark.range(1), second=spark.range(1))
    failing_df = spark.range(1).selectExpr(
        "if(id = 0, raise_error('stopped'), id) AS id"
    )
    with pytest.raises(Exception, match="stopped"):
        store.commit(1, first=spark.range(5), second=failing_df)
    assert store.latest("first").count() == 1
    store.commit(store.upcoming(), first=spark.range(2), second=spark.range(2))
    assert store.latest("first").count() == 2
    with pytest.raises(FileExistsError):
        store.commit(1, first=spark.range(9))


def test_upsert_table_keeps_latest_row_per_key_and_skips_old_versions(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"])
    updates_by_version = {
        14: [("a", 1), (None, 1), ("c", 1)],
        15: [(None, 2)],
        16: [("a", 3)],
        17: [("b", None)],
    }
    for version, rows in updates_by_version.items():
        table.upsert(create_literal_df(spark, rows, "key string, value int"), version)
    assert_same_rows(table.read(), [("a", 3), (None, 2), ("b", None), ("c", 1)])
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "v00000016",
        "v00000017",
    }


@pytest.mark.parametrize(("files", "is_shuffled"), [(1, True), (64, False)])
def test_read_table_repartitions_only_when_cores_would_be_idle(
    spark, tmp_path, files, is_shuffled
):
    df = spark.range(50_000, numPartitions=files).selectExpr(
        "id", "xxhash64(id) AS payload"
    )
    df.write.parquet(f"{tmp_path}/my rows.parquet")
    ids_df = read_table(spark, str(tmp_path), "my rows", spread=True).select("id")
    has_idle_cores = spark.sparkContext.defaultParallelism > 1
    assert ("Exchange" in get_physical_plan(ids_df)) == (is_shuffled and has_idle_cores)
    assert "ReadSchema: struct<id:bigint>" in get_physical_plan(ids_df)
    assert_same_rows(ids_df, zip(range(50_000)))

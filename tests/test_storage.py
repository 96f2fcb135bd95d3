"""Tests for versioned tables and scratch storage."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from storefeed.storage.scratch import materialize, scratch_scope, get_shared_folder
from storefeed.storage.tables import Load, Partitioning, VersionedTable
from tests.comparing import to_local_path, values


@pytest.fixture
def table(spark, root):
    """Return a versioned table of IDs 0 to 29, with ten IDs per partition."""
    table = VersionedTable(spark, root, Partitioning("tens", F.expr("id div 10")))
    table.replace(spark.range(30))
    return table


def test_unwritten_table_reads_as_empty_only_with_explicit_schema(spark, root):
    assert VersionedTable(spark, root, schema="id long").read().isEmpty()
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, root).read()


def test_partition_overwrite_preserves_files_in_other_partitions(spark, table):
    original_files = table.read(["0"]).inputFiles()
    table.replace(spark.range(15, 17), partitions=["1", "2"])
    assert values(table.read()) == [*range(10), 15, 16]
    assert table.read(["0"]).inputFiles() == original_files


def test_reads_have_snapshot_isolation(spark, table):
    snapshot_df = table.read()
    table.replace(spark.range(1))
    assert (snapshot_df.count(), table.read().count()) == (30, 1)


def test_append_is_idempotent_per_load_id(spark, table):
    for load_id in (
        Load("till", 0),
        Load("till", 1),
        Load("till", 0),
        Load("web"),
        Load("web"),
    ):
        table.append(spark.range(1), load_id)
    assert table.read().count() == 33


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(spark, table):
    with pytest.raises(Exception, match="stopped"):
        table.merge(
            spark.range(5),
            lambda df: df.filter("assert_true(id < 8, 'stopped') IS NULL"),
            Load("a"),
        )
    assert values(table.read()) == list(range(30))
    table.merge(
        spark.range(5), lambda df: df.filter("id % 2 = 0").distinct(), Load("a")
    )
    assert values(table.read()) == [0, 2, 4, 6, 8, *range(10, 30)]


def test_concurrent_write_conflict_fails_second_commit(spark, table):
    pending_write = table.write(spark.range(1))
    table.append(spark.range(1))
    with pytest.raises(FileExistsError):
        table.commit(pending_write, replacing=None)
    assert table.read().count() == 31


def test_obsolete_folders_are_listed_but_not_deleted(spark, table):
    first_path = f"{table.path}/{table.current().folders['1'][0]}"
    table.replace(spark.range(10, 12), ["1"])
    second_path = f"{table.path}/{table.current().folders['1'][0]}"
    table.replace(spark.range(10, 11), ["1"])
    table.write(spark.range(1))
    assert table.obsolete_folders() == [first_path, second_path.removesuffix("/tens=1")]
    assert to_local_path(first_path).exists() and to_local_path(second_path).exists()


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        scoped_path, retained_path = (
            to_local_path(materialize(spark.range(3), retain).inputFiles()[0])
            for retain in (False, True)
        )
        assert scoped_path.exists() and scoped_path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert retained_path.exists() and not scoped_path.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, to_tuples
from tripstrata.plans.upsert import upsert
from tripstrata.sources.commit_log import ConcurrentCommitError, VersionNotFoundError
from tripstrata.sources.literals import create_small_dataframe
from tripstrata.sources.scratch import new_scratch_path, get_scratch_root
from tripstrata.sources.versioned import VersionedTable
from tripstrata.upkeep import history


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    return VersionedTable(spark, str(tmp_path / "a table"), partition_by="part")


def rows_of(table, *rows):
    return create_small_dataframe(table.spark, rows, "part string, value bigint")


def append(table, *rows):
    df = rows_of(table, *rows)
    return table.commit(table.current(), "append", table.stage(df), schema=df.schema)


def reopen_table(table) -> VersionedTable:
    return VersionedTable(table.spark, table.path, partition_by=table.partition_by)


def test_versions_are_immutable(table):
    append(table, ("a", 1), ("b", 2), ("b", 2))
    append(table, ("a", 3))
    table.overwrite(table.current(), rows_of(table, ("a", 4)), partitions=["a"])
    table = reopen_table(table)
    assert_same_rows(table.read(1), [("a", 1), ("b", 2), ("b", 2)])
    assert_same_rows(table.read(2, partitions=["a"]), [("a", 1), ("a", 3)])
    assert_same_rows(table.read(), [("a", 4), ("b", 2), ("b", 2)])
    assert_same_rows(
        table.history().select(
            "version_no", "operation", "rows_added", "total_rows", "is_current"
        ),
        [
            (1, "append", 3, 3, False),
            (2, "append", 1, 4, False),
            (3, "overwrite", 1, 3, True),
        ],
    )
    assert table.history().filter(F.col("committed_at").isNull()).isEmpty()
    assert not [
        name for name in table.history().inputFiles() if name.endswith(".parquet")
    ]


@pytest.mark.parametrize("number", [-1, 0, 2])
def test_reading_unknown_version_raises(table, number):
    append(table, ("a", 1))
    with pytest.raises(VersionNotFoundError, match="does not exist"):
        table.read(number)


def test_rows_are_invisible_until_committed(table):
    append(table, ("a", 1))
    (staged,) = table.stage(rows_of(table, ("a", 2)))
    assert to_tuples(reopen_table(table).read()) == [("a", 1)]
    assert table.read_storage().count() == 2
    assert [folder.endswith(staged.write) for folder in table.uncommitted()] == [True]


def test_failed_write_creates_no_version(spark, table):
    failing_df = spark.range(100).selectExpr(
        "'a' AS part", "if(id = 99, raise_error('lost'), id) AS id"
    )
    with pytest.raises(Exception, match="lost"):
        table.overwrite(table.current(), failing_df.toDF("part", "value"))
    assert table.current().number == 0
    assert table.history().isEmpty()


def test_concurrent_commit_raises_for_second_writer(table):
    base_version = append(table, ("a", 1))
    concurrent_writer = reopen_table(table)
    append(concurrent_writer, ("b", 2))
    with pytest.raises(ConcurrentCommitError):
        table.overwrite(base_version, rows_of(table, ("c", 3)))
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])


@pytest.mark.parametrize("part", [None, "a/b", "x=y"])
def test_rejects_invalid_partition_values(table, part):
    with pytest.raises(ValueError):
        append(table, (part, 1))


def test_rolled_back_version_remains_readable(table):
    append(table, ("a", 1))
    assert history.summarise_growth(table).isEmpty()
    append(table, ("b", 2))
    table.rollback(1)
    assert to_tuples(table.read()) == [("a", 1)]
    assert table.read(2).count() == 2
    table.rollback(0)
    assert table.read().isEmpty()
    assert to_tuples(history.summarise_growth(table)) == [(4, 1, 0, 2, 2)]
    assert_same_rows(
        table.history().select("version_no", "parent_no"),
        [(1, 0), (2, 1), (3, 1), (4, 0)],
    )


def test_expire_deletes_only_data_unreferenced_by_retained_versions(table):
    append(table, ("a", 1), ("b", 1))
    for value in (2, 3):
        table.overwrite(table.current(), rows_of(table, ("a", value)), partitions=["a"])

    assert len(table.expire(keep=2).deleted) == 1
    assert_same_rows(table.read_storage(), [("b", 1), ("a", 2), ("a", 3)])
    assert_same_rows(table.read(2), [("b", 1), ("a", 2)])
    for operation in (table.read, table.rollback):
        with pytest.raises(VersionNotFoundError, match="expired"):
            operation(1)
    for retain_count in (2, 5):
        result = table.expire(retain_count)
        assert (result.oldest_readable, result.deleted, table.current().number) == (
            2,
            [],
            3,
        )
    with pytest.raises(ValueError):
        table.expire(keep=0)


def test_expire_retains_restored_and_staged_data(table):
    append(table, ("a", 1))
    table.overwrite(table.current(), rows_of(table, ("a", 2)))
    table.rollback(1)
    staged = table.stage(rows_of(table, ("b", 3)))
    table.expire(keep=1)
    table.commit(table.current(), "append", staged)
    assert_same_rows(table.read_storage(), [("a", 1), ("b", 3)])


def test_expire_reports_but_does_not_delete_folders_from_earlier_runs(table):
    append(table, ("a", 1))
    table.overwrite(table.current(), rows_of(table, ("a", 2)))
    result = reopen_table(table).expire(keep=1)
    assert result.deleted == []
    assert [
        Path(folder.removeprefix("file:")).is_dir() for folder in result.reclaimable
    ] == [True]


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_finds_reclaimable_folders_without_reading_commit_files_individually(
    spark, tmp_path, partition_by
):
    table = VersionedTable(spark, str(tmp_path), partition_by=partition_by)
    assert table.reclaimable().count() == 0
    versions = [
        table.overwrite(table.current(), rows_of(table, *[("a", n)] * n))
        for n in (1, 2, 3)
    ]
    table.rollback(2)
    table.rollback(1)
    reopened = VersionedTable(spark, str(tmp_path), partition_by=partition_by)
    reopened.log.expire_before(5)
    reopened.log.folder.read_text = lambda name: pytest.fail(f"opened {name}")
    row_counts = {
        table.folder_of(segment): segment.rows
        for version in versions[1:]
        for segment in version.segments
    }
    assert_same_rows(
        reopened.reclaimable(),
        [
            (table.data / name, row_counts[name], table.data.size(name))
            for name in row_counts
        ],
    )


def test_upsert_inserts_updates_and_deletes_in_one_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    upsert(
        table,
        table.current(),
        rows_of(table, ("kept", 1), ("emptied", 2), ("gone", 3)),
        ["part"],
    )
    changes = rows_of(table, ("emptied", None), ("gone", 0), ("new", 4))
    version = upsert(
        table, table.current(), changes, ["part"], keep=~F.col("value").eqNullSafe(0)
    )
    assert version.number == 2
    assert_same_rows(table.read(), [("kept", 1), ("emptied", None), ("new", 4)])


def test_scratch_paths_are_under_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/"
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_session)

"""Check that table writes are atomic and that the scratch directory is always on shared storage."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from daytally.session import cached, new_scratch_path, get_checkpoint_dir
from daytally.storage.table import Table
from tests.support import collect_multiset, day, make_df

SCHEMA = "batch_date date, value string"


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, str(tmp_path / "a table"), SCHEMA, by_day="batch_date")
    table.append(
        make_df(spark, SCHEMA, [(day(0), "a"), (day(1), "b"), (day(2), "c")]),
        {"first": 1},
    )
    return table


def test_new_table_is_empty_with_declared_schema(spark, tmp_path):
    df = Table(spark, str(tmp_path), SCHEMA).read()
    assert (df.dtypes, df.count()) == ([("batch_date", "date"), ("value", "string")], 0)


def test_replace_overwrites_or_clears_only_target_partitions(spark, tmp_path, table):
    snapshot_df = table.read()
    table.replace(
        make_df(spark, SCHEMA, [(day(0), "new")]), [day(0), day(1)], {"second": 2}
    )

    reopened = Table(spark, str(tmp_path / "a table"), SCHEMA, by_day="batch_date")
    assert collect_multiset(reopened.read()) == {(day(0), "new"): 1, (day(2), "c"): 1}
    assert collect_multiset(reopened.read([day(2)]), "value") == {("c",): 1}
    assert reopened.notes() == {"first": 1, "second": 2}
    assert snapshot_df.count() == 3


def test_replace_rejects_rows_outside_target_partitions(spark, table):
    with pytest.raises(ValueError, match="beyond the days"):
        table.replace(make_df(spark, SCHEMA, [(day(2), "stray")]), [day(0)])
    assert table.read().count() == 3


def test_failed_write_leaves_table_unchanged(table):
    rows_before = collect_multiset(table.read())
    with pytest.raises(Exception, match="power cut"):
        table.replace(
            table.read().withColumn("value", F.raise_error("power cut").cast("string")),
            notes={"first": 9},
        )
    assert (collect_multiset(table.read()), table.notes()) == (
        rows_before,
        {"first": 1},
    )


def test_table_supports_self_overwrite_and_lists_expired_paths(table):
    old_load_dir = table.folders()[0].rpartition("/")[0]
    table.replace(table.read().withColumn("value", F.upper("value")))
    assert collect_multiset(table.read(), "value") == {("A",): 1, ("B",): 1, ("C",): 1}
    assert table.expired() == [
        old_load_dir,
        old_load_dir.partition("/data/load=")[0] + "/manifests/0000000001.json",
    ]


def test_table_opens_with_stored_schema_and_rejects_schema_mismatch(
    spark, tmp_path, table
):
    assert collect_multiset(
        Table.open(spark, str(tmp_path / "a table")).read([day(1)])
    ) == {(day(1), "b"): 1}
    with pytest.raises(ValueError, match="other columns"):
        Table(spark, str(tmp_path / "a table"), "batch_date date, other int").read()
    with pytest.raises(FileNotFoundError):
        Table.open(spark, str(tmp_path / "no table"))


def test_partition_is_compacted_after_many_appends(spark, table, monkeypatch):
    monkeypatch.setattr("daytally.storage.table.MAX_FOLDERS_PER_DAY", 2)
    other_partition_dirs = table.folders([day(1), day(2)])
    for value in "xy":
        table.append(make_df(spark, SCHEMA, [(day(0), value)]), {"last": value})
    assert (len(table.folders([day(0)])), table.folders([day(1), day(2)])) == (
        1,
        other_partition_dirs,
    )
    assert (
        sorted(collect_multiset(table.read([day(0)]), "value").elements()),
        table.notes()["last"],
    ) == (list(zip("axy")), "y")


def test_concurrent_write_conflict_is_detected(spark, tmp_path, table, monkeypatch):
    concurrent_writer = Table(
        spark, str(tmp_path / "a table"), SCHEMA, by_day="batch_date"
    )
    original_write = table._write

    def write_after_concurrent_commit(df):
        concurrent_writer.annotate({"rival": True})
        return original_write(df)

    monkeypatch.setattr(table, "_write", write_after_concurrent_commit)
    with pytest.raises(FileExistsError):
        table.append(table.read())
    assert table.notes()["rival"] and table.read().count() == 3


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "job")
    second_path = new_scratch_path(spark, "job")
    assert first_path != second_path and first_path.startswith(
        get_checkpoint_dir(spark)
    )


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///scratch/"}
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///scratch"


def test_cached_dataframe_is_unpersisted_on_error(spark):
    df = spark.range(3)
    with pytest.raises(ZeroDivisionError), cached(df):
        assert df.storageLevel.useMemory
        raise ZeroDivisionError
    assert not df.storageLevel.useMemory

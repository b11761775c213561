"""Tests for distributed file listing and reading across buckets. File contents are synthetic."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from daytally.sources.bucket_files import BucketFiles
from daytally.sources.uploads import read_buckets
from daytally.streaming.watch import BucketWatcher
from tests.support import (
    DAY,
    EDGE_BATCH,
    collect_multiset,
    settings,
    collect_stage_metrics,
    write_batch,
)

COLUMNS = ("path", "modificationTime", "length", "content")


def test_task_result_size_does_not_grow_with_file_count(spark, tmp_path):
    def measure_result_bytes(files_per_shop: int) -> int:
        shops_dir = tmp_path / str(files_per_shop)
        for shop in range(40):
            (shops_dir / str(shop)).mkdir(parents=True)
            for file_index in range(files_per_shop):
                (shops_dir / str(shop) / f"{file_index}.csv").write_text("id")

        def list_and_read() -> None:
            assert (
                BucketWatcher(spark, [f"{shops_dir}/*"], f"{tmp_path}/state")
                .listing()
                .count()
                == 40 * files_per_shop
            )
            assert (
                read_buckets(spark, [f"{shops_dir}/*"])
                .filter("length(file_bytes) = 2")
                .count()
                == 40 * files_per_shop
            )

        return sum(
            stage.resultSize() for stage in collect_stage_metrics(spark, list_and_read)
        )

    assert measure_result_bytes(50) < 1.2 * measure_result_bytes(2)


@pytest.mark.parametrize(
    ("names", "count"), [("*.csv", 7), ("{a,large}*.{csv,txt}", 6)]
)
def test_matches_spark_binary_file_source(spark, tmp_path, names, count):
    for shop in ("plain", "é 100%41 #1+"):
        (tmp_path / shop / "archive").mkdir(parents=True)
        for name in (
            "a b%20.csv",
            "b.csv",
            "a.txt",
            "_hidden.csv",
            ".hidden.csv",
            "archive/a.csv",
        ):
            (tmp_path / shop / name).write_bytes(b"\xff" + name.encode())
        (tmp_path / shop / "large.csv").write_bytes(b"x" * 2**20)
    (tmp_path / "loose.csv").write_text("id")
    files = BucketFiles(spark, [f"{tmp_path}/*"], names)

    actual = collect_multiset(files.with_content(files.listing()), *COLUMNS)

    assert actual.total() == count
    assert actual == collect_multiset(
        spark.read.format("binaryFile").load(f"{tmp_path}/*", pathGlobFilter=names),
        *COLUMNS,
    )


def test_reads_from_hadoop_only_filesystem(spark, tmp_path):
    write_batch(tmp_path / "shop", DAY, EDGE_BATCH)
    with settings(spark, {"fs.viewfs.mounttable.shops.link./all": tmp_path.as_uri()}):
        actual = collect_multiset(
            read_buckets(spark, ["viewfs://shops/all/*"]), "bucket_name", "file_bytes"
        )
    assert actual == {("shop", text.encode()): 1 for text in EDGE_BATCH.values()}


@pytest.mark.parametrize("bucket", ["absent", "absent-*"])
def test_missing_bucket_raises_path_not_found(spark, tmp_path, bucket):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_buckets(spark, [f"{tmp_path}/{bucket}"])


def test_batch_with_zero_byte_file_is_reported_as_unreadable(spark, tmp_path):
    write_batch(tmp_path / "shops" / "shop", DAY, {**EDGE_BATCH, "orders": ""})
    watcher = BucketWatcher(spark, [f"{tmp_path}/shops/*"], f"{tmp_path}/state")
    watcher.look()
    assert collect_multiset(watcher.runs.read(), "bucket_name", "outcome") == {
        ("shop", "unreadable"): 1
    }

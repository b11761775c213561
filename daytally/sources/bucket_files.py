"""Distributed listing and reading of the top-level files in many buckets or directories.

Spark's file sources collect every file's status on the driver to plan a scan, and launch a task for every
few dozen files. With millions of small files, the driver runs out of memory. This module resolves only the
bucket paths up front and represents the files as rows that stay on the executors.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import batched, chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from daytally.session import ship_package_with_tasks
from daytally.storage.folder import HIDDEN_PREFIXES, Folder, resolve_arrow_filesystem

log = logging.getLogger(__name__)

_LISTING_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "modificationTime": pa.timestamp("us", tz="UTC"),
        "length": pa.int64(),
    }
)
_CONTENT_FIELD = pa.field("content", pa.binary())
_FILES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 2**20


class BucketFiles:
    """Reads files matching `file_glob` in `buckets` (which may also be globs), using Spark's `binaryFile` schema.

    Tasks access storage through Arrow. Falls back to `binaryFile` if Hadoop connectors or credentials are required.
    """

    def __init__(
        self, spark: SparkSession, buckets: Sequence[str], file_glob: str = "*.csv"
    ) -> None:
        self._spark = spark
        self._buckets = list(buckets)
        self._names = file_glob
        matches = [Folder(spark, pattern).matches() for pattern in buckets]
        self._addresses = sorted(set(chain.from_iterable(matches)))
        self._in_tasks = bool(matches) and all(
            paths and _is_accessible_from_tasks(spark, paths[0]) for paths in matches
        )
        self._tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        ship_package_with_tasks(__name__)

    def listing(self) -> DataFrame:
        """Return the `path`, `modificationTime` and `length` of each file."""
        if not self._in_tasks:
            return self._spark.read.format("binaryFile").load(
                self._buckets, pathGlobFilter=self._names
            )
        # Use an RDD: with a local relation, Spark would size the file records by the bucket paths and broadcast them.
        address_rdd = self._spark.sparkContext.parallelize(
            zip(self._addresses), min(self._tasks, len(self._addresses))
        )
        files_df = self._spark.createDataFrame(
            address_rdd, "address string"
        ).mapInArrow(_list_file_batches, from_arrow_schema(_LISTING_SCHEMA))
        name_regex = (
            self._spark.sparkContext._jvm.org.apache.hadoop.fs.GlobPattern.compile(
                self._names
            ).pattern()
        )
        return files_df.where(
            F.substring_index("path", "/", -1).rlike(rf"(?s)\A(?:{name_regex})\z")
        )

    def with_content(self, files_df: DataFrame) -> DataFrame:
        """Return the three listing columns plus `content` for a subset of the rows from `listing`."""
        if not self._in_tasks:
            return files_df.select(*_LISTING_SCHEMA.names, _CONTENT_FIELD.name)
        # Set the partition count explicitly, or AQE would coalesce partitions based on the size of the paths.
        repartitioned_df = files_df.select(*_LISTING_SCHEMA.names).repartition(
            self._tasks, "path"
        )
        return repartitioned_df.mapInArrow(
            _read_file_batches,
            from_arrow_schema(_LISTING_SCHEMA.append(_CONTENT_FIELD)),
        )


def _is_accessible_from_tasks(spark: SparkSession, address: str) -> bool:
    """Return whether Arrow can see an entry listed by Hadoop, as they may resolve the same URI to different stores."""
    probe_uri = "/".join([address, *Folder(spark, address).names()[:1]])
    try:
        fs, path = _resolve_filesystem(address)
        is_accessible = (
            fs.get_file_info(path).is_file
            or fs.get_file_info(_resolve_filesystem(probe_uri)[1]).type
            != FileType.NotFound
        )
    except (OSError, pa.ArrowException):
        is_accessible = False
    if not is_accessible:
        log.warning(
            "Arrow cannot open %s, so Spark will hold the status of all files in one process.",
            address,
        )
    return is_accessible


def _resolve_filesystem(address: str) -> tuple[FileSystem, str]:
    return resolve_arrow_filesystem(quote(address, safe="/:@"))


def _list_file_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    files = (
        file
        for batch in batches
        for address in batch["address"].to_pylist()
        for file in _list_files_at(address)
    )
    for chunk in batched(files, _FILES_PER_BATCH):
        yield pa.record_batch(list(zip(*chunk, strict=True)), schema=_LISTING_SCHEMA)


def _list_files_at(address: str) -> Iterator[tuple[str, int, int]]:
    """Yield (path, mtime, size) per file, using Hadoop's path format and time precision so both listings agree."""
    fs, path = _resolve_filesystem(address)
    if (file_info := fs.get_file_info(path)).is_file:
        parent_dir = address.rpartition("/")[0]
        entries = [file_info]
    else:
        parent_dir = address
        entries = fs.get_file_info(FileSelector(path, allow_not_found=True))
    for entry in entries:
        if entry.is_file and not entry.base_name.startswith(HIDDEN_PREFIXES):
            yield f"{parent_dir}/{entry.base_name}", entry.mtime_ns // 1_000_000 * 1_000, entry.size


def _read_file_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    resolve_cached = lru_cache(_resolve_filesystem)
    for batch in batches:
        contents, buffered_bytes = [], 0
        for files_read, address in enumerate(batch["path"].to_pylist(), start=1):
            parent_dir, _, name = address.rpartition("/")
            fs, path = resolve_cached(parent_dir)
            with fs.open_input_file(f"{path}/{name}") as file:
                contents.append(file.read())
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _BYTES_PER_BATCH or files_read == len(batch):
                yield batch[files_read - len(contents) : files_read].append_column(
                    _CONTENT_FIELD, pa.array(contents, _CONTENT_FIELD.type)
                )
                contents, buffered_bytes = [], 0

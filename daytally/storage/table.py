"""Manifest-based tables with atomic commits for job output.

Spark's overwrite mode deletes existing data before the write completes, cannot clear a date partition, and
cannot read from the table it is overwriting. Each write therefore goes to a new directory and is then
committed by writing a small manifest that lists the table's current directories::

    <root>/data/load=<id>/batch_date=2024-02-19/part-*.parquet
    <root>/manifests/0000000007.json

An interrupted write leaves an orphaned directory that no manifest references, so readers never see it.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from daytally.functions.json_text import KEEP_NULLS
from daytally.operators.reshape import create_empty_df
from daytally.storage.folder import Folder

CommitMetadata = Mapping[str, Any]

MAX_FOLDERS_PER_DAY = 64


@dataclass(frozen=True)
class _Manifest:
    schema: str
    by_day: str | None
    file_format: str
    version: int = 0
    folders: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)


class Table:
    """A single-writer table with a fixed schema, optionally partitioned by date.

    Each commit can include `notes`: small JSON metadata, such as a marker that a date was published, committed
    atomically with the data. Jobs use this metadata to skip completed work after a restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        *,
        by_day: str | None = None,
        file_format: str = "parquet",
        rebalance: bool = True,
        rows_per_file: int | None = None,
    ) -> None:
        """Configure the table. `by_day` is the date column to partition by.

        `rebalance` shuffles rows into evenly sized files, splitting large partitions across several files.
        Disable it if the input is already clustered by date or row order must be preserved.
        """
        self.spark = spark
        self._empty = _Manifest(schema, by_day, file_format)
        self._schema = StructType.fromDDL(schema)
        self.by_day = by_day
        self._format = file_format
        self._rebalance = rebalance
        self._write_options = KEEP_NULLS | (
            {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
        )
        self._data = Folder(spark, f"{root}/data")
        self._manifests = Folder(spark, f"{root}/manifests")
        self._last_seen: _Manifest | None = None

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Table:
        """Open an existing table using the schema and format recorded in its latest manifest."""
        manifest = _read_latest_manifest(Folder(spark, f"{root}/manifests"))
        if manifest is None:
            raise FileNotFoundError(f"There is no table at {root}.")
        return cls(
            spark,
            root,
            manifest.schema,
            by_day=manifest.by_day,
            file_format=manifest.file_format,
        )

    @property
    def columns(self) -> list[str]:
        return self._schema.fieldNames()

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Return a snapshot of the table, optionally limited to `dates`. Later commits do not affect it."""
        paths = self.folders(dates)
        if not paths:
            return create_empty_df(self.spark, self._empty.schema)
        reader = (
            self.spark.read.format(self._format)
            .schema(self._schema)
            .option("basePath", self._data.address())
        )
        return reader.load(paths).select(*self.columns)

    def folders(self, dates: Iterable[date] | None = None) -> list[str]:
        """Return the data directory paths of the current snapshot, for use by external readers."""
        folders = self._current().folders
        return [
            self._data.address(name)
            for name in (folders if dates is None else self._of_days(folders, dates))
        ]

    def expired(self) -> list[str]:
        """Return the paths of old manifests and of fully superseded or uncommitted loads.

        This class never deletes them. Clean them up separately while no job is using the table.
        """
        active_loads = {name.partition("/")[0] for name in self._current().folders}
        expired_loads = [
            self._data.address(load_dir)
            for load_dir in self._data.names()
            if load_dir not in active_loads
        ]
        return expired_loads + [
            self._manifests.address(name) for name in self._manifests.names()[:-1]
        ]

    def version(self) -> int:
        """Return the current table version, which equals the number of commits."""
        return self._current().version

    def notes(self) -> CommitMetadata:
        return self._current().notes

    def append(self, df: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Append rows, then compact partitions that span too many directories, as happens with streaming writes."""
        base = self._current()
        self._commit(base, base.folders + self._write(df), notes)
        if self.by_day and (fragmented_dates := self.crowded_days(MAX_FOLDERS_PER_DAY)):
            self.replace(self.read(fragmented_dates), fragmented_dates)

    def crowded_days(self, max_folders: int) -> list[date]:
        """Return the dates whose partitions span more than `max_folders` directories."""
        return [
            day
            for day, count in Counter(
                map(_parse_partition_date, self._current().folders)
            ).items()
            if count > max_folders
        ]

    def replace(
        self,
        df: DataFrame,
        dates: Iterable[date] | None = None,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Overwrite the table, or only the partitions in `dates`. Listed dates with no input rows are cleared."""
        base = self._current()
        new_folders = self._write(df)
        if dates is None:
            self._commit(base, new_folders, notes)
            return
        dates = list(dates)
        if self._of_days(new_folders, dates) != new_folders:
            raise ValueError(
                "The rows reach beyond the days that they are meant to replace."
            )
        stale_folders = set(self._of_days(base.folders, dates))
        self._commit(
            base,
            [name for name in base.folders if name not in stale_folders] + new_folders,
            notes,
        )

    def annotate(self, notes: CommitMetadata) -> None:
        """Commit metadata without changing any data."""
        base = self._current()
        self._commit(base, base.folders, notes)

    def _write(self, df: DataFrame) -> list[str]:
        # The "x" prefix stops Spark's partition type inference from parsing a numeric-looking ID as a number.
        load_dir = f"load=x{uuid.uuid4().hex}"
        partition_cols = [self.by_day] if self.by_day else []
        df = df.to(self._schema)
        if self._rebalance and partition_cols:
            df = df.hint("rebalance", *partition_cols)
        writer = (
            df.write.format(self._format)
            .options(**self._write_options)
            .partitionBy(*partition_cols)
        )
        writer.save(self._data.address(load_dir))
        return (
            [f"{load_dir}/{partition}" for partition in self._data.names(load_dir)]
            if partition_cols
            else [load_dir]
        )

    def _of_days(self, folders: list[str], dates: Iterable[date]) -> list[str]:
        if not self.by_day:
            raise ValueError("This table is not stored by day.")
        target_dates = set(dates)
        return [name for name in folders if _parse_partition_date(name) in target_dates]

    def _current(self) -> _Manifest:
        if self._last_seen is None or self._manifests.exists(
            _format_manifest_name(self._last_seen.version + 1)
        ):
            manifest = _read_latest_manifest(self._manifests) or self._empty
            if manifest.schema != self._empty.schema:
                raise ValueError(
                    f"{self._data.address()} holds a table with other columns: {manifest.schema}"
                )
            self._last_seen = manifest
        return self._last_seen

    def _commit(
        self, base: _Manifest, folders: list[str], notes: CommitMetadata | None
    ) -> None:
        """Write the next manifest. Raise FileExistsError if another writer has committed since `base`."""
        manifest = replace(
            base,
            version=base.version + 1,
            folders=folders,
            notes={**base.notes, **(notes or {})},
        )
        self._manifests.add(
            _format_manifest_name(manifest.version),
            json.dumps(asdict(manifest), indent=1).encode(),
        )
        self._last_seen = manifest


def _parse_partition_date(folder: str) -> date:
    return date.fromisoformat(folder.rpartition("=")[2])


def _read_latest_manifest(manifest_dir: Folder) -> _Manifest | None:
    names = manifest_dir.names()
    return _Manifest(**json.loads(manifest_dir.read(names[-1]))) if names else None


def _format_manifest_name(version: int) -> str:
    return f"{version:010}.json"

"""Incremental aggregates whose update cost is proportional to the size of the change."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from daytally.storage.table import CommitMetadata, Table

MAX_DELTAS = 32


class DeltaStore:
    """A merge-on-read store of partial aggregates. `combine` reduces any subset of rows to one row per key.

    Each change is pre-aggregated and appended as a delta without reading existing data. Compaction (`fold`)
    runs automatically once a date partition, or an unpartitioned table, has more than `MAX_DELTAS` deltas.
    """

    def __init__(self, table: Table, combine: Callable[[DataFrame], DataFrame]) -> None:
        self.table = table
        self._combine = combine

    def read(self, days: list[date] | None = None) -> DataFrame:
        return self._combine(self.table.read(days)).select(*self.table.columns)

    def notes(self) -> CommitMetadata:
        return self.table.notes()

    def append(self, df: DataFrame, notes: CommitMetadata | None = None) -> None:
        self.table.append(self._combine(df), notes)
        if self.table.by_day:
            if days_to_compact := self.table.crowded_days(MAX_DELTAS):
                self.fold(days_to_compact)
        elif len(self.table.folders()) > MAX_DELTAS:
            self.fold()

    def replace(self, df: DataFrame, notes: CommitMetadata | None = None) -> None:
        self.table.replace(self._combine(df), notes=notes)

    def fold(self, days: list[date] | None = None) -> None:
        """Compact the deltas to one row per key, as required by tools that read the files directly."""
        self.table.replace(self.read(days), days)

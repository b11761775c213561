"""Predefined queries over a folder of Parquet tables (see `daytally.sources.tables`).

Every public function in these modules takes `(spark, folder)` and returns a DataFrame. Queries that write
data use a new folder under `spark.checkpoint.dir`. A `<QUERY>_SQL` constant next to a query is its
unoptimized reference implementation in DuckDB SQL; the tests verify that their results match.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from daytally.queries import (
    buckets,
    estimates,
    quality,
    reconciliation,
    recovery,
    rows,
    spend,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def catalogue() -> dict[str, Query]:
    """Return all queries keyed by name and ordered by topic."""
    return {
        name: member
        for module in (
            reconciliation,
            rows,
            buckets,
            streams,
            recovery,
            quality,
            spend,
            estimates,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }

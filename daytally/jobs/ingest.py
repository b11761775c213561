"""Ingest dated CSV files into the Parquet feed tables, so multi-day reports do not have to reparse them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from daytally.feed import ENTITIES
from daytally.jobs.daily import DayStatus
from daytally.operators.keyed import distinct_days
from daytally.session import run_concurrently
from daytally.sources.dated_files import DatedFiles, number_records
from daytally.sources.tables import read_table
from daytally.storage.folder import Folder

# Size of each day's row id range. Keeps ids unique across days and ordered within a day.
_IDS_PER_DAY = 10**12


def ingest_days(
    source: DatedFiles, folder: str, days: Sequence[date]
) -> list[DayStatus]:
    """Append the readable days to `daily_customers`, `daily_orders` and `daily_items` in `folder`.

    Days already in a table are skipped, so the job is idempotent and downstream streaming jobs see each
    row exactly once. Any extra columns retained by the source are written too.
    """
    spark = source.spark
    stored_days = {
        entity: _get_stored_days(spark, folder, f"daily_{entity}")
        for entity in ENTITIES
    }
    read_result = source.intake(
        sorted(set(days) - set.intersection(*stored_days.values()))
    )

    def append_new_days(entity: str) -> None:
        if new_days := set(read_result.days) - stored_days[entity]:
            row_id = F.unix_date("batch_date").cast("bigint") * _IDS_PER_DAY + F.col(
                "record_no"
            )
            numbered_df = number_records(read_result.feed, entity).filter(
                F.col("batch_date").isin(new_days)
            )
            df = numbered_df.select(
                row_id.alias("row_id"),
                *read_result.feed.entity(entity).drop("row_id").columns,
            )
            df.write.mode("append").parquet(f"{folder}/daily_{entity}.parquet")

    run_concurrently(spark, *(partial(append_new_days, entity) for entity in ENTITIES))
    return [DayStatus(day, read_result.problems.get(day, ())) for day in days]


def _get_stored_days(spark: SparkSession, folder: str, table_name: str) -> set[date]:
    if not Folder(spark, folder).exists(f"{table_name}.parquet"):
        return set()
    return set(distinct_days(read_table(spark, folder, table_name)))

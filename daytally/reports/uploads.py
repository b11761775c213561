"""Reports on shop uploads: contents, arrival times and the impact of corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daytally.feed import ENTITIES
from daytally.functions import csv_text
from daytally.functions.amounts import INTEGER_PATTERN, NUMBER_PATTERN
from daytally.functions.dates import utc_date
from daytally.functions.text import null_to_empty
from daytally.operators.sequence import number_rows
from daytally.operators.skew import broadcast_if_small, skew_join
from daytally.plans import summaries
from daytally.plans.books import FeedAggregates
from daytally.session import materialize
from daytally.sources import uploads as objects
from daytally.sources.uploads import BATCH_KEY, OBJECT_KEY, UPLOAD_ORDER

# Field values that a reader with schema inference treats as null.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")


def build_object_inventory(uploads: DataFrame) -> DataFrame:
    """Return one row per current object, with its upload count and number of distinct contents.

    Contents are compared by SHA-256 digest to avoid shuffling file bytes.
    """
    upload = F.struct(
        *UPLOAD_ORDER, F.length("file_bytes").cast("bigint").alias("size_bytes")
    )
    per_digest = (
        uploads.select(
            *OBJECT_KEY,
            upload.alias("upload"),
            F.sha2("file_bytes", 256).alias("digest"),
        )
        .groupBy(*OBJECT_KEY, "digest")
        .agg(F.max("upload").alias("upload"), F.count("*").alias("upload_count"))
    )
    current_objects = per_digest.groupBy(*OBJECT_KEY).agg(
        F.max("upload").alias("upload"),
        F.sum("upload_count").alias("upload_count"),
        F.count("*").alias("distinct_contents"),
    )
    latest_upload_columns = (
        f"upload.{name}" for name in ("upload_id", "uploaded_at", "size_bytes")
    )
    return objects.with_batch_columns(current_objects).select(
        *OBJECT_KEY,
        "entity",
        "batch_date",
        *latest_upload_columns,
        "upload_count",
        "distinct_contents",
    )


def summarise_batch_arrivals(uploads: DataFrame) -> DataFrame:
    """Return each batch's completion time and how many uploads would have triggered a premature run or a rerun.

    A batch is `on_time` if it was completed on its batch date in UTC. A run that takes its date from the
    system clock misses all other batches.
    """
    files = objects.filter_batch_files(uploads.drop("file_bytes"))
    first_uploads = files.groupBy(*BATCH_KEY, "entity").agg(
        F.min("uploaded_at").alias("at")
    )
    batches = first_uploads.groupBy(*BATCH_KEY).agg(
        F.min("at").alias("first_at"),
        F.when(F.count("*") == len(ENTITIES), F.max("at")).alias("complete_at"),
    )
    uploaded_at = F.col("uploaded_at")
    complete_at = F.col("complete_at")
    return (
        skew_join(files, batches, BATCH_KEY, left_id="upload_id")
        .groupBy(*BATCH_KEY, "first_at", "complete_at")
        .agg(
            F.count_if(complete_at.isNull() | (uploaded_at < complete_at)).alias(
                "early_uploads"
            ),
            F.count_if(uploaded_at > complete_at).alias("later_uploads"),
        )
        .withColumn("days_late", F.datediff(utc_date(complete_at), "batch_date"))
        .withColumn("on_time", F.col("days_late").eqNullSafe(0))
    )


def infer_column_types(uploads: DataFrame) -> DataFrame:
    """Return the inferred type and value range of each column in each CSV upload.

    This shows where schema inference would read prices as strings, or references like '007' as numbers.
    As in such readers, an integer column becomes 'double' if any value is missing.
    """
    trimmed = F.trim("value")
    cells = objects.parse_csv_cells(objects.filter_csv_objects(uploads)).select(
        "upload_id",
        "column_name",
        null_to_empty("value").isin(*NULL_MARKERS).alias("missing"),
        F.when(
            trimmed.rlike(rf"\A{INTEGER_PATTERN}\z"), trimmed.try_cast("bigint")
        ).alias("integer"),
        F.when(
            trimmed.rlike(rf"\A{NUMBER_PATTERN}\z"), trimmed.try_cast("double")
        ).alias("number"),
    )
    column_stats = cells.groupBy("upload_id", "column_name").agg(
        F.count("*").alias("record_count"),
        F.count_if("missing").alias("missing_count"),
        F.count("integer").alias("integers"),
        F.count("number").alias("numbers"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
    )
    is_numeric = F.col("numbers") + F.col("missing_count") == F.col("record_count")
    dtype = (
        F.when(F.col("integers") == F.col("record_count"), "bigint")
        .when(is_numeric, "double")
        .otherwise("string")
    )
    bounds = (
        F.when(is_numeric, F.col(name)).alias(name)
        for name in ("min_value", "max_value")
    )
    return column_stats.select(
        "upload_id",
        "column_name",
        dtype.alias("inferred_type"),
        "record_count",
        "missing_count",
        *bounds,
    )


def header_changes(uploads: DataFrame) -> DataFrame:
    """The days on which a shop's file has other columns than on its previous day, as after a software update.

    Only current uploads that have a header count, and only their headers are shuffled.
    """
    headers = objects.decoded(objects.filter_batch_files(uploads)).drop("text")
    latest_headers = objects.get_latest_objects(headers).filter(F.isnotnull("header"))
    date_window = Window.partitionBy("bucket_name", "entity").orderBy("batch_date")
    with_previous = latest_headers.withColumn(
        "old", F.lag(F.struct("batch_date", "header")).over(date_window)
    )
    added = F.array_except("header", "old.header")
    removed = F.array_except("old.header", "header")
    return with_previous.filter(F.size(added) + F.size(removed) > 0).select(
        "bucket_name",
        "entity",
        "batch_date",
        F.col("old.batch_date").alias("previous_date"),
        F.sort_array(added).alias("added_columns"),
        F.sort_array(removed).alias("removed_columns"),
    )


def corrections(uploads: DataFrame) -> DataFrame:
    """Count the unchanged, added and removed records for each overwrite of a CSV object.

    Records are compared by column name and string value, ignoring row order, column order and quoting.
    """
    files = objects.filter_csv_objects(uploads)
    versions = number_rows(
        files.drop("file_bytes"), OBJECT_KEY, UPLOAD_ORDER, "version"
    )
    previous_versions = versions.select(
        *OBJECT_KEY,
        (F.col("version") + 1).alias("version"),
        F.col("upload_id").alias("previous_upload_id"),
    )
    version_pairs = versions.join(previous_versions, [*OBJECT_KEY, "version"])
    overwrites = materialize(
        version_pairs.select("upload_id", "previous_upload_id", *OBJECT_KEY)
    )

    upload_ids = overwrites.select(
        F.col("upload_id").alias("overwrite"),
        F.posexplode(F.array("previous_upload_id", "upload_id")).alias(
            "is_new", "upload_id"
        ),
    )
    decoded_files = objects.decoded(
        files.join(broadcast_if_small(upload_ids), "upload_id")
    )
    records = _canonicalize_records(decoded_files, ["overwrite", "is_new"])
    unchanged_count = F.least("old", "new")
    changes = (
        records.groupBy(F.col("overwrite").alias("upload_id"), "record")
        .agg(
            F.count_if(F.col("is_new") == 0).alias("old"),
            F.count_if(F.col("is_new") == 1).alias("new"),
        )
        .groupBy("upload_id")
        .agg(
            F.sum(unchanged_count).alias("records_kept"),
            F.sum(F.col("new") - unchanged_count).alias("records_added"),
            F.sum(F.col("old") - unchanged_count).alias("records_removed"),
        )
    )
    return overwrites.join(changes, "upload_id", "left").fillna(0, changes.columns[1:])


def find_summary_changes(uploads: DataFrame) -> DataFrame:
    """Return the customer summaries that differ between each batch's first and latest uploads.

    Only batches with an overwritten file are parsed. Invalid prices are treated as 0, and missing or
    non-UTF-8 files are treated as empty.
    """
    files = objects.filter_batch_files(uploads)
    upload = F.struct(*UPLOAD_ORDER)
    first_and_latest = files.groupBy(*BATCH_KEY, "entity").agg(
        F.min(upload)["upload_id"].alias("old"), F.max(upload)["upload_id"].alias("new")
    )
    is_corrected = F.bool_or(F.col("old") != F.col("new")).over(
        Window.partitionBy(*BATCH_KEY)
    )
    corrected_batches = first_and_latest.withColumn("corrected", is_corrected).filter(
        "corrected"
    )
    upload_ids = broadcast_if_small(
        corrected_batches.unpivot([], ["old", "new"], "side", "upload_id")
    )
    feed = objects.to_feed(
        materialize(objects.decoded(files.join(upload_ids, "upload_id"))),
        [*BATCH_KEY, "side"],
    )

    measures = {"count": "order_count", "total": "total_price"}
    comparison = (
        summaries.all_orders(FeedAggregates(feed))
        .groupBy(*BATCH_KEY, "customer_reference")
        .agg(
            *(
                F.max(F.when(F.col("side") == side, F.col(column))).alias(
                    f"{side}_{measure}"
                )
                for side in ("old", "new")
                for measure, column in measures.items()
            )
        )
    )
    change_kind = (
        F.when(F.col("old_count").isNull(), "added")
        .when(F.col("new_count").isNull(), "removed")
        .when(
            (F.col("old_count") != F.col("new_count"))
            | (F.col("old_total") != F.col("new_total")),
            "changed",
        )
    )
    return comparison.select(
        *BATCH_KEY,
        "customer_reference",
        change_kind.alias("change_kind"),
        "old_count",
        "old_total",
        "new_count",
        "new_total",
    ).filter(F.col("change_kind").isNotNull())


def _canonicalize_records(
    files: DataFrame, passthrough_columns: list[str]
) -> DataFrame:
    """Return one canonical row per data record. Records are equal only when their column names and values match."""
    names = F.sort_array(F.array_distinct("header"))
    positions = F.transform(
        names, lambda name: csv_text.last_index(F.col("header"), name)
    )
    records = objects.data_records(
        files,
        [*passthrough_columns, names.alias("names"), positions.alias("positions")],
    )
    values = F.transform(
        "positions",
        lambda position: null_to_empty(csv_text.unquote(F.get("fields", position))),
    )
    return records.select(
        *passthrough_columns, F.concat("names", values).alias("record")
    )

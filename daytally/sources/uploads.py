"""Parse uploaded objects stored as rows of `upload_id`, `bucket_name`, `object_key`, `uploaded_at` and `file_bytes`.

Used to read small files from many shops. Each row is parsed within its partition using its own header,
so additional buckets and CSV dialects require no extra scans or file listings.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daytally.feed import ENTITIES, FIELDS, REQUIRED_FIELDS, Feed
from daytally.functions import csv_text
from daytally.functions.dates import batch_date_of, batch_file_name, extract_entity
from daytally.functions.text import null_to_empty, empty_to_null
from daytally.operators.keyed import last_per_key
from daytally.sources.bucket_files import BucketFiles

OBJECT_KEY = ("bucket_name", "object_key")
BATCH_KEY = ("bucket_name", "batch_date")
UPLOAD_ORDER = ("uploaded_at", "upload_id")

# Maps each entity to the columns its file must contain.
RequiredColumns = Mapping[str, Sequence[str]]


def read_buckets(
    spark: SparkSession, buckets: Sequence[str], name_glob: str = "*.csv"
) -> DataFrame:
    """Read top-level objects matching `name_glob` as uploads. `buckets` may be buckets, directories or globs.

    A file's `bucket_name` is the last segment of its parent path: 'shop-1' for `s3a://shop-1` or `/data/shop-1`.
    """
    files = BucketFiles(spark, buckets, name_glob)
    return to_uploads(files.with_content(files.listing()))


def to_uploads(files_df: DataFrame) -> DataFrame:
    """Convert the output of `BucketFiles.with_content` to the uploads schema."""
    return files_df.select(
        F.xxhash64("path", "modificationTime").alias("upload_id"),
        *parse_object_path(),
        F.col("modificationTime").alias("uploaded_at"),
        F.col("content").alias("file_bytes"),
    )


def parse_object_path() -> list[Column]:
    """Extract `bucket_name` and `object_key` from the `path` column."""
    return [
        F.element_at(F.split("path", "/"), index).alias(name)
        for index, name in enumerate(OBJECT_KEY, start=-2)
    ]


def get_latest_objects(uploads_df: DataFrame) -> DataFrame:
    """Return the latest upload for each bucket and object key."""
    return last_per_key(uploads_df, OBJECT_KEY, UPLOAD_ORDER)


def filter_csv_objects(uploads_df: DataFrame) -> DataFrame:
    """Return the uploads whose object key ends in '.csv'."""
    return uploads_df.filter(F.col("object_key").endswith(".csv"))


def with_batch_columns(objects_df: DataFrame) -> DataFrame:
    """Add `entity` and `batch_date`, parsed from `object_key`. Both are null unless the key is a batch file name."""
    key = F.col("object_key")
    return objects_df.withColumns(
        {"entity": extract_entity(key), "batch_date": batch_date_of(key)}
    )


def filter_batch_files(objects_df: DataFrame) -> DataFrame:
    """Apply `with_batch_columns` and keep only batch files."""
    return with_batch_columns(objects_df).filter(F.col("batch_date").isNotNull())


def decoded(uploads_df: DataFrame) -> DataFrame:
    """Replace `file_bytes` with `text` (null if not valid UTF-8) and `header` (null if missing)."""
    text_df = uploads_df.withColumn(
        "text", csv_text.decode_utf8(F.col("file_bytes"))
    ).drop("file_bytes")
    return text_df.withColumn("header", csv_text.header_names(F.col("text")))


def data_records(files_df: DataFrame, keep_cols: Sequence[Column | str]) -> DataFrame:
    """Explode `decoded` files into data records with `keep_cols`, a 1-based `record_no` and still-quoted `fields`."""
    text_df = files_df.select(*keep_cols, "text")
    keep_names = text_df.columns[:-1]
    records_df = text_df.select(
        *keep_names,
        F.posexplode(csv_text.records(F.col("text"))).alias("record_no", "record"),
    )
    return records_df.filter(F.col("record_no") > 0).select(
        *keep_names,
        F.col("record_no").cast("bigint"),
        csv_text.raw_fields(F.col("record")).alias("fields"),
    )


def parse_csv_cells(uploads_df: DataFrame) -> DataFrame:
    """Return one row per upload, record and column name with the exact `value`, or null if the field is missing."""
    column_names = csv_text.nullify_duplicate_headers(F.col("header")).alias(
        "column_name"
    )
    records_df = data_records(decoded(uploads_df), ["upload_id", column_names])
    cells_df = records_df.select(
        "upload_id", "record_no", F.inline(F.arrays_zip("column_name", "fields"))
    )
    return cells_df.filter(F.col("column_name").isNotNull()).select(
        "upload_id",
        "record_no",
        "column_name",
        csv_text.unquote(F.col("fields")).alias("value"),
    )


def parse_csv_records(
    files_df: DataFrame, keep_cols: Sequence[str], field_names: Sequence[str]
) -> DataFrame:
    """Parse `decoded` files into data records with a string column for each of `field_names` ('' if missing)."""
    indices = [
        csv_text.last_index(F.col("header"), name).alias(name) for name in field_names
    ]
    records_df = data_records(files_df, [*keep_cols, *indices])
    values = [
        null_to_empty(csv_text.unquote(F.get("fields", F.col(name)))).alias(name)
        for name in field_names
    ]
    return records_df.select(*keep_cols, "record_no", *values)


def to_feed(files_df: DataFrame, batch_key: Sequence[str] = BATCH_KEY) -> Feed:
    """Parse `decoded` batch files into a `Feed`. There must be at most one file per batch and entity."""
    entity_dfs = {
        entity: parse_csv_records(
            files_df.filter(F.col("entity") == entity), batch_key, fields
        )
        for entity, fields in FIELDS.items()
    }
    return Feed.of(
        {
            entity: df.withColumnRenamed("record_no", "row_id")
            for entity, df in entity_dfs.items()
        },
        batch_key,
    )


def get_latest_batch_files(
    uploads_df: DataFrame, required_cols: RequiredColumns = REQUIRED_FIELDS
) -> DataFrame:
    """Return the latest upload of each batch file, `decoded` and validated.

    `status` is the first match among 'undecodable', 'empty', 'missing_columns' and 'ok'.
    `batch_ok` is true if all three files in the batch are present and 'ok'.
    """
    latest_df = _select_latest_files(filter_batch_files(uploads_df), "file_bytes")
    return _with_batch_ok(_with_validation_status(decoded(latest_df), required_cols))


def get_latest_file_statuses(uploads_df: DataFrame) -> DataFrame:
    """Return the same statuses as `get_latest_batch_files`, without the file contents.

    Uploads are validated before aggregation, so file contents are never shuffled.
    """
    validated_df = _with_validation_status(
        decoded(filter_batch_files(uploads_df)), REQUIRED_FIELDS
    )
    return _with_batch_ok(
        _select_latest_files(validated_df, "status", "missing_columns")
    )


def check_batches(files_df: DataFrame) -> DataFrame:
    """Return one row per batch and entity from validated files. Files never uploaded get the status 'missing'."""
    file_result = F.struct("upload_id", "status", "missing_columns")
    batches_df = files_df.groupBy(*BATCH_KEY, "batch_ok").agg(
        F.map_from_entries(F.collect_list(F.struct("entity", file_result))).alias(
            "findings"
        )
    )
    entity_result = F.col("findings")[F.col("entity")]
    return batches_df.withColumn("entity", F.explode(F.lit(list(ENTITIES)))).select(
        *BATCH_KEY,
        "entity",
        batch_file_name(F.col("entity"), F.col("batch_date")).alias("file_name"),
        entity_result["upload_id"].alias("upload_id"),
        F.coalesce(entity_result["status"], F.lit("missing")).alias("status"),
        entity_result["missing_columns"].alias("missing_columns"),
        "batch_ok",
    )


def _select_latest_files(files_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Select the latest file per batch and entity in one aggregation, so `keep_cols` are shuffled only once."""
    upload = F.struct(*UPLOAD_ORDER, "entity", *keep_cols)
    latest_per_entity = (
        F.max(F.when(F.col("entity") == entity, upload)) for entity in ENTITIES
    )
    batches_df = files_df.groupBy(*BATCH_KEY).agg(
        F.array(*latest_per_entity).alias("files")
    )
    return batches_df.select(*BATCH_KEY, F.inline("files")).filter(
        F.col("upload_id").isNotNull()
    )


def _with_validation_status(
    files_df: DataFrame, required_cols: RequiredColumns
) -> DataFrame:
    required_map = F.create_map(
        *(
            F.lit(item)
            for entity in ENTITIES
            for item in (entity, sorted(required_cols[entity]))
        )
    )
    missing = F.array_except(required_map[F.col("entity")], "header")
    status = (
        F.when(F.col("text").isNull(), "undecodable")
        .when(F.col("header").isNull(), "empty")
        .when(F.col("missing_columns").isNotNull(), "missing_columns")
        .otherwise("ok")
    )
    return files_df.withColumn(
        "missing_columns", empty_to_null(F.array_join(missing, ","))
    ).withColumn("status", status)


def _with_batch_ok(files_df: DataFrame) -> DataFrame:
    valid_file_count = F.count_if(F.col("status") == "ok").over(
        Window.partitionBy(*BATCH_KEY)
    )
    return files_df.withColumn("batch_ok", valid_file_count == len(ENTITIES))

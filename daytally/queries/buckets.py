"""Queries over raw CSV objects uploaded to per-shop buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daytally.feed import REFERENCES
from daytally.jobs.bucket_ingest import BucketIngest
from daytally.jobs.buckets import BucketJob
from daytally.plans.messages import SUMMARY
from daytally.queries.definitions import UPLOADS_CTE, merge_with_suffixes
from daytally.reports import uploads as reports
from daytally.session import new_scratch_path
from daytally.sources import uploads as objects
from daytally.sources.tables import read_table


def bucket_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily job for every shop and day at once, and return the summaries that it wrote."""
    job = BucketJob(spark, new_scratch_path(spark, "bucket-run"))
    job.run(_uploads(spark, folder))
    messages = job.json.read()
    return messages.filter(messages["type"] == SUMMARY).select(
        *objects.BATCH_KEY, "customer_reference", "order_count", "total_price"
    )


BUCKET_RUN_SQL = f"""{UPLOADS_CTE}
SELECT bucket_name, batch_date, o.customer_reference, count(DISTINCT o.record_no) AS order_count,
    coalesce(sum(i.amount), 0)::DECIMAL(28, 2) AS total_price
FROM (FROM usable_records WHERE entity = 'orders') o
SEMI JOIN (FROM usable_records WHERE entity = 'customers') USING (bucket_name, batch_date, customer_reference)
LEFT JOIN (FROM usable_records WHERE entity = 'items') i USING (bucket_name, batch_date, order_reference)
GROUP BY bucket_name, batch_date, o.customer_reference
QUALIFY sum(count(i.record_no) - count(i.amount)) OVER (PARTITION BY bucket_name, batch_date) = 0
"""


def ingest_extra_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest every shop's files and return the order lines with all source columns preserved."""
    job = BucketIngest(spark, new_scratch_path(spark, "bucket-ingest"))
    job.run(_uploads(spark, folder))
    return job.lines()


INGEST_EXTRA_COLUMNS_SQL = f"""{UPLOADS_CTE}, loaded AS (
    SELECT r.*, coalesce(others, []) AS others
    FROM (FROM batch_records WHERE is_latest) r LEFT JOIN (
        SELECT upload_id, record_no, list({{name: column_name, value: coalesce(value, '')}} ORDER BY place) AS others
        FROM cells JOIN headers USING (upload_id, column_name) JOIN uploads USING (upload_id)
        WHERE (column_name <> 'customer_reference' OR entity = 'items')
            AND (column_name <> 'order_reference' OR entity = 'customers')
        GROUP BY ALL
    ) USING (upload_id, record_no)
    ANTI JOIN (FROM file_checks WHERE status <> 'ok' AND missing_columns IS DISTINCT FROM 'total_price')
        USING (bucket_name, batch_date)
), lines AS (
    SELECT bucket_name, batch_date, o.record_no AS order_no, i.record_no AS item_no, o.customer_reference,
        order_reference, {merge_with_suffixes("o.others", "i.others")} AS others
    FROM (FROM loaded WHERE entity = 'orders') o
    JOIN (FROM loaded WHERE entity = 'items') i USING (bucket_name, batch_date, order_reference)
)
SELECT l.* EXCLUDE (others), c.record_no AS customer_no, {merge_with_suffixes("l.others", "c.others")} AS fields
FROM lines l JOIN (FROM loaded WHERE entity = 'customers') c USING (bucket_name, batch_date, customer_reference)
"""


def object_store_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read references and prices from the latest version of each batch file, by bucket and key. Missing values are ''."""
    files = objects.decoded(
        objects.get_latest_objects(objects.filter_batch_files(_uploads(spark, folder)))
    )
    return objects.parse_csv_records(
        files, objects.OBJECT_KEY, [*REFERENCES, "total_price"]
    )


OBJECT_STORE_SCAN_SQL = f"""{UPLOADS_CTE}
SELECT bucket_name, object_key, record_no, customer_reference, order_reference, total_price
FROM batch_records WHERE is_latest
"""


def csv_scan_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return every field of every CSV upload as raw text with its column name, regardless of the shop's CSV dialect."""
    return objects.parse_csv_cells(objects.filter_csv_objects(_uploads(spark, folder)))


CSV_SCAN_TEXT_SQL = f"{UPLOADS_CTE} SELECT cells.* FROM cells JOIN uploads USING (upload_id) WHERE object_key LIKE '%.csv'"


def csv_scan_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inferred type, missing value count and value range for every column of every CSV upload."""
    return reports.infer_column_types(_uploads(spark, folder))


CSV_SCAN_INFERRED_SQL = rf"""{UPLOADS_CTE}, judged AS (
    SELECT upload_id, column_name, trim(value, ' ') AS bare,
        coalesce(value, '') IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None') AS missing,
        regexp_full_match(bare, '[+-]?[0-9]+') AND TRY_CAST(bare AS BIGINT) IS NOT NULL AS is_integer,
        regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS is_number,
        if(is_number, TRY_CAST(bare AS DOUBLE), NULL) AS number
    FROM cells JOIN uploads USING (upload_id) WHERE object_key LIKE '%.csv'
)
SELECT upload_id, column_name,
    CASE WHEN bool_and(NOT missing AND is_integer) THEN 'bigint' WHEN bool_and(missing OR is_number) THEN 'double'
        ELSE 'string' END AS inferred_type,
    count(*) AS record_count, count(*) FILTER (missing) AS missing_count,
    if(inferred_type = 'string', NULL, min(number)) AS min_value,
    if(inferred_type = 'string', NULL, max(number)) AS max_value
FROM judged GROUP BY upload_id, column_name
"""


def batch_input_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each batch's three input files, reporting which are missing or unreadable and why."""
    return objects.check_batches(
        objects.get_latest_file_statuses(_uploads(spark, folder))
    )


BATCH_INPUT_CHECK_SQL = f"""{UPLOADS_CTE}
SELECT *, bool_and(status = 'ok') OVER (PARTITION BY bucket_name, batch_date) AS batch_ok FROM file_checks
"""


def bucket_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """List the current objects in all buckets, distinguishing batch files from other objects and counting overwrites."""
    return reports.build_object_inventory(_uploads(spark, folder))


BUCKET_INVENTORY_SQL = f"""{UPLOADS_CTE}
SELECT bucket_name, object_key, entity, batch_date, upload_id, uploaded_at, octet_length(file_bytes) AS size_bytes,
    count(*) OVER object AS upload_count, count(DISTINCT file_bytes) OVER object AS distinct_contents
FROM uploads WINDOW object AS (PARTITION BY bucket_name, object_key) QUALIFY is_latest
"""


def batch_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each batch's completion time, whether it fell on the batch date, and upload counts before and after it."""
    return reports.summarise_batch_arrivals(_uploads(spark, folder))


BATCH_ARRIVAL_REPORT_SQL = f"""{UPLOADS_CTE}, batches AS (
    SELECT bucket_name, batch_date, min(came) AS first_at, if(count(*) = 3, max(came), NULL) AS complete_at
    FROM (SELECT bucket_name, batch_date, entity, min(uploaded_at) AS came FROM uploads GROUP BY ALL)
    GROUP BY ALL
)
SELECT batches.*, count(*) FILTER (complete_at IS NULL OR uploaded_at < complete_at) AS early_uploads,
    count(*) FILTER (uploaded_at > complete_at) AS later_uploads,
    (make_timestamp(epoch_us(complete_at))::DATE - batch_date)::INT AS days_late,
    coalesce(days_late = 0, false) AS on_time
FROM batches JOIN uploads USING (bucket_name, batch_date)
GROUP BY bucket_name, batch_date, first_at, complete_at
"""


def header_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Report schema drift: the dates on which columns were added to or removed from a shop's file."""
    return reports.header_changes(_uploads(spark, folder))


HEADER_CHANGES_SQL = f"""{UPLOADS_CTE}, named AS (
    SELECT bucket_name, entity, batch_date, list(column_name ORDER BY column_name) AS names
    FROM uploads JOIN headers USING (upload_id) WHERE is_latest AND entity IS NOT NULL GROUP BY ALL
)
SELECT now.bucket_name, now.entity, now.batch_date, past.batch_date AS previous_date,
    [name FOR name IN now.names IF NOT list_contains(past.names, name)] AS added_columns,
    [name FOR name IN past.names IF NOT list_contains(now.names, name)] AS removed_columns
FROM named now ASOF JOIN named past
    ON now.bucket_name = past.bucket_name AND now.entity = past.entity AND now.batch_date > past.batch_date
WHERE now.names <> past.names
"""


def upload_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Count the unchanged, added and removed records for every overwrite of a CSV object."""
    return reports.corrections(_uploads(spark, folder))


UPLOAD_CORRECTIONS_SQL = f"""{UPLOADS_CTE}, copies AS (
    SELECT upload_id, content, row_number() OVER (PARTITION BY upload_id, content) AS copy_no
    FROM (
        SELECT upload_id, list([column_name, coalesce(value, '')] ORDER BY column_name) AS content
        FROM cells GROUP BY upload_id, record_no
    )
), counts AS (
    SELECT upload_id, previous_upload_id, bucket_name, object_key,
        (SELECT count(*) FROM copies a JOIN copies b USING (content, copy_no)
         WHERE a.upload_id = u.upload_id AND b.upload_id = u.previous_upload_id) AS records_kept,
        (SELECT count(*) FROM copies c WHERE c.upload_id = u.upload_id) AS now,
        (SELECT count(*) FROM copies c WHERE c.upload_id = u.previous_upload_id) AS earlier
    FROM uploads u WHERE previous_upload_id IS NOT NULL AND object_key LIKE '%.csv'
)
SELECT * EXCLUDE (now, earlier), now - records_kept AS records_added, earlier - records_kept AS records_removed
FROM counts
"""


def correction_summary_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer summaries changed by corrected files. Only these need to be republished."""
    return reports.find_summary_changes(_uploads(spark, folder))


CORRECTION_SUMMARY_DELTA_SQL = f"""{UPLOADS_CTE}, sides AS (
    SELECT 'old' AS side, * FROM batch_records WHERE is_first
    UNION ALL SELECT 'new', * FROM batch_records WHERE is_latest
), summaries AS (
    SELECT side, bucket_name, batch_date, o.customer_reference, count(DISTINCT o.record_no) AS order_count,
        coalesce(sum(i.amount), 0)::DECIMAL(28, 2) AS total
    FROM (FROM sides WHERE entity = 'orders') o
    SEMI JOIN (FROM sides WHERE entity = 'customers') USING (side, bucket_name, batch_date, customer_reference)
    LEFT JOIN (FROM sides WHERE entity = 'items') i USING (side, bucket_name, batch_date, order_reference)
    GROUP BY ALL
)
SELECT bucket_name, batch_date, customer_reference,
    CASE WHEN a.side IS NULL THEN 'added' WHEN b.side IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
    a.order_count AS old_count, a.total AS old_total, b.order_count AS new_count, b.total AS new_total
FROM (FROM summaries WHERE side = 'old') a
FULL JOIN (FROM summaries WHERE side = 'new') b USING (bucket_name, batch_date, customer_reference)
WHERE old_count IS DISTINCT FROM new_count OR old_total IS DISTINCT FROM new_total
"""


def _uploads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bucket_uploads")

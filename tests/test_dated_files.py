"""Tests for reading and writing dated CSV files. The malformed files are synthetic."""

from __future__ import annotations

import csv
import io
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from daytally.feed import FIELDS
from daytally.functions.dates import file_name
from daytally.sinks.dated_files import write_dated_files
from daytally.sources import long_records
from daytally.sources.dated_files import (
    DatedFiles,
    UnreadableInputError,
    number_records,
)
from daytally.sources.tables import read_feed
from tests.support import (
    DAY,
    EDGE_BATCH,
    collect_multiset,
    day,
    make_feed,
    count_shuffled_or_written_rows,
    settings,
    edge_batch_with_item,
    write_batch,
)

SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "10000",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "70",
}


@pytest.mark.usefixtures("as_if_large")
def test_round_trip_preserves_values_and_record_order(spark, awkward_dir, tmp_path):
    feed = read_feed(spark, str(awkward_dir))
    root = str(tmp_path / "é 100%" / "items_01012000.csv")
    batch_dates = write_dated_files(feed, root)
    records_df = DatedFiles(spark, root).records(batch_dates)

    assert DatedFiles(spark, root).days() == batch_dates
    for entity, fields in FIELDS.items():
        expected, counts = Counter(), Counter()
        for row in sorted(feed.entity(entity).collect()):
            counts[row.batch_date] += 1
            values = (row[name] or "" for name in fields)
            expected[
                row.batch_date,
                file_name(entity, row.batch_date),
                counts[row.batch_date],
                *values,
            ] += 1
        assert (
            collect_multiset(
                records_df.filter(records_df.entity == entity),
                "batch_date",
                "file_name",
                "record_no",
                *fields,
            )
            == expected
        )


def test_export_does_not_overwrite_existing_files(spark, tmp_path):
    write_batch(tmp_path, DAY, {"customers": "keep me"})
    with pytest.raises(FileExistsError):
        write_dated_files(make_feed(spark, {DAY: EDGE_BATCH}), str(tmp_path))
    assert (tmp_path / file_name("customers", DAY)).read_text() == "keep me"


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    dialects = [
        "order_reference,total_price\n007,1.5",
        '﻿total_price,note,order_reference\r\n1.5,"a, ""b""",007\r\n',
        '﻿"order_reference","total_price"\n"007","1.5"\n',
        "\n\norder_reference,total_price,item_name\n\n007,1.5\n\n",
        "order_reference,total_price\n007,1.5,surplus\n",
        "total_price,Order_Reference,order_reference,total_price,,a.b\n9,x,007,1.5,,\n",
        "".join(f"extra_{n}," for n in range(200))
        + "order_reference,total_price\n"
        + "," * 200
        + "007,1.5\n",
    ]
    for offset, items in enumerate(dialects):
        write_batch(tmp_path, day(offset), {**EDGE_BATCH, "items": items})
    source = DatedFiles(spark, tmp_path.as_uri())

    items = collect_multiset(
        source.read(source.days()).items,
        "batch_date",
        "order_reference",
        "total_price",
        "item_name",
    )
    assert items == {
        (day(offset), "007", "1.5", ""): 1 for offset in range(len(dialects))
    }


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "endings",
    [
        ['"a, ""b"""\n', 'cable 12"\r\n'],
        ['"carriage\rreturn"\n', "plain\r\n", "ends in a return\r"],
        [
            '"two\nlines"\n',
            "plain\r\n",
            '"crlf\r\n\n""and"" 1,2\n"\r\n',
            '"one\nfield","and\nanother"\n',
        ],
        [
            '"two\nlines"\n',
            'cable 12"\n',
            '"\n"\n',
            *["plain\n"] * 500,
            '"' + "longer than a split\n" * 900 + '"\n',
        ],
    ],
    ids=[
        "single_lines",
        "carriage_returns",
        "long_records",
        "long_records_and_stray_quotes",
    ],
)
def test_large_file_is_read_in_parallel_regardless_of_quoting(spark, tmp_path, endings):
    lines = "".join(f"{n},o{n},1,{endings[n % len(endings)]}" for n in range(1, 3_001))
    write_batch(
        tmp_path,
        DAY,
        {
            **EDGE_BATCH,
            "items": "\ufeff\nid,order_reference,total_price,item_name\n" + lines,
        },
    )
    source = DatedFiles(spark, str(tmp_path))

    with settings(spark, SMALL_SPLIT_SETTINGS):
        feed = source.read([DAY])
        rows_per_partition = collect_multiset(feed.items.select(F.spark_partition_id()))
        actual = collect_multiset(
            number_records(feed, "items"), "record_no", "id", "item_name"
        )

    assert max(rows_per_partition.values()) < 1_000
    records = csv.reader(io.StringIO(lines, newline=""))
    assert actual == Counter(
        (record_no, record[0], record[3])
        for record_no, record in enumerate(records, start=1)
    )


def test_only_multiline_records_are_shuffled(spark, tmp_path):
    write_batch(
        tmp_path,
        DAY,
        edge_batch_with_item('8,o1,"two\nlines",1,1\n' + "9,o1,plain,1,1\n" * 3_000),
    )
    source = DatedFiles(spark, str(tmp_path))
    assert (
        count_shuffled_or_written_rows(spark, lambda: source.read([DAY]).items.count())
        < 30
    )


def test_long_header_is_not_truncated(spark, tmp_path):
    header = (
        "".join(f"a_further_column_{n}," for n in range(9_000))
        + '"order_reference",total_price\n'
    )
    write_batch(
        tmp_path, DAY, {**EDGE_BATCH, "items": header + "," * 9_000 + "007,1.5\n"}
    )
    items_df = DatedFiles(spark, str(tmp_path)).read([DAY]).items
    assert len(header) > 2**17 and collect_multiset(
        items_df, "order_reference", "total_price"
    ) == {("007", "1.5"): 1}


def test_unclosed_quote_fails_only_affected_batch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(long_records, "MAX_RECORD_BYTES", 1_000)
    oversized_record = (
        '8,o1,"12 inch,1,1\n' + "9,o1,plain,1,1\n" * 100 + '10,o1,cable 3",1,1'
    )
    batches = [
        edge_batch_with_item('8,o1,"two\nlines",1,1'),
        edge_batch_with_item('8,o1,"12 inch,1,1\n9,o1,plain,1,1'),
        edge_batch_with_item(oversized_record),
    ]
    for offset, batch in enumerate(
        [*batches, {**EDGE_BATCH, "orders": '"' + EDGE_BATCH["orders"]}]
    ):
        write_batch(tmp_path, day(offset), batch)

    result = DatedFiles(spark, str(tmp_path)).intake(
        [day(offset) for offset in range(4)]
    )

    assert collect_multiset(result.feed.items, "batch_date") == {(DAY,): 8}
    file_names = ("items_29022024.csv", "items_01032024.csv", "orders_02032024.csv")
    error_messages = [str(problem) for [problem] in result.problems.values()]
    assert error_messages == [
        f"{name} has a quote that is never closed" for name in file_names
    ]


def test_part_files_use_natural_sort_order_and_require_matching_headers(
    spark, tmp_path
):
    write_batch(
        tmp_path,
        DAY,
        {"customers": EDGE_BATCH["customers"], "orders": EDGE_BATCH["orders"]},
    )
    parts_dir = tmp_path / file_name("items", DAY)
    parts_dir.mkdir()
    for part_no in (9, 10):
        (parts_dir / f"part-{part_no}.csv").write_text(
            f"order_reference,total_price\no{part_no},1\n"
        )
    source = DatedFiles(spark, str(tmp_path))
    actual = collect_multiset(
        source.records([DAY]).filter("entity = 'items'"), "record_no", "order_reference"
    )
    assert actual == {(1, "o9"): 1, (2, "o10"): 1}

    (parts_dir / "part-11.csv").write_text("total_price,order_reference\n1,o11\n")
    with pytest.raises(Exception, match="part-11.csv"):
        source.read([DAY]).items.collect()


def test_error_lists_all_unreadable_files(spark, tmp_path):
    write_batch(
        tmp_path,
        DAY,
        {"orders": "id;customer_reference;order_reference\n", "items": ""},
    )
    write_batch(
        tmp_path,
        day(1),
        {**EDGE_BATCH, "customers": "customer_reference,prénom\n".encode("latin-1")},
    )
    write_batch(
        tmp_path,
        day(1),
        {"items": (EDGE_BATCH["items"] * 100 + "8,o1,café,1,1").encode("latin-1")},
    )
    with pytest.raises(UnreadableInputError) as exc_info:
        DatedFiles(spark, str(tmp_path)).read([DAY, day(1)])
    assert sorted(str(exc_info.value).split("; ")) == [
        "customers_28022024.csv is missing",
        "customers_29022024.csv is undecodable",
        "items_28022024.csv is empty",
        "items_29022024.csv is undecodable",
        "orders_28022024.csv lacks customer_reference, order_reference",
    ]


def test_batch_date_defaults_to_today(spark, tmp_path):
    write_batch(tmp_path, DAY, EDGE_BATCH)
    write_batch(tmp_path, date.today(), EDGE_BATCH)
    assert collect_multiset(DatedFiles(spark, str(tmp_path)).read().batches()) == {
        (date.today(),): 1
    }

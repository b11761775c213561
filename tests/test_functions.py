"""Tests that compare column functions with plain Python equivalents. The malformed inputs are synthetic."""

from __future__ import annotations

import csv
import io
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from daytally.functions import amounts, csv_text, dates
from daytally.functions.text import fold
from daytally.plans.decoding import decode
from tests.support import make_df, to_money

NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
few_large_examples = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


def apply_to_texts(spark, column_fn, texts):
    df = make_df(spark, "place int, text string", enumerate(texts)).select(
        "place", column_fn(F.col("text"))
    )
    return [value for _, value in sorted(df.collect())]


def round_to_cents(match: re.Match | None) -> Decimal | None:
    if not match or not Decimal(match[1]).copy_abs() < 10**15:
        return None
    return Decimal(match[1]).quantize(Decimal("0.01"), ROUND_HALF_UP)


PRICES = [
    ("12.5", "12.50", "12.50", False),
    (" 7\t\n", "7", "7", False),
    ("1E2", "100", "100", False),
    (".5", "0.50", "0.50", False),
    ("3.", "3", "3", False),
    ("+007", "7", "7", False),
    ("-2.345", "-2.35", "-2.35", True),
    ("-0.004", "0", "0", True),
    ("-0.00", "0", "0", False),
    ("-0e7", "0", "0", False),
    ("0.00" + "4" + "9" * 60, "0", "0", False),
    ("0e99", "0", "0", False),
    ("-1e-999999999", "0", "0", True),
    ("999999999999999.995", "1e15", "1e15", False),
    ("1e15", None, "0", False),
    ("1000000000000000.001", None, "0", False),
    ("-9e99", None, "0", True),
    ("1e2147483647", None, "0", False),
    ("12 net", None, "12", False),
    ("-7kg", None, "-7", True),
    ("2,480.75", None, "2", False),
    ("6e", None, "6", False),
    ("4.2.0", None, "4.2", False),
    ("1d", None, "1", False),
    *(
        (text, None, "0", False)
        for text in (
            None,
            "",
            "-",
            ".",
            "$5",
            "0x1F",
            "NaN",
            "Infinity",
            "٣",
            " 7",
            "\x017",
        )
    ),
]


def test_price_parsing_matches_expected_values(spark):
    texts, strict, lenient, negative = zip(*PRICES, strict=True)
    assert apply_to_texts(spark, amounts.strict_amount, texts) == [
        amount and to_money(amount) for amount in strict
    ]
    assert apply_to_texts(spark, amounts.lenient_amount, texts) == [
        to_money(amount) for amount in lenient
    ]
    assert apply_to_texts(spark, amounts.starts_negative, texts) == list(negative)


@few_large_examples
@given(st.lists(st.text("0015999..eE+- ", max_size=9), min_size=100, max_size=200))
def test_price_parsing_matches_python_decimal(spark, texts):
    full_matches = [re.fullmatch(f" *({NUMBER}) *", text) for text in texts]
    prefix_matches = [re.match(f" *({NUMBER})", text) for text in texts]
    assert apply_to_texts(spark, amounts.strict_amount, texts) == [
        round_to_cents(match) for match in full_matches
    ]
    assert apply_to_texts(spark, amounts.lenient_amount, texts) == [
        round_to_cents(match) or 0 for match in prefix_matches
    ]
    assert apply_to_texts(spark, amounts.starts_negative, texts) == [
        bool(match) and Decimal(match[1]) < 0 for match in prefix_matches
    ]


def test_optional_amount_defaults_to_zero_only_for_null_or_empty(spark):
    assert apply_to_texts(
        spark, amounts.optional_amount, [None, "", " ", "x", "2"]
    ) == [0, 0, None, None, 2]


@pytest.mark.parametrize(
    ("text", "shown"), [("12 net", "'12 net'"), ("", "''"), (None, "null")]
)
def test_required_amount_error_includes_invalid_value(spark, text, shown):
    assert apply_to_texts(spark, amounts.required_amount, ["1.5"]) == [to_money("1.5")]
    with pytest.raises(PySparkException, match=f"Not a valid price: {shown}"):
        apply_to_texts(spark, amounts.required_amount, ["1.5", text])


def test_parses_integers_and_quantities(spark):
    texts = [
        "\x0b+5\f",
        "-0",
        "2.0",
        "1e2",
        "2147483648",
        "0" * 30 + "1",
        "000000002",
        "0",
        " ",
        None,
    ]
    integers = apply_to_texts(
        spark, lambda text: amounts.whole_number(text, "int"), texts
    )
    assert integers == [5, 0, None, None, None, 1, 2, 0, None, None]
    assert apply_to_texts(spark, amounts.usable_quantity, texts) == [None] * 6 + [
        2,
        None,
        None,
        None,
    ]


def test_fold_normalizes_only_ascii_letters_and_spaces(spark):
    assert apply_to_texts(spark, fold, [" AbC ", "\tÉİ ", None]) == ["abc", "\tÉİ ", ""]


def test_order_date_parses_all_export_formats(spark):
    leap_day_inputs = [
        "1709251199",
        "1709164800000",
        "2024-02-29",
        "2024-02-29 23:59:59",
        "2024-02-29T00:00:00.5Z",
    ]
    invalid_inputs = [
        None,
        "",
        "0",
        "170925119",
        "-1709251199",
        "2023-02-29",
        "2024-02-29T23:00:00-05:00",
    ]
    assert (
        apply_to_texts(spark, dates.order_date, leap_day_inputs + invalid_inputs)
        == [date(2024, 2, 29)] * 5 + [None] * 7
    )


def test_file_name_parsing_matches_between_python_and_spark(spark):
    valid = {
        "items_29022024.csv": date(2024, 2, 29),
        "customers_01010987.csv": date(987, 1, 1),
    }
    invalid = ["items_29022023.csv", "Items_01012024.csv", "old/items_01012024.csv"]
    invalid += ["items_01012024.csv\n", "items_01010000.csv"]
    names = [*valid, *invalid]
    expected = [*valid.values(), *[None] * len(invalid)]
    assert [dates.parse_file_date(name) for name in names] == expected
    assert apply_to_texts(spark, dates.batch_date_of, names) == expected
    assert [
        dates.file_name(name.partition("_")[0], batch_date)
        for name, batch_date in valid.items()
    ] == list(valid)
    rebuilt = apply_to_texts(
        spark,
        lambda key: dates.batch_file_name(
            dates.extract_entity(key), dates.batch_date_of(key)
        ),
        valid,
    )
    assert rebuilt == list(valid)


@few_large_examples
@given(
    st.lists(
        st.lists(st.text('a,"\\ \r\né \0', max_size=5), min_size=1, max_size=4),
        min_size=40,
        max_size=80,
    ),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    st.sampled_from(["\n", "\r\n"]),
)
def test_csv_text_round_trip(spark, records, quoting, line_terminator):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator=line_terminator).writerows(
        records
    )

    def parse(column):
        raw_records = F.transform(csv_text.records(column), csv_text.raw_fields)
        return F.transform(
            raw_records, lambda fields: F.transform(fields, csv_text.unquote)
        )

    assert apply_to_texts(spark, parse, [buffer.getvalue()]) == [records]


def test_csv_text_parses_field_with_many_escaped_quotes(spark):
    assert apply_to_texts(
        spark, csv_text.header_names, ['"' + 'x""' * 200_000 + '",b']
    ) == [['x"' * 200_000, "b"]]


def test_line_is_complete_record_unless_it_ends_inside_quotes(spark):
    lines = ["a,b", '"a,""b""",c', 'cable 12",c', 'a,"b', '"a""', 'a,"b,c']
    assert apply_to_texts(spark, csv_text.is_whole_record, lines) == [
        True,
        True,
        True,
        False,
        False,
        False,
    ]


def test_only_standard_json_is_decoded(spark):
    summary_template = '{{"customer_reference": "c", "orders": {}, "total_price": {}}}'
    expected_type_by_body = {
        summary_template.format(1, "1e2"): "customer_message",
        summary_template.format(1, "NaN"): "invalid",
        summary_template.format("01", 1): "invalid",
        summary_template.format(2**63, 1): "invalid",
        '{"message": "x",}': "invalid",
        '{"message": 1, "message": "the last counts"}': "error_message",
        ' \n{"message": "padded"}\t': "error_message",
    }
    decoded_df = decode(make_df(spark, "body string", zip(expected_type_by_body)))
    assert dict(decoded_df.select("body", "type").collect()) == expected_type_by_body

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from orderlens.operators import cleansing, joins
from orderlens.operators.quality import require_not_null
from orderlens.session import create_local_table
from tests.support import (
    assert_same_rows,
    parse_date,
    export,
    physical_plan,
    raw_line,
    collect_rows,
)


def test_trim_strings_removes_only_ascii_whitespace(spark):
    df = create_local_table(
        spark,
        "text string",
        zip([" \t\n\v\f\ra b\r\n", "\N{NBSP}a\N{NBSP}", "  ", None]),
    )
    trimmed = cleansing.trim_strings(df)
    assert collect_rows(trimmed) == [("a b",), ("\N{NBSP}a\N{NBSP}",), ("",), (None,)]
    assert collect_rows(cleansing.blank_to_null(trimmed))[2] == (None,)


def test_parse_dates_accepts_only_valid_day_first_dates(spark):
    valid = {
        "8/11/2017": parse_date("2017-11-08"),
        "08/11/2017": parse_date("2017-11-08"),
        "29/2/2016": parse_date("2016-02-29"),
    }
    invalid = [
        "31/02/2017",
        "29/2/2100",
        "0/1/2017",
        "1/13/2017",
        "2017-11-08",
        "2017",
        "8/11/17",
        "8/11/2017 9:00",
    ]
    rows = [(text, text) for text in [*valid, *invalid, "1/1/2017\n"]]
    df = create_local_table(spark, "text string, order_date string", rows)
    parsed = dict(collect_rows(cleansing.parse_dates(df, ["order_date"])))
    assert {text: date for text, date in parsed.items() if date} == valid


def test_filter_on_parsed_date_does_not_duplicate_parse_expression(spark):
    assert (
        physical_plan(cleansing.shipped_lines(export(spark, raw_line()))).count(
            "regexp_replace"
        )
        == 2
    )


def test_line_is_delayed_only_when_delivery_exceeds_five_days(spark):
    ship_dates = ["9/3/2017", "10/3/2017", "15/3/2017", "16/3/2017", None]
    raw = export(
        spark,
        *(
            raw_line(order_date="10/3/2017", ship_date=ship_date)
            for ship_date in ship_dates
        )
    )
    lines = cleansing.with_delivery(cleansing.typed_lines(raw))
    assert collect_rows(lines, "delivery_days", "is_delayed") == [
        (-1, 0),
        (0, 0),
        (5, 0),
        (6, 1),
        (None, 0),
    ]


def test_revenue_band_lower_bounds_are_inclusive(spark):
    raw = export(
        spark,
        *(
            raw_line(sales=amount)
            for amount in (None, "199.9999", 200, "999.9999", 1000)
        )
    )
    low = ("Low (<$200)",)
    medium = ("Medium ($200-$1K)",)
    high = ("High (>$1K)",)
    assert collect_rows(cleansing.revenue_band(raw), "revenue_band") == [
        low,
        low,
        medium,
        medium,
        high,
    ]
    assert collect_rows(cleansing.revenue_band(raw, 500, 2500), "revenue_band")[-1] == (
        "Medium ($500-$2.5K)",
    )


@pytest.mark.parametrize("step", [1, -1])
def test_dedup_keeps_lowest_sorting_cleaned_row_regardless_of_input_order(spark, step):
    duplicates = [
        raw_line(1, 1, ship_date=None),
        raw_line(1, 2, ship_date="10/3/2017"),
        raw_line(1, 3, ship_date="9/3/2017", segment="\thome OFFICE ", postal_code=""),
        raw_line(1, 4, order_id=" "),
    ]
    lines = cleansing.clean_lines(export(spark, *duplicates[::step]))
    assert collect_rows(lines, "sales", "segment", "postal_code") == [
        (Decimal(3), "Home Office", "00000")
    ]


def test_dedup_drops_duplicates_before_shuffle(spark):
    assert "row_number(), 1, Partial" in physical_plan(
        cleansing.dedup_rows(export(spark, raw_line(), raw_line()))
    )


def test_rejected_rows_keep_raw_values_and_include_reason(spark):
    invalid_rows = [
        raw_line(None),
        raw_line(2, customer_id=" "),
        raw_line(3, order_date=" soon"),
    ]
    raw = export(spark, *invalid_rows, raw_line(4, city=""))
    assert collect_rows(
        cleansing.rejected_lines(raw), "row_id", "order_date", "reason"
    ) == [
        (None, "01/03/2017", "missing row_id"),
        (2, "01/03/2017", "missing customer_id"),
        (3, " soon", "unreadable order_date"),
    ]
    assert collect_rows(cleansing.accepted_lines(raw), "row_id") == [(4,)]
    assert cleansing.loadable_lines(raw).isEmpty()


@pytest.mark.parametrize(("copies", "limit"), [(0, 10), (1, 10), (2, 10), (2, 0)])
def test_clean_and_rejected_lines_matches_separate_calls(
    spark, monkeypatch, copies, limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", limit)
    duplicates = [
        raw_line(1, 2),
        raw_line(1, 1, city=" Sampleton"),
        raw_line(1, 0, product_id=None),
    ]
    lines = [
        *duplicates,
        raw_line(None),
        raw_line(2, order_date=" soon"),
        raw_line(3, None, segment=None),
    ] * copies
    raw = export(spark, *lines)
    cleaned, rejected = cleansing.clean_and_rejected_lines(raw)
    for actual, expected in (
        (cleaned, cleansing.clean_lines(raw)),
        (rejected, cleansing.rejected_lines(raw)),
    ):
        assert actual.dtypes == expected.dtypes
        assert_same_rows(collect_rows(actual), collect_rows(expected))


def test_write_fails_on_null_key(spark, tmp_path):
    checked = require_not_null(
        export(spark, raw_line(order_id=None)), ["row_id", "order_id"]
    )
    with pytest.raises(PySparkException, match="order_id holds a null"):
        checked.write.parquet(str(tmp_path / "lines"))
    assert not list(tmp_path.rglob("*.parquet"))

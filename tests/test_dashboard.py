import re
from pathlib import Path

import pytest

from orderlens.errors import DataQualityError
from orderlens.operators import dashboard, joins
from orderlens.operators.cleansing import clean_lines, typed_lines
from orderlens.plans import forecast
from orderlens.plans.dashboard import dashboard_refresh
from orderlens.plans.dashboard_sql import OBSERVED_PAGE_TOTALS
from orderlens.session import create_local_table
from orderlens.sources.releases import get_current_release, read_published
from orderlens.sources.tables import read_export
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    append_parquet_file,
    executed_plans,
    export,
    physical_plan,
    raw_line,
    collect_rows,
    write_empty_tables,
)


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
def test_page_totals_match_reference_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    observed = dashboard_refresh(spark, folder).filter("line_count > 0").drop("yhat")
    assert_matches_sql(observed, OBSERVED_PAGE_TOTALS, folder)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert dashboard_refresh(spark, write_empty_tables(tmp_path)).collect() == []


def test_pages_are_published_with_forecast_only_if_totals_reconcile(
    spark, tmp_path, monkeypatch
):
    lines = [
        raw_line(month, 10 * month**2, order_date=f"1/{month}/2017")
        for month in range(1, 13)
    ]
    source = append_parquet_file(tmp_path / "in", "raw_order_lines", lines)
    output = str(tmp_path / "out")
    forecast_page = dashboard_refresh(spark, source, output).filter("page = 'forecast'")
    expected = {
        f"{month:%Y-%m}": yhat
        for month, yhat in collect_rows(
            forecast.sales_forecast(spark, source), "ds", "yhat"
        )
    }
    assert dict(collect_rows(forecast_page, "item", "yhat")) == pytest.approx(expected)
    assert collect_rows(
        forecast_page.filter("item = '2018-06'"), "line_count", "orders", "sales"
    ) == [(0, 0, 0)]
    exports = {
        path.name for path in Path(get_current_release(spark, output), "csv").iterdir()
    }
    assert {"customer_segments", "forecast"} <= exports

    page_totals = dashboard.page_totals
    monkeypatch.setattr(
        dashboard,
        "page_totals",
        lambda *tables: page_totals(*tables).filter("item != '2017-01'"),
    )
    with pytest.raises(DataQualityError, match="pages disagree"):
        dashboard_refresh(
            spark,
            append_parquet_file(Path(source), "raw_order_lines", [raw_line(99)]),
            output,
        )
    assert collect_rows(
        read_published(spark, output, "headline_kpis"), "total_revenue"
    ) == [(6500,)]


def test_lines_with_unique_ids_are_published_without_shuffle(spark, tmp_path):
    source = append_parquet_file(
        tmp_path, "raw_order_lines", [raw_line(1), raw_line(2), raw_line(2, 5)]
    )
    plans = executed_plans(spark, lambda: dashboard_refresh(spark, source))
    (write_plan,) = (
        plan
        for plan in plans
        if re.search(r"Arguments: \S*/order_lines, .*Parquet", plan)
    )
    first_branch = write_plan[: write_plan.index(") Exchange\n")]
    assert "Join type: LeftAnti" in first_branch and "SortMergeJoin" not in write_plan


@pytest.mark.parametrize("limit", [0, 1_000_000])
def test_finding_duplicates_first_matches_default_with_and_without_broadcast(
    spark, awkward_tables, monkeypatch, limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", limit)
    raw = read_export(spark, awkward_tables)
    cleaned = clean_lines(raw, find_repeats_first=True)
    expected = clean_lines(raw)
    assert ("Broadcast" in physical_plan(cleaned)) == (limit > 0)
    assert cleaned.dtypes == expected.dtypes
    assert_same_rows(collect_rows(cleaned), collect_rows(expected))


def test_page_totals_count_distinct_orders_without_shuffling_by_item_and_order(spark):
    raw = export(
        spark,
        raw_line(1),
        raw_line(2, region=None),
        raw_line(3, region=None),
        raw_line(4, order_id="O2"),
    )
    segments = create_local_table(
        spark, "customer_id string, customer_name string, segment string"
    )
    totals = dashboard.page_totals(
        typed_lines(raw), segments, create_local_table(spark, "ds date, yhat double")
    )
    assert not re.search(
        r"hashpartitioning\(page#\d+, item#\d+, order_id", physical_plan(totals)
    )
    regions = collect_rows(
        totals.filter("page = 'regional'"), "item", "line_count", "orders", "sales"
    )
    assert set(regions) == {("West", 2, 2, 20), (None, 2, 1, 20)}
    assert collect_rows(
        totals.filter("page = 'customers'"), "item", "line_count", "orders"
    ) == [(None, 4, 2)]

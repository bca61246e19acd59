import datetime

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from orderlens.operators import customers, explore, kpis
from orderlens.plans import kpis as kpi_plans
from tests.support import (
    assert_same_rows,
    customer,
    parse_date,
    fact,
    product,
    collect_rows,
    make_star_schema,
    table,
)


def _facts(spark, *rows):
    return table(spark, "fact_orders", list(rows))


def test_yoy_growth_uses_most_recent_prior_year(spark):
    facts_df = _facts(
        spark,
        fact(3, "2018-01-01", 50),
        fact(1, "2015-01-01", 100),
        fact(2, "2017-01-01", 0),
    )
    assert collect_rows(kpis.annual_kpis(facts_df), "yr", "yoy_growth_pct") == [
        (2015, None),
        (2017, -100.0),
        (2018, None),
    ]


def test_ytd_sums_unrounded_sales_and_resets_in_january(spark):
    facts_df = _facts(
        spark,
        fact(1, "2016-11-05", "10.004"),
        fact(2, "2016-12-31", "20.004"),
        fact(3, "2017-01-01", 5),
    )
    assert collect_rows(
        kpis.monthly_trend(facts_df), "month", "monthly_sales", "ytd_sales"
    ) == [
        ("2016-11", 10.0, 10.0),
        ("2016-12", 20.0, 30.01),
        ("2017-01", 5.0, 5.0),
    ]


@pytest.mark.parametrize(
    ("amount", "half_up", "half_even"), [("2.5", 3, 2), ("-2.5", -3, -2), ("3.5", 4, 4)]
)
def test_kpis_round_half_up_and_eda_rounds_half_even(spark, amount, half_up, half_even):
    facts_df = _facts(spark, fact(1, sales=amount))
    assert kpis.executive_snapshot(facts_df).first().total_revenue == half_up
    assert explore.annual_summary(facts_df).first().sales == half_even


def test_rounds_half_up_when_tie_is_not_representable_as_double(spark):
    facts_df = _facts(spark, fact(1, sales=1), fact(2, sales="1.01"))
    assert kpis.executive_snapshot(facts_df).first().avg_order_value == 1.01


def test_churn_status_changes_after_180_and_365_inactive_days(spark):
    as_of = parse_date("2019-01-01")
    inactive_days = (180, 181, 365, 366)
    facts = [
        fact(n, str(as_of - datetime.timedelta(n)), customer_id=f"C{n}")
        for n in inactive_days
    ]
    report_df = customers.top_customers(
        make_star_schema(spark, facts, [customer(f"C{n}") for n in inactive_days]),
        as_of,
    )
    assert collect_rows(report_df, "churn_status") == [
        ("Active",),
        ("At Risk",),
        ("At Risk",),
        ("Churn Risk",),
    ]


def test_top_products_ranks_by_rounded_sales_and_separates_products_with_same_name(
    spark,
):
    sales = {"P1": "9.6", "P2": "10.4", "P3": "10.5"}
    facts = [
        fact(n, sales=amount, product_id=product_id)
        for n, (product_id, amount) in enumerate(sales.items())
    ]
    report_df = kpis.top_products(
        make_star_schema(
            spark, facts, products=[product(product_id) for product_id in sales]
        ),
        n=2,
    )
    assert collect_rows(report_df, "product_id", "total_sales") == [
        ("P3", 11.0),
        ("P1", 10.0),
    ]


def test_segments_count_orders_and_ship_mode_preferences_count_lines(spark):
    warehouse = make_star_schema(spark, [fact(n, order_id="O1") for n in range(3)])
    assert kpis.segment_analysis(warehouse).first().orders == 1
    assert kpis.ship_mode_by_segment(warehouse).first().orders == 3


def test_customer_is_new_in_first_year_and_returning_in_later_years(spark):
    facts_df = _facts(
        spark, fact(1, "2015-01-01"), fact(2, "2015-06-01"), fact(3, "2017-01-01")
    )
    assert collect_rows(customers.new_vs_returning(facts_df)) == [
        (2015, 1, 0),
        (2017, 0, 1),
    ]


@pytest.mark.parametrize(
    ("report", "order"),
    [
        (kpi_plans.regional_performance, lambda row: -row.total_sales),
        (kpi_plans.category_breakdown, lambda row: (row.category, -row.total_sales)),
        (kpi_plans.segment_analysis, lambda row: -row.total_sales),
        (kpi_plans.ship_mode_performance, lambda row: -row.avg_delivery_days),
        (kpi_plans.state_sales, lambda row: -row.total_sales),
        (kpi_plans.ship_mode_by_segment, lambda row: (row.segment, -row.orders)),
        (kpi_plans.quarterly_heatmap, lambda row: (row.region, row.yr, row.qtr)),
    ],
)
def test_reports_are_sorted(spark, awkward_tables, report, order):
    rows = report(spark, awkward_tables).collect()
    assert len(rows) > 1 and rows == sorted(rows, key=order)


def test_rerunning_export_overwrites_reports(
    spark, sample_tables, awkward_tables, tmp_path, without_broadcast
):
    kpi_plans.kpi_report_export(spark, sample_tables, str(tmp_path))
    kpi_plans.kpi_report_export(spark, awkward_tables, str(tmp_path))
    assert len(list(tmp_path.iterdir())) == 12
    exported_df = spark.read.parquet(str(tmp_path / "state_sales"))
    assert_same_rows(
        collect_rows(exported_df),
        collect_rows(kpi_plans.state_sales(spark, awkward_tables)),
    )


@given(days=st.lists(st.integers(-9, 40), min_size=1, max_size=30))
@example(days=[4, 4])
@example(days=list(range(8)))
@example(days=list(range(9)))
def test_delivery_histogram_matches_numpy(spark, days):
    counts, edges = np.histogram(days, bins=8)
    histogram_df = explore.delivery_histogram(
        _facts(
            spark,
            *(fact(n, days=delivery_days) for n, delivery_days in enumerate(days)),
        )
    )
    assert collect_rows(histogram_df) == list(
        zip(range(1, 9), edges, edges[1:], counts)
    )

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from orderlens.operators import sketches
from orderlens.plans import estimates
from orderlens.plans.shared_sql import TYPED_CTES
from tests.support import connect, collect_rows, write_empty_tables

parametrize_tables = pytest.mark.parametrize(
    "tables", ["sample_tables", "awkward_tables"]
)


@parametrize_tables
def test_approx_distinct_counts_are_within_tolerance_by_month_year_and_overall(
    spark, request, tables
):
    folder = request.getfixturevalue(tables)
    exact = connect(folder).sql(
        """SELECT period, count(*), sum(sales)::DOUBLE, count(DISTINCT order_id), count(DISTINCT customer_id),
            count(DISTINCT product_id)
        FROM fact_orders, unnest([strftime(order_date, '%Y-%m'), year(order_date)::TEXT, 'all']) periods (period)
        GROUP BY period ORDER BY period"""
    )
    period_kpis = sorted(collect_rows(estimates.approx_distinct_kpis(spark, folder)))
    for estimated, expected in zip(period_kpis, exact.fetchall(), strict=True):
        assert estimated[:2] == expected[:2]
        assert estimated[2] == pytest.approx(expected[2], rel=1e-12)
        assert estimated[3:] == pytest.approx(expected[3:], rel=0.03, abs=1)


@parametrize_tables
def test_approx_quintile_cutoffs_are_within_rank_tolerance(spark, request, tables):
    folder = request.getfixturevalue(tables)
    exact = connect(folder).sql(
        """SELECT max(max(order_date)) OVER () - max(order_date) + 1, count(DISTINCT order_id), sum(sales)::DOUBLE
        FROM fact_orders GROUP BY customer_id"""
    )
    values = dict(
        zip(("recency", "frequency", "monetary"), np.array(exact.fetchall()).T)
    )
    cutoffs = collect_rows(estimates.approx_rfm_quintiles(spark, folder))
    assert {row[:2] for row in cutoffs} == {
        (metric, percentile) for metric in values for percentile in (20, 40, 60, 80)
    }
    for metric, percentile, customer_count, cutoff in cutoffs:
        assert customer_count == len(values[metric])
        assert (
            (values[metric] < cutoff).mean() - 0.001
            <= percentile / 100
            <= (values[metric] <= cutoff).mean() + 0.001
        )


@parametrize_tables
def test_approx_frequent_products_match_exact_counts_within_tolerance(
    spark, request, tables
):
    folder = request.getfixturevalue(tables)
    query = f"WITH {TYPED_CTES} SELECT product_id, count(*) FROM typed WHERE product_id IS NOT NULL GROUP BY ALL"
    exact = dict(connect(folder).sql(query).fetchall())
    estimated = dict(collect_rows(estimates.approx_frequent_products(spark, folder)))
    total = sum(exact.values())
    assert estimated and {
        key for key, count in exact.items() if count >= 0.003 * total
    } <= set(estimated)
    assert all(
        exact[key] >= 0.002 * total
        and abs(exact[key] - estimated[key]) <= 0.001 * total
        for key in estimated
    )


def test_finds_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    key = (
        when(bucket < 333, "hot")
        .when(bucket < 336, "warm")
        .when(bucket < 337, "cool")
        .otherwise(F.hex("id"))
    )
    estimated = dict(
        collect_rows(
            sketches.approx_frequent_products(
                spark.range(600_000).select(key.alias("product_id"))
            )
        )
    )
    assert estimated == pytest.approx({"hot": 199_800, "warm": 1_800}, abs=150)


@pytest.mark.parametrize(
    "report",
    [
        estimates.approx_distinct_kpis,
        estimates.approx_rfm_quintiles,
        estimates.approx_frequent_products,
    ],
)
def test_empty_input_returns_no_estimates(spark, tmp_path, report):
    assert report(spark, write_empty_tables(tmp_path)).collect() == []

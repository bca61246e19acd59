"""KPI reports over the warehouse. Region, state and segment come from the customer dimension."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import customers, drilldowns, kpis
from orderlens.operators.quality import table_row_counts
from orderlens.operators.star import prejoin_customers
from orderlens.sources.tables import (
    resolve_output_folder,
    read_facts,
    read_star,
    replace_table,
    replace_tables,
)


def annual_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Return annual orders, revenue, active customers and year-over-year growth."""
    return kpis.annual_kpis(read_facts(spark, source))


def monthly_trend(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly orders and sales with a running year-to-date total."""
    return kpis.monthly_trend(read_facts(spark, source))


def regional_performance(spark: SparkSession, source: str) -> DataFrame:
    """Return sales, revenue share, order value and delivery performance by region."""
    return kpis.regional_performance(read_star(spark, source))


def category_breakdown(spark: SparkSession, source: str) -> DataFrame:
    """Return each sub-category's sales and its share of category sales."""
    return kpis.category_breakdown(read_star(spark, source))


def top_customers(
    spark: SparkSession, source: str, *, as_of: datetime.date | None = None, n: int = 10
) -> DataFrame:
    """Return the top ``n`` customers by lifetime value, with their churn status."""
    return customers.top_customers(read_star(spark, source), as_of, n)


def segment_analysis(spark: SparkSession, source: str) -> DataFrame:
    """Return customer and order counts, sales and order value by customer segment."""
    return kpis.segment_analysis(read_star(spark, source))


def ship_mode_performance(spark: SparkSession, source: str) -> DataFrame:
    """Return delivery time and delay rate by ship mode."""
    return kpis.ship_mode_performance(read_facts(spark, source))


def state_sales(spark: SparkSession, source: str) -> DataFrame:
    """Return sales and delivery performance by state, for display on a map."""
    return kpis.state_sales(read_star(spark, source))


def new_vs_returning(spark: SparkSession, source: str) -> DataFrame:
    """Count new and returning customers per year."""
    return customers.new_vs_returning(read_facts(spark, source))


def ship_mode_by_segment(spark: SparkSession, source: str) -> DataFrame:
    """Return the ship mode distribution for each customer segment."""
    return kpis.ship_mode_by_segment(read_star(spark, source))


def top_products(spark: SparkSession, source: str, *, n: int = 10) -> DataFrame:
    """Return the top ``n`` products by sales."""
    return kpis.top_products(read_star(spark, source), n)


def quarterly_heatmap(spark: SparkSession, source: str) -> DataFrame:
    """Return sales, orders and delay rate by region and quarter."""
    return kpis.quarterly_heatmap(read_star(spark, source))


def kpi_report_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Overwrite the twelve dashboard report tables and return their row counts."""
    star = read_star(spark, source)
    prejoined_star = prejoin_customers(star, "region", "segment", "state")
    reports = {
        "annual_kpis": kpis.annual_kpis(star.fact_orders),
        "monthly_trend": kpis.monthly_trend(star.fact_orders),
        "regional_performance": kpis.regional_performance(prejoined_star),
        "category_breakdown": kpis.category_breakdown(star),
        "top_customers": customers.top_customers(star),
        "segment_analysis": kpis.segment_analysis(prejoined_star),
        "ship_mode_performance": kpis.ship_mode_performance(star.fact_orders),
        "state_sales": kpis.state_sales(prejoined_star),
        "new_vs_returning": customers.new_vs_returning(star.fact_orders),
        "ship_mode_by_segment": kpis.ship_mode_by_segment(prejoined_star),
        "top_products": kpis.top_products(star),
        "quarterly_heatmap": kpis.quarterly_heatmap(prejoined_star),
    }
    written_tables = replace_tables(
        spark, reports, resolve_output_folder(spark, source, output)
    )
    return table_row_counts(written_tables).withColumnRenamed("table_name", "report")


def executive_snapshot(spark: SparkSession, source: str) -> DataFrame:
    """Return revenue, order and customer counts, order value and delay rate over the whole fact table."""
    return kpis.executive_snapshot(read_facts(spark, source))


def best_region(spark: SparkSession, source: str) -> DataFrame:
    """Return the region with the highest sales."""
    return kpis.best_region(read_star(spark, source))


def best_customer(spark: SparkSession, source: str) -> DataFrame:
    """Return the customer with the highest lifetime value."""
    return kpis.best_customer(read_star(spark, source))


def best_sub_category(spark: SparkSession, source: str) -> DataFrame:
    """Return the sub-category with the highest sales."""
    return kpis.best_sub_category(read_star(spark, source))


def executive_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return one row with the overall KPIs and the top region, customer and sub-category."""
    return kpis.executive_summary(read_star(spark, source))


def customer_lifetime_value(
    spark: SparkSession, source: str, *, as_of: datetime.date | None = None
) -> DataFrame:
    """Return the lifetime value, overall rank and churn status of every customer."""
    return customers.customer_lifetime_value(read_star(spark, source), as_of)


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Return retention and sales for each monthly customer cohort, by months since first order."""
    return customers.cohort_retention(read_facts(spark, source))


def delay_hot_spots(spark: SparkSession, source: str) -> DataFrame:
    """Return delay rates by ship mode, region and sub-category, with the lift over the ship mode's overall rate."""
    return drilldowns.delay_hot_spots(read_star(spark, source))


def seasonality_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return the seasonal index per category and calendar month, and the number of years that month was the peak."""
    return drilldowns.seasonality_profile(read_star(spark, source))


def revenue_growth_drivers(spark: SparkSession, source: str) -> DataFrame:
    """Decompose each region's year-over-year revenue change into order volume and order value effects."""
    return drilldowns.revenue_growth_drivers(read_star(spark, source))


def dashboard_cube(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Overwrite ``dashboard_kpis`` with a KPI cube over year, region, segment and category."""
    cube = drilldowns.dashboard_cube(read_star(spark, source))
    return replace_table(
        cube, resolve_output_folder(spark, source, output), "dashboard_kpis"
    )

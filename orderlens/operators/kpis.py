"""Revenue, product and delivery KPIs over the warehouse.

Region, state and segment come from the customer dimension. Results are rounded half away from zero.
Window functions run only over aggregates that are no larger than the report.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    desc,
    lag,
    quarter,
    year,
)

from orderlens.functions.dates import month_start
from orderlens.functions.numbers import rounded, rounded_percent, rounded_ratio
from orderlens.functions.rules import days_to_ship, is_late
from orderlens.operators.star import join_dimensions
from orderlens.schema import StarSchema


def aggregate_facts(facts: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate facts by ``keys`` into exact base measures for the reports. The optimizer prunes unused measures."""
    return facts.groupBy(*keys).agg(
        count("*").alias("lines"),
        F.sum("sales").alias("sales"),
        count_distinct("order_id").alias("orders"),
        count_distinct("customer_id").alias("customers"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        F.sum(days_to_ship()).alias("days"),
        F.min(days_to_ship()).alias("min_days"),
        F.max(days_to_ship()).alias("max_days"),
        count_if(is_late()).alias("delayed"),
    )


def totals_by_customer(star: StarSchema) -> DataFrame:
    """Aggregate facts per customer and inner-join the customer dimension. Aggregating first avoids join skew."""
    return aggregate_facts(star.fact_orders, "customer_id").join(
        star.dim_customers, "customer_id"
    )


def totals_by_product(star: StarSchema) -> DataFrame:
    """Aggregate facts per product and inner-join the product dimension."""
    return aggregate_facts(star.fact_orders, "product_id").join(
        star.dim_products, "product_id"
    )


def sales_by_attribute(
    facts: DataFrame, dimension: DataFrame, key: str, attribute: str, *by: str
) -> DataFrame:
    """Sum ``lines`` and ``sales`` by a dimension attribute and the fact columns in ``by``.

    Both measures are additive, so facts are pre-aggregated per join key to avoid skew.
    """
    key_totals = aggregate_facts(facts, key, *by).join(
        dimension.select(key, attribute), key
    )
    return key_totals.groupBy(attribute, *by).agg(
        F.sum("lines").alias("lines"), F.sum("sales").alias("sales")
    )


def _percent_of_total(measure: str, *partition_columns: str) -> Column:
    return rounded_percent(
        measure, F.sum(measure).over(Window.partitionBy(*partition_columns))
    )


def annual_kpis(facts: DataFrame) -> DataFrame:
    """Return orders, sales, customers and growth per year. Growth is relative to the latest prior year with data."""
    annual_totals = (
        aggregate_facts(facts, year("order_date").alias("yr"))
        .withColumn("sales", F.round("sales", 2))
        .withColumn("previous", lag("sales").over(Window.orderBy("yr")))
    )
    return annual_totals.select(
        "yr",
        col("orders").alias("total_orders"),
        col("sales").cast("double").alias("total_sales"),
        col("customers").alias("active_customers"),
        rounded_percent(col("sales") - col("previous"), "previous").alias(
            "yoy_growth_pct"
        ),
    ).orderBy("yr")


def monthly_trend(facts: DataFrame) -> DataFrame:
    """Return orders and sales per month, with a year-to-date total that resets each January."""
    ytd_window = Window.partitionBy(year("first_day")).orderBy("first_day")
    monthly_totals = aggregate_facts(
        facts, month_start("order_date").alias("first_day")
    )
    return monthly_totals.select(
        date_format("first_day", "yyyy-MM").alias("month"),
        "orders",
        rounded("sales", 2).alias("monthly_sales"),
        rounded_ratio("sales", "lines", 2).alias("avg_order_line"),
        rounded(F.sum("sales").over(ytd_window), 2).alias("ytd_sales"),
    ).orderBy("month")


def regional_performance(star: StarSchema) -> DataFrame:
    """Return sales, revenue share, order value and delivery performance per region, sorted by sales descending."""
    region_totals = aggregate_facts(join_dimensions(star, "region"), "region")
    return region_totals.select(
        "region",
        col("orders").alias("total_orders"),
        "customers",
        rounded("sales", 0).alias("total_sales"),
        _percent_of_total("sales").alias("pct_of_revenue"),
        rounded_ratio("sales", "orders", 2).alias("avg_order_value"),
        rounded_ratio("days", "lines", 1).alias("avg_delivery_days"),
        rounded_percent("delayed", "lines").alias("delay_rate_pct"),
    ).orderBy(desc("total_sales"), "region")


def category_breakdown(star: StarSchema) -> DataFrame:
    """Return each sub-category's sales and its share of the category total."""
    sub_category_totals = (
        totals_by_product(star)
        .groupBy("category", "sub_category")
        .agg(F.sum("lines").alias("line_items"), F.sum("sales").alias("sales"))
    )
    return sub_category_totals.select(
        "category",
        "sub_category",
        "line_items",
        rounded("sales", 0).alias("total_sales"),
        rounded_ratio("sales", "line_items", 0).alias("avg_sale"),
        _percent_of_total("sales", "category").alias("pct_within_category"),
    ).orderBy("category", desc("total_sales"), "sub_category")


def segment_analysis(star: StarSchema) -> DataFrame:
    """Return customers, orders, sales and order value per customer segment, sorted by sales descending."""
    segment_totals = aggregate_facts(join_dimensions(star, "segment"), "segment")
    return segment_totals.select(
        "segment",
        "customers",
        "orders",
        rounded("sales", 0).alias("total_sales"),
        rounded_ratio("sales", "lines", 2).alias("avg_order_line"),
        rounded_ratio("sales", "orders", 2).alias("avg_order_value"),
    ).orderBy(desc("total_sales"), "segment")


def ship_mode_performance(facts: DataFrame) -> DataFrame:
    """Return delivery time and delay rate per ship mode, slowest first."""
    ship_mode_totals = aggregate_facts(facts, "ship_mode")
    return ship_mode_totals.select(
        "ship_mode",
        col("lines").alias("total_rows"),
        rounded_ratio("days", "lines", 1).alias("avg_delivery_days"),
        "min_days",
        "max_days",
        col("delayed").alias("delayed_count"),
        rounded_percent("delayed", "lines").alias("delay_rate_pct"),
    ).orderBy(desc("avg_delivery_days"), "ship_mode")


def state_sales(star: StarSchema) -> DataFrame:
    """Return sales and delivery performance per state, sorted by sales descending."""
    state_totals = aggregate_facts(
        join_dimensions(star, "state", "region"), "state", "region"
    )
    return state_totals.select(
        "state",
        "region",
        "orders",
        "customers",
        rounded("sales", 0).alias("total_sales"),
        rounded_ratio("days", "lines", 1).alias("avg_delivery_days"),
        rounded_percent("delayed", "lines").alias("delay_rate_pct"),
    ).orderBy(desc("total_sales"), "state", "region")


def ship_mode_by_segment(star: StarSchema) -> DataFrame:
    """Return the distribution of each segment's lines across ship modes. Here ``orders`` counts order lines."""
    segment_mode_totals = sales_by_attribute(
        star.fact_orders, star.dim_customers, "customer_id", "segment", "ship_mode"
    )
    return segment_mode_totals.select(
        "segment",
        "ship_mode",
        col("lines").alias("orders"),
        rounded("sales", 0).alias("sales"),
        _percent_of_total("lines", "segment").alias("pct_of_segment"),
    ).orderBy("segment", desc("orders"), "ship_mode")


def top_products(star: StarSchema, n: int = 10) -> DataFrame:
    """Return the top ``n`` products by rounded sales, breaking ties by product id ascending."""
    product_totals = totals_by_product(star).select(
        "product_id",
        "product_name",
        "category",
        "sub_category",
        col("lines").alias("times_ordered"),
        rounded("sales", 0).alias("total_sales"),
        rounded_ratio("sales", "lines", 0).alias("avg_unit_sale"),
    )
    return product_totals.orderBy(desc("total_sales"), "product_id").limit(n)


def quarterly_heatmap(star: StarSchema) -> DataFrame:
    """Return sales, orders and delay rate per region and quarter."""
    quarterly_totals = aggregate_facts(
        join_dimensions(star, "region"),
        "region",
        year("order_date").alias("yr"),
        quarter("order_date").alias("qtr"),
    )
    return quarterly_totals.select(
        "region",
        "yr",
        "qtr",
        rounded("sales", 0).alias("sales"),
        "orders",
        rounded_percent("delayed", "lines").alias("delay_pct"),
    ).orderBy("region", "yr", "qtr")


def executive_snapshot(facts: DataFrame) -> DataFrame:
    """Return the top-level KPIs across all facts as a single row."""
    return aggregate_facts(facts).select(
        rounded("sales", 0).alias("total_revenue"),
        col("orders").alias("total_orders"),
        col("customers").alias("total_customers"),
        rounded_ratio("sales", "orders", 2).alias("avg_order_value"),
        rounded_percent("delayed", "lines").alias("overall_delay_rate_pct"),
        col("first_order").alias("data_from"),
        col("last_order").alias("data_to"),
    )


def _top_group_by_sales(totals: DataFrame, group_column: str) -> DataFrame:
    group_sales = totals.groupBy(group_column).agg(
        rounded(F.sum("sales"), 0).alias("sales")
    )
    return group_sales.orderBy(desc("sales"), group_column).limit(1)


def best_region(star: StarSchema) -> DataFrame:
    """Return the region with the highest rounded sales."""
    return _top_group_by_sales(totals_by_customer(star), "region")


def best_sub_category(star: StarSchema) -> DataFrame:
    """Return the sub-category with the highest rounded sales."""
    return _top_group_by_sales(totals_by_product(star), "sub_category")


def best_customer(star: StarSchema) -> DataFrame:
    """Return the name and lifetime value (LTV) of the customer with the highest LTV.

    Customers are grouped by id, so those who share a name are not merged.
    """
    customer_totals = totals_by_customer(star).withColumn("ltv", rounded("sales", 2))
    return (
        customer_totals.orderBy(desc("ltv"), "customer_id")
        .limit(1)
        .select("customer_name", "ltv")
    )


def executive_summary(star: StarSchema) -> DataFrame:
    """Return the top-level KPIs and the top region, customer and sub-category as a single row."""
    summaries = [
        executive_snapshot(star.fact_orders),
        best_region(star).toDF("best_region", "best_region_sales"),
        best_customer(star).toDF("best_customer_name", "best_customer_ltv"),
        best_sub_category(star).toDF("best_sub_category", "best_sub_category_sales"),
    ]
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), summaries
    )
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))

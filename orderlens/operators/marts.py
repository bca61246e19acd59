"""Aggregate tables that dashboards read."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    struct,
    when,
)

from orderlens.functions.numbers import ratio, total
from orderlens.functions.rules import days_to_ship, is_late
from orderlens.operators.joins import join_lookup_tables
from orderlens.operators.star import join_dimensions
from orderlens.schema import StarSchema
from orderlens.session import materialize

REGIONAL_KEYS = ("region", "order_year", "order_quarter")
DAILY_KEYS = ("order_date", "ship_mode")


def regional_totals(lines: DataFrame) -> DataFrame:
    """Compute the counts and sums for ``kpi_regional``. They are additive across disjoint sets of orders."""
    return lines.groupBy(*REGIONAL_KEYS).agg(
        count("*").alias("line_count"),
        total("sales").alias("sales"),
        count_distinct("order_id").alias("order_count"),
        count(days_to_ship()).alias("shipped_count"),
        total(days_to_ship()).alias("delivery_days"),
        count_if(is_late()).alias("delayed_count"),
    )


def kpi_regional_from_totals(totals: DataFrame) -> DataFrame:
    """Build the regional mart from the output of ``regional_totals``."""
    return totals.filter(col("line_count") > 0).select(
        *REGIONAL_KEYS,
        col("sales").cast("double").alias("total_sales"),
        "order_count",
        ratio("delivery_days", "shipped_count").alias("avg_delivery_days"),
        "delayed_count",
    )


def kpi_regional(lines: DataFrame) -> DataFrame:
    """Aggregate sales, orders, mean delivery days and delayed lines by order line region, year and quarter."""
    return kpi_regional_from_totals(regional_totals(lines))


def kpi_category(lines: DataFrame) -> DataFrame:
    """Aggregate total sales, line count and mean sale by category, sub-category and year."""
    return lines.groupBy("category", "sub_category", "order_year").agg(
        total("sales").cast("double").alias("total_sales"),
        count("*").alias("line_items"),
        ratio(F.sum("sales"), count("sales")).alias("avg_sale"),
    )


def star_totals(star: StarSchema) -> DataFrame:
    """Aggregate line, sales and delivery totals by region and category, with the dimension row count of each."""
    grouped = join_dimensions(star, "region", "category").groupBy("region", "category")
    totals = grouped.agg(
        count("*").alias("line_count"),
        F.sum("sales").cast("double").alias("total_sales"),
        F.sum("delivery_days").alias("total_delivery_days"),
        F.sum("is_delayed").alias("delayed_count"),
    )
    customer_counts = star.dim_customers.groupBy("region").agg(
        count("*").alias("region_customers")
    )
    product_counts = star.dim_products.groupBy("category").agg(
        count("*").alias("category_products")
    )
    joined = totals.join(customer_counts, "region").join(product_counts, "category")
    return joined.select(*totals.columns, "region_customers", "category_products")


def daily_sales(facts: DataFrame) -> DataFrame:
    """Aggregate orders, lines, sales and delayed lines by order date and ship mode."""
    return facts.groupBy(*DAILY_KEYS).agg(
        count_distinct("order_id").alias("orders"),
        count("*").alias("line_count"),
        F.sum("sales").cast("double").alias("total_sales"),
        count_if(is_late()).alias("delayed_count"),
    )


def upsert_daily_sales(
    mart: DataFrame, facts: DataFrame, facts_to_refresh: DataFrame | None = None
) -> DataFrame:
    """Upsert the ``daily_sales`` mart from ``facts``; ``change`` is ``kept``, ``inserted`` or ``updated``.

    Only groups with a line count mismatch or with rows in ``facts_to_refresh`` are recomputed. A new line may
    belong to an order that is already counted, so each is recomputed from all its facts rather than incremented.
    """
    keys = list(DAILY_KEYS)
    counts = facts.groupBy(keys).count().join(mart, keys, "full")
    stale = counts.filter("count IS DISTINCT FROM line_count").select(keys)
    stale = materialize(
        (
            stale
            if facts_to_refresh is None
            else stale.union(facts_to_refresh.select(keys))
        ).distinct()
    )
    # This simple lower bound is pushed down to the scan, which skips files for older dates.
    recent_facts = facts.filter(
        col("order_date") >= stale.agg(F.min("order_date")).scalar()
    )
    candidates = join_lookup_tables(
        recent_facts, {"order_date": stale.select("order_date").distinct()}, "left_semi"
    )

    measures = struct(*mart.drop(*keys).columns)
    change = (
        when(isnull("before"), "inserted")
        .when(col("before") == measures, "kept")
        .otherwise("updated")
    )
    recomputed = (
        daily_sales(candidates)
        .join(stale, keys, "left_semi")
        .join(mart.select(*keys, measures.alias("before")), keys, "left")
        .select(*mart.columns, change.alias("change"))
    )
    return (
        mart.join(stale, keys, "left_anti")
        .withColumn("change", lit("kept"))
        .unionByName(recomputed)
    )

"""KPI drill-down reports for delivery delays, sales seasonality and revenue growth drivers."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    desc,
    first,
    inline,
    month,
    row_number,
    sort_array,
    struct,
    year,
)

from orderlens.functions.numbers import ratio
from orderlens.functions.rules import is_late
from orderlens.operators.kpis import aggregate_facts, sales_by_attribute
from orderlens.operators.star import join_dimensions
from orderlens.schema import StarSchema
from orderlens.session import materialize

DASHBOARD_FILTERS = ("yr", "region", "segment", "category")


def delay_hot_spots(star: StarSchema) -> DataFrame:
    """Aggregate delays by ship mode, region and sub-category, with ``lift`` over the ship mode's overall delay rate."""
    aggregated = aggregate_facts(
        join_dimensions(star, "region", "sub_category"),
        "ship_mode",
        "region",
        "sub_category",
    )
    ship_mode_window = Window.partitionBy("ship_mode")
    delay_rate = ratio("delayed", "lines")
    return aggregated.select(
        "ship_mode",
        "region",
        "sub_category",
        col("lines").alias("line_count"),
        col("delayed").alias("delayed_count"),
        delay_rate.alias("delay_rate"),
        ratio("delayed", F.sum("delayed").over(Window.partitionBy())).alias(
            "share_of_delays"
        ),
        ratio(
            delay_rate,
            ratio(
                F.sum("delayed").over(ship_mode_window),
                F.sum("lines").over(ship_mode_window),
            ),
        ).alias("lift"),
    )


def seasonality_profile(star: StarSchema) -> DataFrame:
    """Compute the seasonal index (sales relative to an average month) and peak-year count per category and month."""
    facts = star.fact_orders.withColumns(
        {"yr": year("order_date"), "month": month("order_date")}
    )
    monthly_sales = sales_by_attribute(
        facts, star.dim_products, "product_id", "category", "yr", "month"
    )
    rank_in_year = row_number().over(
        Window.partitionBy("category", "yr").orderBy(desc("sales"), "month")
    )
    seasonality = (
        monthly_sales.withColumn("is_peak", rank_in_year == 1)
        .groupBy("category", "month")
        .agg(F.sum("sales").alias("sales"), count_if("is_peak").alias("peak_years"))
    )
    return seasonality.select(
        "category",
        "month",
        col("sales").cast("double"),
        ratio(
            col("sales") * 12, F.sum("sales").over(Window.partitionBy("category"))
        ).alias("seasonal_index"),
        "peak_years",
    )


def revenue_growth_drivers(star: StarSchema) -> DataFrame:
    """Decompose each region's year-over-year sales change into order volume and order value effects."""
    yearly_totals = aggregate_facts(
        join_dimensions(star, "region"), "region", year("order_date").alias("yr")
    )
    previous_year_window = (
        Window.partitionBy("region").orderBy("yr").rangeBetween(-1, -1)
    )
    yearly_totals = yearly_totals.withColumns(
        {
            f"previous_{name}": first(name).over(previous_year_window)
            for name in ("sales", "orders")
        }
    )
    order_value = ratio("sales", "orders")
    previous_order_value = ratio("previous_sales", "previous_orders")
    return yearly_totals.select(
        "region",
        "yr",
        col("sales").cast("double"),
        "orders",
        order_value.alias("avg_order_value"),
        (col("sales") - col("previous_sales")).cast("double").alias("sales_change"),
        ((col("orders") - col("previous_orders")) * previous_order_value).alias(
            "volume_effect"
        ),
        ((order_value - previous_order_value) * col("orders")).alias("value_effect"),
    )


def dashboard_cube(star: StarSchema) -> DataFrame:
    """Compute exact KPIs for every combination of year, region, segment and category; null means "all".

    A plain cube with two distinct counts would replicate each fact row 48 times before the shuffle. Facts are
    pre-aggregated instead, so only the small aggregates are expanded to the 16 grouping sets.
    """
    facts = materialize(
        join_dimensions(star, "region", "segment", "category")
        .withColumns({"yr": year("order_date"), "late": is_late()})
        .select(*DASHBOARD_FILTERS, "order_id", "customer_id", "sales", "late")
    )
    additive_measures = (
        facts.groupBy(*DASHBOARD_FILTERS)
        .agg(
            count("*").alias("lines"),
            F.sum("sales").alias("sales"),
            count_if("late").alias("delayed"),
        )
        .cube(*DASHBOARD_FILTERS)
        .agg(*(F.sum(name).alias(name) for name in ("lines", "sales", "delayed")))
    )
    return (
        additive_measures.unionByName(
            _distinct_counts_per_level(facts, "order_id", "orders"),
            allowMissingColumns=True,
        )
        .unionByName(
            _distinct_counts_per_level(facts, "customer_id", "customers"),
            allowMissingColumns=True,
        )
        .groupBy(*DASHBOARD_FILTERS)
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("sales").cast("double").alias("total_sales"),
            F.sum("orders").alias("orders"),
            F.sum("customers").alias("customers"),
            ratio(F.sum("sales"), F.sum("orders")).alias("avg_order_value"),
            F.sum("delayed").alias("delayed_count"),
        )
    )


def _distinct_counts_per_level(
    facts: DataFrame, id_column: str, count_column: str
) -> DataFrame:
    """Return partial counts in ``count_column`` that sum to the distinct count of ``id_column`` per cube cell.

    Each ID maps to the set of finest-grain cells it appears in. That set is bounded by the size of the cube,
    regardless of how many fact rows the ID has. IDs with the same cell set contribute to the same cube cells,
    so each set is rolled up once, keyed by its minimum ID.
    """
    cell_sets = (
        facts.groupBy(id_column)
        .agg(sort_array(collect_set(struct(*DASHBOARD_FILTERS))).alias("cells"))
        .groupBy("cells")
        .agg(F.min(id_column).alias("footprint"), count("*").alias(count_column))
    )
    grouping_sets = [
        ["footprint", count_column, *dimensions]
        for size in range(len(DASHBOARD_FILTERS) + 1)
        for dimensions in combinations(DASHBOARD_FILTERS, size)
    ]
    cells = cell_sets.select("footprint", count_column, inline("cells"))
    return (
        cells.groupingSets(grouping_sets, *cells.columns)
        .count()
        .select(*DASHBOARD_FILTERS, count_column)
    )

"""Exploratory analysis of an export: the summary tables for the exploratory dashboard.

Inputs are typed order lines that have not been deduplicated. Results are rounded half to even.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    lag,
    least,
    lit,
    month,
    row_number,
    sequence,
    when,
)

from orderlens.functions.numbers import (
    HALF_EVEN,
    rounded,
    rounded_percent,
    rounded_ratio,
    total,
)
from orderlens.functions.rules import days_to_ship, is_late
from orderlens.operators.ranking import rank_top_n
from orderlens.session import create_local_table

DELAY_DIMENSIONS = ("ship_mode", "region", "category")

_ID_COLUMNS = {
    "orders": "order_id",
    "customers": "customer_id",
    "products": "product_id",
}


def line_totals(lines: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute partial aggregates by ``keys`` that can be rolled up into the dataset profile."""
    return lines.groupBy(*keys).agg(*_partial_aggregates())


def _partial_aggregates() -> list[Column]:
    return [
        count("*").alias("lines"),
        F.sum("sales").alias("sales"),
        count("sales").alias("priced_lines"),
        count_if(is_late()).alias("delayed_lines"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    ]


def count_distinct_ids_by_year(lines: DataFrame) -> DataFrame:
    """Count distinct ``orders``, ``customers`` and ``products`` per ``yr``, including the null year.
    The ``new_*`` columns count ids first seen in that year, so they sum to the overall distinct counts.
    """
    ids = lines.select(
        F.year("order_date").alias("yr"),
        *(col(column).alias(kind) for kind, column in _ID_COLUMNS.items()),
    )
    is_first_year = (
        row_number().over(Window.partitionBy("kind", "id").orderBy("yr")) == 1
    )
    yearly_ids = (
        ids.unpivot("yr", list(_ID_COLUMNS), "kind", "id")
        .dropna(subset="id")
        .distinct()
        .withColumn("new", is_first_year)
    )
    return yearly_ids.groupBy("yr").agg(
        *(count_if(col("kind") == kind).alias(kind) for kind in _ID_COLUMNS),
        *(
            count_if((col("kind") == kind) & col("new")).alias(f"new_{kind}")
            for kind in _ID_COLUMNS
        ),
    )


def _profile(totals: DataFrame) -> DataFrame:
    return totals.select(
        col("lines").alias("line_count"),
        "first_order",
        "last_order",
        *_ID_COLUMNS,
        rounded(coalesce("sales", lit(0)), 2, HALF_EVEN).alias("total_revenue"),
        rounded_ratio("sales", "priced_lines", 2, HALF_EVEN).alias("avg_order_line"),
        rounded_percent("delayed_lines", "lines", HALF_EVEN).alias("delay_rate_pct"),
    )


def dataset_profile(lines: DataFrame) -> DataFrame:
    """Return a one-row profile with the line count, date range, distinct id counts, revenue and delay rate."""
    distinct_counts = (
        count_distinct(column).alias(kind) for kind, column in _ID_COLUMNS.items()
    )
    return _profile(lines.agg(*_partial_aggregates(), *distinct_counts))


def profile_from_totals(totals: DataFrame, id_counts: DataFrame) -> DataFrame:
    """Build ``dataset_profile`` from ``line_totals`` at any grain and ``count_distinct_ids_by_year``."""
    grand_totals = totals.unionByName(id_counts, allowMissingColumns=True).agg(
        *(
            total(name).alias(name)
            for name in ("lines", "sales", "priced_lines", "delayed_lines")
        ),
        F.min("first_order").alias("first_order"),
        F.max("last_order").alias("last_order"),
        *(total(f"new_{kind}").alias(kind) for kind in _ID_COLUMNS),
    )
    return _profile(grand_totals)


def _with_yoy_growth(annual_totals: DataFrame) -> DataFrame:
    annual_totals = annual_totals.dropna(subset="yr").withColumn(
        "sales", HALF_EVEN("sales", 0)
    )
    annual_totals = annual_totals.withColumn(
        "previous", lag("sales").over(Window.orderBy("yr"))
    )
    growth = rounded_percent(col("sales") - col("previous"), "previous", HALF_EVEN)
    report = annual_totals.select(
        "yr",
        "orders",
        col("sales").cast("double"),
        "customers",
        growth.alias("yoy_pct"),
    )
    return report.orderBy("yr")


def annual_summary(lines: DataFrame) -> DataFrame:
    """Return annual orders, customers, sales in whole units and year-over-year growth of the rounded sales."""
    distinct_counts = (
        count_distinct(_ID_COLUMNS[kind]).alias(kind)
        for kind in ("orders", "customers")
    )
    return _with_yoy_growth(
        lines.groupBy(F.year("order_date").alias("yr")).agg(
            total("sales").alias("sales"), *distinct_counts
        )
    )


def annual_summary_from_totals(totals: DataFrame, id_counts: DataFrame) -> DataFrame:
    """Build ``annual_summary`` from ``line_totals`` with an ``order_date`` key and ``count_distinct_ids_by_year``."""
    annual_sales = totals.groupBy(F.year("order_date").alias("yr")).agg(
        total("sales").alias("sales")
    )
    return _with_yoy_growth(annual_sales.join(id_counts, "yr"))


def monthly_sales_for_year(lines: DataFrame, year: int) -> DataFrame:
    """Return monthly sales for ``year``. ``is_peak`` flags the month with the highest sales, the earliest if tied."""
    monthly_sales = (
        lines.filter(
            col("order_date").between(
                datetime.date(year, 1, 1), datetime.date(year, 12, 31)
            )
        )
        .groupBy(month("order_date").alias("month"))
        .agg(total("sales").alias("sales"))
    )
    is_peak = row_number().over(Window.orderBy(desc("sales"), "month")) == 1
    return monthly_sales.select(
        "month", col("sales").cast("double"), is_peak.alias("is_peak")
    ).orderBy("month")


def peak_month(lines: DataFrame, year: int) -> DataFrame:
    """Return the month with the highest sales in ``year`` and its sales total."""
    return monthly_sales_for_year(lines, year).filter("is_peak").drop("is_peak")


def _sum_sales_by(lines: DataFrame, column: str) -> DataFrame:
    return (
        lines.dropna(subset=[column]).groupBy(column).agg(total("sales").alias("sales"))
    )


def sales_by_region(lines: DataFrame) -> DataFrame:
    """Sum sales by each line's destination region, sorted by sales ascending."""
    return (
        _sum_sales_by(lines, "region")
        .select("region", col("sales").cast("double"))
        .orderBy("sales", "region")
    )


def category_share(lines: DataFrame) -> DataFrame:
    """Return each category's sales and its percentage of sales across all categories."""
    share = rounded_percent(
        "sales", F.sum("sales").over(Window.partitionBy()), HALF_EVEN
    )
    return _sum_sales_by(lines, "category").select(
        "category", col("sales").cast("double"), share.alias("share_pct")
    )


def top_sub_categories(lines: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` sub-categories by sales with their rank, breaking ties by name ascending."""
    ranked = rank_top_n(
        _sum_sales_by(lines, "sub_category"),
        [desc("sales"), "sub_category"],
        n,
        "sales_rank",
    )
    return ranked.withColumn("sales", col("sales").cast("double"))


def delivery_histogram(lines: DataFrame, bins: int = 8) -> DataFrame:
    """Count lines by delivery days in equal-width bins from the minimum to the maximum value.

    The last bin includes its upper edge and empty bins are kept. If all values are equal, the range has
    width 1 and is centered on that value.
    """
    return delivery_histogram_from_totals(
        lines.select(days_to_ship().alias("days"), lit(1).alias("lines")), bins
    )


def delivery_histogram_from_totals(totals: DataFrame, bins: int = 8) -> DataFrame:
    """Build ``delivery_histogram`` from pre-aggregated ``lines`` counts by ``days``."""
    global_window = Window.partitionBy()
    min_days = F.min("days").over(global_window)
    max_days = F.max("days").over(global_window)
    padding = when(min_days == max_days, 0.5).otherwise(0.0)
    # Aggregate to one row per days value first, so computing the range needs no second scan of the lines.
    counts_by_days = (
        totals.dropna(subset="days")
        .groupBy("days")
        .agg(F.sum("lines").alias("count"))
        .withColumns(
            {"start": min_days - padding, "span": max_days - min_days + 2 * padding}
        )
    )
    assigned_bin = least(
        floor((col("days") - col("start")) * bins / col("span")) + 1, lit(bins)
    )

    def get_bin_edge(index: Column) -> Column:
        return col("start") + col("span") * index / bins

    return (
        counts_by_days.withColumn("bin", explode(sequence(lit(1), lit(bins))))
        .groupBy(
            "bin",
            get_bin_edge(col("bin") - 1).alias("bin_start"),
            get_bin_edge(col("bin")).alias("bin_end"),
        )
        .agg(total(when(assigned_bin == col("bin"), col("count"))).alias("line_count"))
        .orderBy("bin")
    )


def delay_overview(
    counts: DataFrame, dimensions: Sequence[str] = DELAY_DIMENSIONS
) -> DataFrame:
    """Count delayed and on-time lines per dimension value, plus a grand total with dimension and value ``all``.

    ``counts`` holds the number of shipped ``lines`` grouped by the dimensions and ``is_delayed``.
    """
    total_lines = total("lines")
    delayed_lines = total(col("lines") * col("is_delayed"))
    # Add a placeholder so the report has a grand total row even when the input is empty.
    grand_total_row = create_local_table(
        counts.sparkSession, "dimension string, value string", [("all", "all")]
    )
    return (
        counts.withColumn("all", lit("all"))
        .unpivot(["is_delayed", "lines"], ["all", *dimensions], "dimension", "value")
        .dropna(subset=["value"])
        .unionByName(grand_total_row, allowMissingColumns=True)
        .groupBy("dimension", "value")
        .agg(
            total_lines.alias("total_lines"),
            delayed_lines.alias("delayed_lines"),
            (total_lines - delayed_lines).alias("on_time_lines"),
            rounded_percent(delayed_lines, total_lines, HALF_EVEN).alias(
                "delay_rate_pct"
            ),
        )
    )


def delay_rate_by(counts: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return the delay rate for each value of each dimension."""
    rates = delay_overview(counts, dimensions).filter(col("dimension") != "all")
    return rates.select("dimension", "value", "delay_rate_pct")


def delay_by_ship_mode(counts: DataFrame) -> DataFrame:
    """Return the delayed line count, shipped line count and delay rate per ship mode."""
    ship_mode_delays = delay_overview(counts, ["ship_mode"]).filter(
        col("dimension") != "all"
    )
    return ship_mode_delays.select(
        col("value").alias("ship_mode"),
        "delayed_lines",
        "total_lines",
        "delay_rate_pct",
    )

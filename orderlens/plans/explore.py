"""Exploratory reports on the raw export. Rows are not deduplicated, and region comes from the order line."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderlens.functions.dates import month_start
from orderlens.functions.rules import days_to_ship
from orderlens.operators import explore
from orderlens.operators.cleansing import shipped_lines, typed_lines
from orderlens.operators.features import line_counts
from orderlens.schema import DATE_COLUMNS
from orderlens.session import checkpointed, run_concurrently
from orderlens.sources.tables import resolve_output_folder, read_export, replace_tables

DEFAULT_YEAR = 2018


def _read_typed_lines(spark: SparkSession, source: str, *columns: str) -> DataFrame:
    return typed_lines(read_export(spark, source), *columns)


def _count_shipped_lines(
    spark: SparkSession, source: str, dimensions: Sequence[str]
) -> DataFrame:
    return line_counts(
        shipped_lines(read_export(spark, source), *dimensions), dimensions
    )


def dataset_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile the export: size, date range, distinct id counts, revenue and delay rate."""
    lines = _read_typed_lines(
        spark, source, *DATE_COLUMNS, "order_id", "customer_id", "product_id", "sales"
    )
    return explore.dataset_profile(lines)


def annual_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarize orders, sales, customers and growth by year."""
    return explore.annual_summary(
        _read_typed_lines(
            spark, source, "order_date", "order_id", "customer_id", "sales"
        )
    )


def monthly_sales_peak(
    spark: SparkSession, source: str, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return monthly sales for ``year``, with the peak month flagged."""
    return explore.monthly_sales_for_year(
        _read_typed_lines(spark, source, "order_date", "sales"), year
    )


def peak_month(
    spark: SparkSession, source: str, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the month with the highest sales in ``year``."""
    return explore.peak_month(
        _read_typed_lines(spark, source, "order_date", "sales"), year
    )


def sales_by_region(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate sales by each line's shipping region."""
    return explore.sales_by_region(_read_typed_lines(spark, source, "region", "sales"))


def category_share(spark: SparkSession, source: str) -> DataFrame:
    """Return each category's sales and share of the total."""
    return explore.category_share(_read_typed_lines(spark, source, "category", "sales"))


def top_sub_categories(spark: SparkSession, source: str, *, n: int = 10) -> DataFrame:
    """Return the top ``n`` sub-categories by sales."""
    return explore.top_sub_categories(
        _read_typed_lines(spark, source, "sub_category", "sales"), n
    )


def delivery_histogram(spark: SparkSession, source: str, *, bins: int = 8) -> DataFrame:
    """Compute a histogram of delivery days with equal-width bins."""
    return explore.delivery_histogram(
        _read_typed_lines(spark, source, *DATE_COLUMNS), bins
    )


def delay_overview(spark: SparkSession, source: str) -> DataFrame:
    """Count delayed and on-time lines overall and by ship mode, region and category."""
    return explore.delay_overview(
        _count_shipped_lines(spark, source, explore.DELAY_DIMENSIONS)
    )


def delay_by_ship_mode(spark: SparkSession, source: str) -> DataFrame:
    """Return the delayed line count and delay rate for each ship mode."""
    return explore.delay_by_ship_mode(
        _count_shipped_lines(spark, source, ["ship_mode"])
    )


def delay_rate_by(
    spark: SparkSession,
    source: str,
    *,
    dimensions: Sequence[str] = ("region", "category")
) -> DataFrame:
    """Compute the delay rate for each value of the given string columns (region and category by default)."""
    return explore.delay_rate_by(
        _count_shipped_lines(spark, source, dimensions), dimensions
    )


def eda_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    year: int = DEFAULT_YEAR
) -> DataFrame:
    """Write the tables for the exploratory dashboard and return the dataset profile.

    The export is scanned twice: once to build a small aggregate table and once to count distinct ids.
    """
    raw = read_export(spark, source)
    month = month_start("order_date").alias("order_date")
    days = days_to_ship().alias("days")
    summaries = (
        explore.line_totals(
            typed_lines(raw), month, days, "region", "category", "sub_category"
        ),
        explore.count_distinct_ids_by_year(typed_lines(raw.drop("ship_date"))),
    )
    totals, distinct_counts = run_concurrently(
        spark, (partial(checkpointed, summary) for summary in summaries)
    )
    tables = {
        "dataset_profile": explore.profile_from_totals(totals, distinct_counts),
        "annual_summary": explore.annual_summary_from_totals(totals, distinct_counts),
        "monthly_sales_peak": explore.monthly_sales_for_year(totals, year),
        "delivery_histogram": explore.delivery_histogram_from_totals(totals),
        "sales_by_region": explore.sales_by_region(totals),
        "category_share": explore.category_share(totals),
        "top_sub_categories": explore.top_sub_categories(totals),
    }
    return replace_tables(spark, tables, resolve_output_folder(spark, source, output))[
        "dataset_profile"
    ]

"""Compute and reconcile totals across the five dashboard pages."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    date_format,
    explode,
    lit,
    struct,
    year,
)

from orderlens.errors import DataQualityError
from orderlens.functions.numbers import total
from orderlens.operators.joins import join_lookup_tables
from orderlens.operators.rfm import CUSTOMER_KEYS

PAGES = ("executive", "regional", "product", "customers", "forecast")

_MONTH = "yyyy-MM"


def _count_and_sales_aggs() -> tuple[Column, Column]:
    return F.count("*").alias("line_count"), F.sum("sales").alias("sales")


def _order_counts(items: DataFrame, pages: list[str]) -> DataFrame:
    """Count distinct orders per item. Each order is shuffled as one row holding its items for all ``pages``."""
    # Wrap items in a struct to preserve nulls, which collect_set would drop.
    item_sets = (collect_set(struct(page))[page].alias(page) for page in pages)
    return (
        items.dropna(subset=["order_id"])
        .groupBy("order_id")
        .agg(*item_sets)
        .unpivot([], pages, "page", "items")
        .select("page", explode("items").alias("item"))
        .groupBy("page", "item")
        .agg(F.count("*").alias("orders"))
    )


def _segment_totals(lines: DataFrame, segments: DataFrame) -> DataFrame:
    """Aggregate totals by segment for the customers page.

    Only this page needs a join, so computing it separately keeps the other pages' items out of that shuffle.
    """
    customer_key = struct(*CUSTOMER_KEYS).alias("_customer")
    segment_lookup = segments.select(customer_key, col("segment").alias("item"))
    return (
        join_lookup_tables(
            lines.select(customer_key, "order_id", "sales"),
            {"_customer": segment_lookup},
            "left",
        )
        .groupBy("item")
        .agg(*_count_and_sales_aggs(), count_distinct("order_id").alias("orders"))
        .withColumn("page", lit("customers"))
    )


def page_totals(
    lines: DataFrame, segments: DataFrame, forecast: DataFrame
) -> DataFrame:
    """Compute line counts, order counts and exact sales per ``page`` and ``item``, plus ``yhat`` for forecast months.

    Items are years, regions, sub-categories, customer ``segments`` and months. Null is treated as its own item.
    """
    items = lines.select(
        "order_id",
        "sales",
        year("order_date").cast("string").alias("executive"),
        col("region").alias("regional"),
        col("sub_category").alias("product"),
        date_format("order_date", _MONTH).alias("forecast"),
    )
    pages = items.drop("order_id", "sales").columns
    item_totals = (
        items.unpivot("sales", pages, "page", "item")
        .groupBy("page", "item")
        .agg(*_count_and_sales_aggs())
    )
    predictions = forecast.select(
        lit("forecast").alias("page"), date_format("ds", _MONTH).alias("item"), "yhat"
    )
    partial_results = [
        item_totals,
        _order_counts(items, pages),
        _segment_totals(lines, segments),
        predictions,
    ]
    return (
        reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), partial_results
        )
        .groupBy("page", "item")
        .agg(
            *(total(name).alias(name) for name in ("line_count", "orders", "sales")),
            F.max("yhat").alias("yhat"),
        )
    )


def reconcile_totals(totals: DataFrame, lines: DataFrame) -> None:
    """Raise ``DataQualityError`` unless each page in ``page_totals`` matches the row count and sales of ``lines``."""
    expected = tuple(lines.agg(F.count("*"), total("sales")).first())
    page_sums = (
        totals.groupBy("page").agg(F.sum("line_count"), F.sum("sales")).collect()
    )
    actual = dict.fromkeys(PAGES, (0, 0)) | {
        page: (count, sales) for page, count, sales in page_sums
    }
    if mismatches := {
        page: metrics for page, metrics in actual.items() if metrics != expected
    }:
        raise DataQualityError(
            f"pages disagree with the lines and sales {expected}: {mismatches}"
        )

"""Sketch-based estimates for datasets too large to aggregate exactly on every refresh."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import sketches
from orderlens.operators.cleansing import typed_lines
from orderlens.sources.tables import read_export, read_facts


def approx_distinct_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct order, customer and product counts by month, by year and overall."""
    return sketches.approx_distinct_kpis(read_facts(spark, source))


def approx_rfm_quintiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the quintile boundaries of customer recency, frequency and monetary value."""
    return sketches.approx_rfm_quintiles(read_facts(spark, source))


def approx_frequent_products(spark: SparkSession, source: str) -> DataFrame:
    """Return the most frequently ordered products in the export, with approximate line counts."""
    return sketches.approx_frequent_products(
        typed_lines(read_export(spark, source), "product_id")
    )

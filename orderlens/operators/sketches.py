"""Approximate aggregates from fixed-size sketches, for datasets too large to count exactly on every refresh."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    date_format,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    transform,
    unix_date,
)

from orderlens.functions.dates import month_start
from orderlens.operators.kpis import aggregate_facts

_DISTINCT_ID_COLUMNS = {
    "orders": "order_id",
    "customers": "customer_id",
    "products": "product_id",
}
_QUINTILE_PERCENTS = (20, 40, 60, 80)


def approx_distinct_kpis(facts: DataFrame, precision: int = 15) -> DataFrame:
    """Compute exact line counts and sales, and approximate distinct counts, per month, per year and for ``all``.

    HyperLogLog sketches are built once per month, then merged for the yearly and overall estimates.
    Each has ``2 ** precision`` registers, which by default gives a standard error of 0.6%.
    """
    monthly_sketches = facts.groupBy(month_start("order_date").alias("month")).agg(
        count("*").alias("lines"),
        F.sum("sales").alias("sales"),
        *(
            hll_sketch_agg(column, precision).alias(name)
            for name, column in _DISTINCT_ID_COLUMNS.items()
        ),
    )
    periods = array(
        date_format("month", "yyyy-MM"), date_format("month", "yyyy"), lit("all")
    )
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("sales").cast("double").alias("total_sales"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in _DISTINCT_ID_COLUMNS
            ),
        )
    )


def approx_rfm_quintiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate the quintile edges of customer RFM metrics, with a relative rank error of at most ``1 / accuracy``."""

    def estimate_quintiles(metric: Column) -> Column:
        return percentile_approx(
            metric.cast("double"), [p / 100 for p in _QUINTILE_PERCENTS], accuracy
        )

    # Sketch recency as the negated last order day and add the snapshot day afterwards, to avoid a second pass.
    last_order_day = unix_date("last_order")
    quintiles = aggregate_facts(facts, "customer_id").agg(
        count("*").alias("customers"),
        (F.max(last_order_day) + 1).alias("snapshot_day"),
        estimate_quintiles(-last_order_day).alias("recency"),
        estimate_quintiles(col("orders")).alias("frequency"),
        estimate_quintiles(col("sales")).alias("monetary"),
    )
    return (
        quintiles.withColumn(
            "recency", transform("recency", lambda edge: edge + col("snapshot_day"))
        )
        .unpivot("customers", ["recency", "frequency", "monetary"], "metric", "edges")
        .select("metric", "customers", posexplode("edges").alias("index", "edge"))
        .select(
            "metric",
            get(lit(list(_QUINTILE_PERCENTS)), "index").alias("percentile"),
            "customers",
            "edge",
        )
    )


def approx_frequent_products(lines: DataFrame, min_share: float = 0.0025) -> DataFrame:
    """Return the products estimated to have at least ``min_share`` of all lines, with approximate line counts.

    The frequent-items sketch is sized to keep the estimation error below a tenth of ``min_share``.
    """
    max_items = math.ceil(1 / min_share)
    top_k = call_function(
        "approx_top_k", col("product_id"), lit(2 * max_items), lit(30 * max_items)
    )
    return (
        lines.dropna(subset=["product_id"])
        .agg(count("*").alias("lines"), top_k.alias("top"))
        .select("lines", inline("top").alias("product_id", "times_ordered"))
        .filter(col("times_ordered") >= col("lines") * min_share)
        .drop("lines")
    )

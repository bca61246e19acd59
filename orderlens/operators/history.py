"""SCD Type 2 customer dimension: one version per run of consecutive order dates with unchanged attributes.

Lines are first aggregated to one row per customer and day, so window partitions are bounded by the number of dates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lead, struct

from orderlens.operators.joins import join_lookup_tables
from orderlens.schema import CUSTOMER_ATTRIBUTES


def daily_customer_snapshots(lines: DataFrame) -> DataFrame:
    """Return the ``attributes``, ``version``, line count and sales per customer and order date.

    Attributes come from the line with the lowest ``row_id`` on that date.
    """
    snapshots = lines.groupBy("customer_id", "order_date").agg(
        F.min(struct("row_id", *CUSTOMER_ATTRIBUTES))
        .dropFields("row_id")
        .alias("attributes"),
        count("*").alias("line_count"),
        F.sum("sales").alias("sales"),
    )
    window = Window.partitionBy("customer_id").orderBy("order_date")
    snapshots = snapshots.withColumn(
        "changed", ~lag("attributes").over(window).eqNullSafe(col("attributes"))
    )
    return snapshots.withColumn(
        "version", count_if("changed").over(window).cast("int")
    ).drop("changed")


def customer_versions(snapshots: DataFrame) -> DataFrame:
    """Aggregate ``daily_customer_snapshots`` to one row per customer version.

    ``valid_to`` is the next version's ``valid_from``, or null for the current version.
    """
    versions = snapshots.groupBy("customer_id", "version", "attributes").agg(
        F.min("order_date").alias("valid_from"),
        F.sum("line_count").alias("line_count"),
        F.sum("sales").cast("double").alias("total_sales"),
    )
    valid_to = (
        lead("valid_from")
        .over(Window.partitionBy("customer_id").orderBy("version"))
        .alias("valid_to")
    )
    return versions.select(
        "customer_id",
        "version",
        "attributes.*",
        "valid_from",
        valid_to,
        "line_count",
        "total_sales",
    )


def with_customer_version(lines: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add the customer ``version`` that was valid on each line's order date.

    Every customer order date has a snapshot, so an equi-join is sufficient.
    """
    join_key = struct("customer_id", "order_date").alias("_day")
    return join_lookup_tables(
        lines.select("*", join_key),
        {"_day": snapshots.select(join_key, "version")},
        "left",
    ).drop("_day")

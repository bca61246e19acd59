"""Running metrics over the raw order stream. Duplicate rows are included in the aggregates."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, max_by, struct
from pyspark.sql.streaming import DataStreamWriter

from orderlens.functions.dates import month_start, week_start
from orderlens.functions.numbers import percent, ratio, total
from orderlens.functions.rules import churn_status
from orderlens.operators.cleansing import dated_lines, shipped_lines
from orderlens.operators.joins import join_lookup_tables
from orderlens.sources.versions import Versions
from orderlens.streaming.runner import checkpointed_writer
from orderlens.streaming.sinks import ChangeLog, add_to_totals

_ACTIVITY = "customer_id string, first_order date, last_order date, frequency long, monetary double"
_WEEKLY_DELAYS = (
    "week_start date, ship_mode string, line_count long, delayed_count long, "
    "delay_rate_pct double, avg_delivery_days double"
)
_STAR_SALES = "order_month date, segment string, category string, line_count long, total_sales decimal(22,4)"


def _deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream.

    Streaming deduplication has no map-side step and would send all copies of a hot row to one task,
    so each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()


def _latest_activity(updates: DataFrame) -> DataFrame:
    metrics = struct(*updates.drop("customer_id").columns)
    return (
        updates.groupBy("customer_id")
        .agg(max_by(metrics, "batch").alias("last"))
        .select("customer_id", "last.*")
    )


def _activity_log(spark: SparkSession, output: str) -> ChangeLog:
    return ChangeLog(spark, f"{output}/customer_activity", _ACTIVITY, _latest_activity)


def customer_activity_writer(raw_df: DataFrame, output: str) -> DataStreamWriter:
    """Track first and last order date, distinct order count and spend per customer, logging each batch's updates.

    State has one small entry per customer and one per order, so entry size does not grow with a customer's orders.
    """
    lines = dated_lines(raw_df, "customer_id", "order_id", "sales").dropna(
        subset=["customer_id"]
    )
    new_orders = _deduplicate_stream(
        lines.select("customer_id", col("order_id").alias("new_order")).dropna()
    )
    activity = (
        lines.unionByName(new_orders, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
            count("new_order").alias("frequency"),
            total("sales").cast("double").alias("monetary"),
        )
    )
    return checkpointed_writer(activity, output, "update").foreachBatch(
        _activity_log(raw_df.sparkSession, output).append
    )


def read_customer_activity(spark: SparkSession, output: str) -> DataFrame:
    """Read each customer's current metrics, with recency and churn status as of the day after the latest order."""
    customers = _latest_activity(_activity_log(spark, output).read()).drop("batch")
    recency = datediff(customers.agg(F.max("last_order")).scalar(), "last_order") + 1
    return customers.withColumn("recency", recency).withColumn(
        "churn_status", churn_status(col("recency"))
    )


def weekly_delay_writer(raw_df: DataFrame, output: str) -> DataStreamWriter:
    """Publish the delay rate and mean delivery days by order week and ship mode after every batch."""
    weekly_delays = (
        shipped_lines(raw_df, "ship_mode")
        .groupBy(week_start("order_date").alias("week_start"), "ship_mode")
        .agg(
            count("*").alias("line_count"),
            F.sum("is_delayed").alias("delayed_count"),
            percent(F.sum("is_delayed"), count("*")).alias("delay_rate_pct"),
            ratio(F.sum("delivery_days"), count("*")).alias("avg_delivery_days"),
        )
    )
    table = Versions(raw_df.sparkSession, f"{output}/weekly_delays")
    return checkpointed_writer(weekly_delays, output, "complete").foreachBatch(
        table.write
    )


def read_weekly_delays(spark: SparkSession, output: str) -> DataFrame:
    """Read the weekly delay metrics as of the last completed batch."""
    return Versions(spark, f"{output}/weekly_delays").read(_WEEKLY_DELAYS)


def star_sales_writer(
    raw_df: DataFrame, customers: DataFrame, products: DataFrame, output: str
) -> DataStreamWriter:
    """Maintain monthly line counts and sales by the dimensions' segment and category (null for unmatched ids)."""
    dimensions = {
        "customer_id": customers.select("customer_id", "segment"),
        "product_id": products.select("product_id", "category"),
    }
    group_keys = ("order_month", "segment", "category")

    # Joining per micro-batch lets large dimensions be salted, which a stream-static join cannot do.
    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = (
            join_lookup_tables(
                dated_lines(batch_df, *dimensions, "sales"), dimensions, "left"
            )
            .withColumn("order_month", month_start("order_date"))
            .groupBy(*group_keys)
            .agg(count("*").alias("line_count"), total("sales").alias("total_sales"))
        )
        add_to_totals(batch_totals, batch_id, f"{output}/star_sales", group_keys)

    return checkpointed_writer(raw_df, output).foreachBatch(update_totals)


def read_star_sales(spark: SparkSession, output: str) -> DataFrame:
    """Read monthly sales by segment and category as of the last completed batch."""
    totals = Versions(spark, f"{output}/star_sales").read(_STAR_SALES)
    return totals.withColumn("total_sales", col("total_sales").cast("double"))

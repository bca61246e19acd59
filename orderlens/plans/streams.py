"""Streaming jobs in catch-up mode: each processes the files added since its last run, then stops.

Each job checkpoints to its output folder, so jobs must not share a folder.
"""

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators.cleansing import with_delivery
from orderlens.schema import FACT_ATTRIBUTES
from orderlens.sources.tables import resolve_output_folder, read_star, read_table
from orderlens.streaming import ingest, monitors, order_lines, scoring
from orderlens.streaming.runner import read_table_stream, run_until_caught_up


def _read_order_stream(spark: SparkSession, source: str) -> DataFrame:
    return read_table_stream(spark, source, "raw_order_lines")


def stream_csv_ingest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stage incoming CSV lines, quarantine malformed ones, and return both counts by arrival date."""
    output = resolve_output_folder(spark, source, output)
    run_until_caught_up(
        spark,
        ingest.csv_ingest_writer(
            read_table_stream(spark, source, "order_csv_lines"), output
        ),
    )
    return ingest.read_ingest_summary(spark, output)


def stream_order_lines_upsert(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert cleaned order lines by line id and return the table as fact rows."""
    output = resolve_output_folder(spark, source, output)
    run_until_caught_up(
        spark, order_lines.order_lines_writer(_read_order_stream(spark, source), output)
    )
    return with_delivery(
        order_lines.read_order_lines(spark, output).select("row_id", *FACT_ATTRIBUTES)
    )


def stream_kpi_regional(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Incrementally update and return the regional KPI mart."""
    output = resolve_output_folder(spark, source, output)
    run_until_caught_up(
        spark,
        order_lines.kpi_regional_writer(_read_order_stream(spark, source), output),
    )
    return order_lines.read_kpi_regional(spark, output)


def stream_customer_activity(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Update and return each customer's recency, frequency, monetary value and churn status."""
    output = resolve_output_folder(spark, source, output)
    run_until_caught_up(
        spark,
        monitors.customer_activity_writer(_read_order_stream(spark, source), output),
    )
    return monitors.read_customer_activity(spark, output)


def stream_weekly_delay_rate(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Update and return the weekly delay rate for each ship mode."""
    output = resolve_output_folder(spark, source, output)
    run_until_caught_up(
        spark, monitors.weekly_delay_writer(_read_order_stream(spark, source), output)
    )
    return monitors.read_weekly_delays(spark, output)


def stream_star_sales(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Update and return monthly sales by segment and category, as defined in the warehouse dimensions."""
    output = resolve_output_folder(spark, source, output)
    customers = read_table(spark, source, "dim_customers")
    products = read_table(spark, source, "dim_products")
    run_until_caught_up(
        spark,
        monitors.star_sales_writer(
            _read_order_stream(spark, source), customers, products, output
        ),
    )
    return monitors.read_star_sales(spark, output)


def stream_delay_scoring(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Score incoming lines with a delay model trained on the warehouse, and return all scored lines."""
    output = resolve_output_folder(spark, source, output)
    model = scoring.load_or_fit_risk_model(read_star(spark, source), output)
    run_until_caught_up(
        spark,
        scoring.delay_scoring_writer(_read_order_stream(spark, source), model, output),
    )
    return scoring.read_scored_lines(spark, output)

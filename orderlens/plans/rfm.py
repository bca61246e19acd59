"""RFM segmentation of the customers in an export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderlens.operators import rfm
from orderlens.operators.cleansing import dated_lines
from orderlens.session import in_background
from orderlens.sources.csv_files import csv_sink
from orderlens.sources.tables import resolve_output_folder, read_export, replace_tables


def _read_dated_lines(
    spark: SparkSession, source: str, *extra_columns: str
) -> DataFrame:
    return dated_lines(
        read_export(spark, source),
        *rfm.CUSTOMER_KEYS,
        "order_id",
        "sales",
        *extra_columns
    )


def _compute_segments(spark: SparkSession, source: str) -> DataFrame:
    return rfm.rfm_segments(_read_dated_lines(spark, source))


def _cast_monetary_to_double(customers: DataFrame) -> DataFrame:
    return customers.withColumn("monetary", col("monetary").cast("double"))


def rfm_segmentation(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Score and segment customers, export them as CSV, and write the summary, priority list and chart tables."""
    output = resolve_output_folder(spark, source, output)
    segments = _compute_segments(spark, source)
    tables = {
        "rfm_segment_summary": rfm.rfm_summary(segments),
        "rfm_priority_lists": rfm.priority_lists(segments),
        "rfm_scatter": rfm.rfm_scatter(segments),
    }
    customers = _cast_monetary_to_double(segments)
    with in_background(spark) as submit:
        submit(csv_sink, customers, output, "customers_csv")
        replace_tables(spark, tables, output)
    return customers


def rfm_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Return recency, frequency and monetary value for each customer."""
    return _cast_monetary_to_double(rfm.rfm_metrics(_read_dated_lines(spark, source)))


def rfm_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return the three RFM quintile scores and their sum for each customer."""
    return _cast_monetary_to_double(rfm.rfm_scores(_read_dated_lines(spark, source)))


def rfm_segment_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return the customer count, average RFM metrics and revenue share for each segment."""
    return rfm.rfm_summary(_compute_segments(spark, source))


def segment_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Return the customer count and revenue per segment for the bar and pie charts."""
    return rfm.segment_distribution(_compute_segments(spark, source))


def top_champions(spark: SparkSession, source: str, *, n: int = 10) -> DataFrame:
    """Return the top ``n`` Champions by monetary value, for reward campaigns."""
    return rfm.top_champions(_compute_segments(spark, source), n)


def top_at_risk(spark: SparkSession, source: str, *, n: int = 10) -> DataFrame:
    """Return the top ``n`` At Risk customers by monetary value, for win-back campaigns."""
    return rfm.top_at_risk(_compute_segments(spark, source), n)


def rfm_priority_lists(spark: SparkSession, source: str, *, n: int = 10) -> DataFrame:
    """Return the top ``n`` Champions and top ``n`` At Risk customers by monetary value in one table."""
    return rfm.priority_lists(_compute_segments(spark, source), n)


def rfm_scatter(spark: SparkSession, source: str) -> DataFrame:
    """Return one data point per customer for the recency-frequency bubble chart."""
    return rfm.rfm_scatter(_compute_segments(spark, source))


def rfm_segment_migration(spark: SparkSession, source: str) -> DataFrame:
    """Summarize customer migration between segments since the end of the previous year."""
    return rfm.segment_migration(_read_dated_lines(spark, source))


def rfm_delay_exposure(spark: SparkSession, source: str) -> DataFrame:
    """Summarize delivery delays per segment to help target retention efforts."""
    return rfm.delay_exposure(_read_dated_lines(spark, source, "ship_date"))

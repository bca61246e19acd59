"""Run individual cleansing steps of the daily refresh to inspect their effect on an export."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.functions import rules
from orderlens.operators import cleansing
from orderlens.schema import DATE_COLUMNS
from orderlens.sources.tables import read_export


def _read_typed_lines(spark: SparkSession, source: str, *columns: str) -> DataFrame:
    return cleansing.typed_lines(read_export(spark, source), "row_id", *columns)


def trim_strings(spark: SparkSession, source: str) -> DataFrame:
    """Trim leading and trailing whitespace from all string columns in the export."""
    return cleansing.trim_strings(read_export(spark, source))


def blank_to_null(spark: SparkSession, source: str) -> DataFrame:
    """Replace empty strings in the export with null."""
    return cleansing.blank_to_null(read_export(spark, source))


def fill_postal_code(
    spark: SparkSession, source: str, *, default: str = rules.UNKNOWN_POSTAL_CODE
) -> DataFrame:
    """Return each row's postal code, filling missing values with ``default``."""
    return cleansing.fill_postal_code(
        _read_typed_lines(spark, source, "postal_code"), default
    )


def dedup_rows(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate raw rows by ``row_id``, dropping null ids and keeping the first row in sort order."""
    return cleansing.dedup_rows(read_export(spark, source).dropna(subset=["row_id"]))


def normalize_segment(spark: SparkSession, source: str) -> DataFrame:
    """Convert each row's segment to title case."""
    return cleansing.normalize_segment(_read_typed_lines(spark, source, "segment"))


def parse_dates(spark: SparkSession, source: str) -> DataFrame:
    """Parse the order and ship dates, returning null for invalid values."""
    return _read_typed_lines(spark, source, *DATE_COLUMNS)


def delivery_days(spark: SparkSession, source: str) -> DataFrame:
    """Return each row's order and ship dates and the number of days between them."""
    return cleansing.delivery_days(parse_dates(spark, source))


def delay_flag(
    spark: SparkSession, source: str, *, threshold: int = rules.ON_TIME_DAYS
) -> DataFrame:
    """Return each row's order and ship dates with a flag for late shipment."""
    return cleansing.delay_flag(parse_dates(spark, source), threshold)


def calendar_parts(spark: SparkSession, source: str) -> DataFrame:
    """Return each row's order date with its year, month and quarter."""
    return cleansing.calendar_parts(_read_typed_lines(spark, source, "order_date"))


def revenue_band(
    spark: SparkSession,
    source: str,
    *,
    medium: int = rules.MEDIUM_REVENUE,
    high: int = rules.HIGH_REVENUE
) -> DataFrame:
    """Return each row's sales and revenue band."""
    return cleansing.revenue_band(
        _read_typed_lines(spark, source, "sales"), medium, high
    )


def rejected_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return the raw rows that the refresh would quarantine, with their rejection reasons."""
    return cleansing.rejected_lines(read_export(spark, source))

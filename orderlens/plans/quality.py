"""Data quality checks for an export and the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import quality
from orderlens.operators.cleansing import loadable_lines, normalize_segment, typed_lines
from orderlens.operators.star import canonical_ids
from orderlens.schema import CUSTOMER_ATTRIBUTES, PRODUCT_ATTRIBUTES
from orderlens.sources.tables import read_export, read_facts, read_star, read_table


def cleansing_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows that cleansing modifies, rejects and deduplicates, to reconcile input and output row counts."""
    return quality.cleansing_audit(read_export(spark, source))


def check_columns(spark: SparkSession, source: str) -> DataFrame:
    """Count violations of the warehouse's not-null, maximum length and date constraints per export column."""
    return quality.check_columns(read_export(spark, source))


def check_primary_key(spark: SparkSession, source: str) -> DataFrame:
    """Report null and duplicate row IDs in the export, distinguishing exact duplicates from conflicting versions."""
    return quality.check_primary_key(read_export(spark, source), "row_id")


def check_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    """Report orphaned fact rows whose customer or product is missing from its dimension."""
    return quality.check_foreign_keys(read_star(spark, source))


def table_row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return the row count of each warehouse table."""
    return quality.table_row_counts(read_star(spark, source)._asdict())


def fact_sanity(spark: SparkSession, source: str) -> DataFrame:
    """Return control totals for the fact table."""
    return quality.fact_sanity(read_facts(spark, source))


def warehouse_sanity(spark: SparkSession, source: str) -> DataFrame:
    """Return the warehouse's row counts and control totals in one row."""
    return quality.warehouse_sanity(read_star(spark, source))


def customer_ids_caseless(spark: SparkSession, source: str) -> DataFrame:
    """Group the export's customer IDs as a case- and accent-insensitive database collation would."""
    return canonical_ids(
        typed_lines(read_export(spark, source), "row_id", "customer_id", "sales"),
        "customer_id",
    )


def dimension_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Report customers and products with conflicting attribute values in the export."""
    raw = read_export(spark, source)
    lines = typed_lines(
        raw, "customer_id", *CUSTOMER_ATTRIBUTES, "product_id", *PRODUCT_ATTRIBUTES
    )
    return quality.dimension_conflicts(normalize_segment(lines))


def region_attribution_gap(spark: SparkSession, source: str) -> DataFrame:
    """Measure the revenue that changes region when order lines are attributed using the customer dimension."""
    lines = typed_lines(read_export(spark, source), "customer_id", "region", "sales")
    return quality.region_attribution_gap(
        lines, read_table(spark, source, "dim_customers")
    )


def load_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile the export with the fact table before a load, counting new, missing, unchanged and changed rows."""
    return quality.load_reconciliation(
        loadable_lines(read_export(spark, source)), read_facts(spark, source)
    )

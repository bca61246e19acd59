"""Data-quality reports. Parquet enforces no constraints, so the warehouse's rules are checked here."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    initcap,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    raise_error,
    row_number,
    struct,
    when,
    xxhash64,
)

from orderlens.errors import DataQualityError
from orderlens.functions.dates import parse_day_first_date
from orderlens.functions.numbers import percent, total
from orderlens.operators.cleansing import (
    blank_to_null,
    parse_dates,
    text_columns,
    trim_strings,
)
from orderlens.operators.joins import join_lookup_tables
from orderlens.schema import (
    CUSTOMER_ATTRIBUTES,
    DATE_COLUMNS,
    FACT_ATTRIBUTES,
    KEY_COLUMNS,
    MAX_WIDTHS,
    NOT_NULL_COLUMNS,
    PRIMARY_KEYS,
    PRODUCT_ATTRIBUTES,
    StarSchema,
)
from orderlens.session import create_local_table

RECONCILIATION_STATUSES = ("export_only", "warehouse_only", "same", "changed")


def require_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a lazy check that fails any action on a null in ``columns``, before a write can commit."""
    return df.withColumns(
        {
            name: coalesce(name, raise_error(lit(f"key column {name} holds a null")))
            for name in columns
        }
    )


def cleansing_audit(raw: DataFrame) -> DataFrame:
    """Return a one-row summary of what cleansing changes, rejects and removes. The counts can overlap."""
    string_cols = text_columns(raw)
    flagged = (
        trim_strings(raw.withColumn("untrimmed", struct(*string_cols)))
        .withColumn(
            "padded",
            reduce(or_, (col(name) != col("untrimmed")[name] for name in string_cols)),
        )
        .transform(blank_to_null)
        .withColumns({f"has_{name}": isnotnull(name) for name in DATE_COLUMNS})
        .transform(parse_dates)
    )
    is_rejected = reduce(or_, map(isnull, KEY_COLUMNS))
    rows_out = count_distinct(when(~is_rejected, col("row_id")))
    return flagged.agg(
        F.count("*").alias("rows_in"),
        count_if("padded").alias("rows_trimmed"),
        count_if(isnull("postal_code")).alias("postal_filled"),
        count_if(col("segment") != initcap("segment")).alias("segment_recased"),
        *(
            count_if(col(f"has_{name}") & isnull(name)).alias(f"bad_{name}s")
            for name in DATE_COLUMNS
        ),
        count_if(col("ship_date") < col("order_date")).alias("shipped_before_order"),
        count_if(is_rejected).alias("rows_rejected"),
        (F.count("*") - count_if(is_rejected) - rows_out).alias("rows_repeated"),
        rows_out.alias("rows_out"),
    )


def check_columns(
    raw: DataFrame,
    max_widths: Mapping[str, int] = MAX_WIDTHS,
    not_null_cols: Sequence[str] = NOT_NULL_COLUMNS,
    date_cols: Sequence[str] = DATE_COLUMNS,
) -> DataFrame:
    """Count nulls, over-length values, invalid dates and total rule violations per column, after trimming."""

    def build_column_stats(name: str) -> Column:
        zero = lit(0).cast("long")
        null_count = F.count("*") - F.count(name)
        too_long_count = (
            count_if(length(name) > max_widths[name]) if name in max_widths else zero
        )
        bad_date_count = (
            F.count(name) - F.count(parse_day_first_date(name))
            if name in date_cols
            else zero
        )
        return struct(
            lit(name).alias("column_name"),
            lit(max_widths.get(name)).cast("int").alias("max_width"),
            null_count.alias("null_count"),
            too_long_count.alias("too_long_count"),
            bad_date_count.alias("bad_date_count"),
            (
                (null_count if name in not_null_cols else zero)
                + too_long_count
                + bad_date_count
            ).alias("violations"),
        )

    report = array(*map(build_column_stats, raw.columns)).alias("report")
    return blank_to_null(trim_strings(raw)).agg(report).select(inline("report"))


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Return null or duplicate keys with their row count, distinct version count and violation type.

    Versions are compared by a 128-bit fingerprint, so only a few bytes per row are shuffled.
    """
    value_cols = [name for name in df.columns if name != key]
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = [*value_cols, *map(isnull, value_cols)]
    fingerprint = [
        xxhash64(lit(salt), *hash_inputs).alias(f"fingerprint_{salt}")
        for salt in (1, 2)
    ]
    problem = (
        when(isnull(key), "null_key")
        .when(col("versions") == 1, "exact_copies")
        .otherwise("conflict")
    )
    return (
        df.groupBy(key, *fingerprint)
        .count()
        .groupBy(key)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("versions"))
        .filter(isnull(key) | (col("row_count") > 1))
        .withColumn("problem", problem)
    )


def check_foreign_keys(
    star: StarSchema, referenced_keys: StarSchema | None = None
) -> DataFrame:
    """Return one row per fact and foreign key that has no matching dimension row.

    ``referenced_keys`` optionally holds the facts' distinct keys for each dimension. If given, these are checked
    eagerly, and the fact table is scanned only if a key is missing.
    """

    def find_orphans(constraint: str, dimension: str) -> DataFrame:
        key = PRIMARY_KEYS[dimension]
        candidates = star.fact_orders
        dimension_keys = getattr(star, dimension).select(key)
        if referenced_keys is not None:
            missing_keys = getattr(referenced_keys, dimension).join(
                dimension_keys.hint("merge"), key, "left_anti"
            )
            candidates = candidates if missing_keys.count() else candidates.limit(0)
        return join_lookup_tables(
            candidates, {key: dimension_keys}, "left_anti"
        ).select(
            "row_id",
            lit(constraint).alias("constraint_name"),
            col(key).alias("missing_id"),
            "sales",
        )

    return find_orphans("fk_customer", "dim_customers").unionByName(
        find_orphans("fk_product", "dim_products")
    )


def _find_invalid_keys(df: DataFrame, key: str) -> DataFrame:
    """Return one row for each null or duplicate key.

    Sorting avoids a hash table, and a sort-merge join already leaves the keys sorted. Each task shuffles at
    most two rows per key.
    """
    row_num = col("_copy")
    numbered = df.select(
        key, row_number().over(Window.partitionBy(key).orderBy(lit(0))).alias("_copy")
    )
    return numbered.filter(
        (row_num <= 2) & (row_num == when(isnull(key), 1).otherwise(2))
    ).select(key)


def primary_key_violations(star: StarSchema) -> DataFrame:
    """Return one ``constraint_name`` row for each null or duplicate primary key in the three tables."""
    violations = (
        _find_invalid_keys(getattr(star, table), key).select(
            lit(f"pk_{table}").alias("constraint_name")
        )
        for table, key in PRIMARY_KEYS.items()
    )
    return reduce(DataFrame.unionByName, violations)


def require_no_violations(*reports: DataFrame) -> None:
    """Raise ``DataQualityError`` with a count per ``constraint_name`` if any report is non-empty."""
    violations = reduce(
        DataFrame.unionByName, (report.select("constraint_name") for report in reports)
    )
    if failures := sorted(violations.groupBy("constraint_name").count().collect()):
        raise DataQualityError(
            "broken constraints: "
            + ", ".join(f"{name} ({count})" for name, count in failures)
        )


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table."""
    counts = (
        df.agg(lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, counts)


def fact_sanity(facts: DataFrame) -> DataFrame:
    """Compute fact table control totals: date range, total sales, and distinct customer and product counts."""
    return facts.agg(
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        F.sum("sales").cast("double").alias("total_sales"),
        count_distinct("customer_id").alias("customers"),
        count_distinct("product_id").alias("products"),
    )


def warehouse_sanity(star: StarSchema) -> DataFrame:
    """Return one row with the row counts of the three tables and the fact table control totals."""
    counts = (
        df.agg(F.count("*")).scalar().alias(f"{name}_rows")
        for name, df in star._asdict().items()
    )
    return fact_sanity(star.fact_orders).select(*counts, "*")


def dimension_conflicts(lines: DataFrame) -> DataFrame:
    """Find customers and products with conflicting attributes across lines. A load keeps only one version."""

    def find_conflicts(
        dimension: str, key: str, attributes: Sequence[str]
    ) -> DataFrame:
        return (
            lines.dropna(subset=[key])
            .groupBy(key, *attributes)
            .count()
            .groupBy(lit(dimension).alias("dimension"), col(key).alias("member_id"))
            .agg(
                F.count("*").alias("versions"),
                F.sum("count").alias("line_count"),
                F.max("count").alias("commonest_version_lines"),
            )
            .filter(col("versions") > 1)
        )

    return find_conflicts("customer", "customer_id", CUSTOMER_ATTRIBUTES).unionByName(
        find_conflicts("product", "product_id", PRODUCT_ATTRIBUTES)
    )


def region_attribution_gap(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate sales by order line region and customer dimension region (null for unknown customers)."""
    customer_regions = customers.select(
        "customer_id", col("region").alias("customer_region")
    )
    region_pairs = (
        lines.groupBy("customer_id", col("region").alias("line_region"))
        .agg(F.count("*").alias("line_count"), total("sales").alias("sales"))
        .join(customer_regions, "customer_id", "left")
        .groupBy("line_region", "customer_region")
        .agg(F.sum("line_count").alias("line_count"), F.sum("sales").alias("sales"))
    )
    return region_pairs.select(
        "line_region",
        "customer_region",
        "line_count",
        col("sales").cast("double").alias("total_sales"),
        percent("sales", F.sum("sales").over(Window.partitionBy("line_region"))).alias(
            "pct_of_line_region"
        ),
    )


def load_reconciliation(lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Count the row ids that are only in the export, only in the warehouse, unchanged or changed."""
    version = struct(*FACT_ATTRIBUTES)
    # All versions of a line match the stored one if and only if both the minimum and the maximum do.
    exported = lines.groupBy("row_id").agg(
        F.count("*").alias("export_rows"),
        F.min(version).alias("least"),
        F.max(version).alias("greatest"),
    )
    status = (
        when(isnull("stored"), "export_only")
        .when(isnull("export_rows"), "warehouse_only")
        .when(
            (col("least") == col("stored")) & (col("greatest") == col("stored")), "same"
        )
        .otherwise("changed")
    )
    joined = exported.join(
        facts.select("row_id", "sales", version.alias("stored")), "row_id", "full"
    )
    all_statuses = create_local_table(
        lines.sparkSession, "status string", zip(RECONCILIATION_STATUSES)
    )
    return (
        joined.select(status.alias("status"), "row_id", "export_rows", "sales")
        .unionByName(all_statuses, allowMissingColumns=True)
        .groupBy("status")
        .agg(
            F.count("row_id").alias("row_ids"),
            total("export_rows").alias("export_rows"),
            total("sales").cast("double").alias("warehouse_sales"),
        )
    )

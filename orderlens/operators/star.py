"""Build the star schema from valid order lines and join facts to their dimensions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    isnull,
    lit,
    nullif,
    struct,
    when,
)

from orderlens.functions.numbers import total
from orderlens.functions.text import collate_case_insensitive
from orderlens.operators.cleansing import dedup_rows, with_delivery
from orderlens.operators.joins import fits_broadcast, join_lookup_tables
from orderlens.schema import (
    CUSTOMER_ATTRIBUTES,
    FACT_ATTRIBUTES,
    PRIMARY_KEYS,
    PRODUCT_ATTRIBUTES,
    StarSchema,
)
from orderlens.session import materialize


def _select_new_rows(
    lines: DataFrame,
    key: str,
    first_by: Sequence[str],
    attributes: Sequence[str],
    existing: DataFrame | None,
) -> DataFrame:
    # Deduplicate first so the anti-join avoids key skew and reuses the partitioning.
    deduplicated = dedup_rows(lines.select(key, *first_by, *attributes), key).drop(
        *first_by
    )
    return (
        deduplicated
        if existing is None
        else deduplicated.join(existing.select(key), key, "left_anti")
    )


def dim_customers(lines: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Return one row per customer not in ``existing``, using the attributes from their lowest ``row_id``."""
    return _select_new_rows(
        lines, "customer_id", ["row_id"], CUSTOMER_ATTRIBUTES, existing
    )


def dim_products(lines: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Return one row per product not in ``existing``, using the attributes from its lowest ``row_id``."""
    return _select_new_rows(
        lines, "product_id", ["row_id"], PRODUCT_ATTRIBUTES, existing
    )


def fact_orders(
    lines: DataFrame, existing: DataFrame | None = None, first_by: Sequence[str] = ()
) -> DataFrame:
    """Return one fact row per ``row_id`` not in ``existing``, with delivery days and the delay flag.

    Duplicates are resolved by sorting on ``first_by``, then on the attribute values, and keeping the first row.
    """
    return with_delivery(
        _select_new_rows(lines, "row_id", first_by, FACT_ATTRIBUTES, existing)
    )


def daily_inserts(
    lines: DataFrame, existing: StarSchema, first_by: Sequence[str]
) -> StarSchema:
    """Return the rows that daily incremental loads of ``lines`` would insert, with their ``received_on`` date.

    Tables are insert-only, so each key is inserted on the first day it appears and all days can be computed at once.
    """

    def select_inserts(
        table_name: str, tiebreakers: Sequence[str], attributes: Sequence[str]
    ) -> DataFrame:
        dated = lines.withColumn("_day", col("received_on"))
        key = PRIMARY_KEYS[table_name]
        existing_table = getattr(existing, table_name)
        return _select_new_rows(
            dated,
            key,
            ["_day", *tiebreakers],
            [*attributes, "received_on"],
            existing_table,
        )

    return StarSchema(
        select_inserts("dim_customers", ["row_id"], CUSTOMER_ATTRIBUTES),
        select_inserts("dim_products", ["row_id"], PRODUCT_ATTRIBUTES),
        with_delivery(select_inserts("fact_orders", first_by, FACT_ATTRIBUTES)),
    )


def filter_by_keys(star: StarSchema, keys: StarSchema) -> StarSchema:
    """Filter each table to the rows whose primary key is in the corresponding table of ``keys``.

    Spark broadcasts key tables known to be small, so a small load does not shuffle the warehouse.
    """
    return StarSchema(
        *(
            table.join(table_keys, key, "left_semi")
            for table, table_keys, key in zip(star, keys, PRIMARY_KEYS.values())
        )
    )


def prefilter_for_lookup(star: StarSchema, keys: StarSchema) -> StarSchema:
    """Prefilter each table for a lookup join when its ``keys`` are small enough to broadcast.

    This reduces the table before its shuffle. For larger key sets it would only repeat the join, so the full table
    gets a sort-merge join hint instead. The full table is never broadcast because it grows with every load.
    """
    tables = zip(filter_by_keys(star, keys), keys, star)
    return StarSchema(
        *(
            filtered if fits_broadcast(table_keys) else table.hint("merge")
            for filtered, table_keys, table in tables
        )
    )


def with_missing_references(star: StarSchema) -> DataFrame:
    """Return the facts with a ``reason`` column listing unmatched foreign keys, or null if both keys match."""
    lookup_tables = {
        "customer_id": star.dim_customers.select(
            "customer_id", lit(True).alias("_customer")
        ),
        "product_id": star.dim_products.select(
            "product_id", lit(True).alias("_product")
        ),
    }
    violations = (
        when(isnull(f"_{name}"), f"unknown {name}") for name in ("customer", "product")
    )
    reason = nullif(concat_ws(", ", *violations), lit("")).alias("reason")
    return join_lookup_tables(star.fact_orders, lookup_tables, "left").select(
        *star.fact_orders.columns, reason
    )


def union_new_rows(existing: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Union the unchanged existing rows with the new rows, adding an ``is_new`` flag."""
    existing_rows = existing.select(*new_rows.columns).withColumn("is_new", lit(False))
    return existing_rows.unionByName(new_rows.withColumn("is_new", lit(True)))


def join_dimensions(star: StarSchema, *attributes: str) -> DataFrame:
    """Join the given customer and product attributes to the facts, dropping facts unmatched in a joined dimension."""
    missing_columns = [
        name for name in attributes if name not in star.fact_orders.columns
    ]
    lookup_tables = {}
    for key, dimension in (
        ("customer_id", star.dim_customers),
        ("product_id", star.dim_products),
    ):
        if dimension_columns := [
            name for name in missing_columns if name in dimension.columns
        ]:
            lookup_tables[key] = dimension.select(key, *dimension_columns)
    return join_lookup_tables(star.fact_orders, lookup_tables)


def prejoin_customers(star: StarSchema, *attributes: str) -> StarSchema:
    """Materialize the facts with customer attributes if the join needs a shuffle, so reports can share the result."""
    if fits_broadcast(star.dim_customers.select("customer_id", *attributes)):
        return star
    return star._replace(fact_orders=materialize(join_dimensions(star, *attributes)))


def _spellings(lines: DataFrame, column: str) -> DataFrame:
    """Aggregate line count and sales by exact id spelling. The variant with the lowest ``precedence`` is canonical."""
    return (
        lines.dropna(subset=[column])
        .groupBy(column)
        .agg(
            F.min("row_id").alias("row_id"),
            count("*").alias("line_count"),
            total("sales").alias("sales"),
        )
        .withColumn(
            "precedence",
            struct(isnull("row_id"), "row_id", col(column).alias("spelling")),
        )
    )


def canonical_ids(lines: DataFrame, column: str) -> DataFrame:
    """Return one row per id, ignoring case and accents, using the spelling from its lowest ``row_id``."""
    return (
        _spellings(lines, column)
        .groupBy(collate_case_insensitive(column).alias("folded"))
        .agg(
            F.min("precedence")["spelling"].alias(column),
            count("*").alias("spellings"),
            F.sum("line_count").alias("line_count"),
            F.sum("sales").cast("double").alias("total_sales"),
        )
        .drop("folded")
    )


def normalize_ids(lines: DataFrame, column: str) -> DataFrame:
    """Replace ids with their ``canonical_ids`` spelling so that loads are case- and accent-insensitive."""
    canonical_id = F.min("precedence").over(
        Window.partitionBy(collate_case_insensitive(column))
    )["spelling"]
    id_mapping = _spellings(lines, column).select(
        column, canonical_id.alias("_preferred")
    )
    corrections = materialize(id_mapping.filter(col("_preferred") != col(column)))
    normalized = join_lookup_tables(lines, {column: corrections}, "left").withColumn(
        column, coalesce("_preferred", column)
    )
    return normalized.select(*lines.columns)

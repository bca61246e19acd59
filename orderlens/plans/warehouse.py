"""Full loads, incremental loads and publishing for the star schema."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, isnotnull, isnull, lit, year

from orderlens.errors import DataQualityError
from orderlens.operators import history, marts, quality, star
from orderlens.operators.cleansing import (
    dedup_rows,
    loadable_lines,
    rejected_lines,
    with_delivery,
)
from orderlens.operators.csv_lines import LINE_KEY, stage_order_lines
from orderlens.operators.joins import fits_broadcast
from orderlens.schema import NOT_NULL_COLUMNS, PRIMARY_KEYS, StarSchema
from orderlens.session import (
    bounded_tasks,
    in_background,
    materialize,
    run_concurrently,
    create_local_table,
)
from orderlens.sources import storage
from orderlens.sources.database import (
    create_database,
    create_star_schema,
    jdbc_options,
    set_catalog_table_location,
    replace_database_tables,
    staging_table,
    overwrite_table,
)
from orderlens.sources.tables import (
    CATALOG_PREFIX,
    append_rows,
    has_table,
    input_fingerprint,
    resolve_output_folder,
    read_csv_lines,
    read_export,
    read_facts,
    read_if_present,
    read_star,
    read_table,
    replace_table,
    replace_tables,
    table_path,
)
from orderlens.sources.versions import Versions

_LOAD_REPORT_SCHEMA = "table_name string, rows_before long, rows_inserted long, keys_skipped long, rows_after long"


def _read_loadable_lines(spark: SparkSession, source: str) -> DataFrame:
    return loadable_lines(read_export(spark, source))


def dim_customers(spark: SparkSession, source: str) -> DataFrame:
    """Build the customer dimension from the export only."""
    return star.dim_customers(_read_loadable_lines(spark, source))


def dim_products(spark: SparkSession, source: str) -> DataFrame:
    """Build the product dimension from the export only."""
    return star.dim_products(_read_loadable_lines(spark, source))


def fact_orders(spark: SparkSession, source: str) -> DataFrame:
    """Build the fact table from the export only."""
    return star.fact_orders(_read_loadable_lines(spark, source))


def _count_rows(tables: StarSchema) -> dict[str, int]:
    return dict(quality.table_row_counts(tables._asdict()).collect())


def _count_distinct_keys(lines: DataFrame) -> dict[str, int]:
    """Count the distinct primary keys in ``lines`` for each warehouse table."""
    return (
        lines.agg(
            *(count_distinct(key).alias(name) for name, key in PRIMARY_KEYS.items())
        )
        .first()
        .asDict()
    )


def in_date_order(facts: DataFrame) -> DataFrame:
    """Sort each partition by order date so date filters can skip row groups, since Parquet has no indexes."""
    return facts.sortWithinPartitions("order_date")


def _verify_star(expected: dict[str, int], tables: dict[str, DataFrame]) -> None:
    star_tables = StarSchema(**tables)
    if (counts := _count_rows(star_tables)) != expected:
        raise DataQualityError(f"the tables hold {counts} rows instead of {expected}")
    quality.require_no_violations(
        quality.primary_key_violations(star_tables),
        quality.check_foreign_keys(star_tables),
    )


def load_star_schema(
    lines: DataFrame, database: str, first_by: Sequence[str] = ()
) -> dict[str, int]:
    """Rebuild the star schema in a catalog database from loadable lines, validate it, and return row counts."""
    spark = lines.sparkSession
    create_star_schema(spark, database)
    with in_background(spark) as submit:
        submit(star.dim_customers(lines).write.insertInto, f"{database}.dim_customers")
        submit(star.dim_products(lines).write.insertInto, f"{database}.dim_products")
        expected = _count_distinct_keys(lines)
    with bounded_tasks(spark, expected["fact_orders"]):
        in_date_order(star.fact_orders(lines, first_by=first_by)).write.insertInto(
            f"{database}.fact_orders"
        )
        _verify_star(expected, read_star(spark, CATALOG_PREFIX + database)._asdict())
    return expected


def star_schema_load(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    database: str | None = None,
    caseless_ids: bool = False,
) -> DataFrame:
    """Rebuild the star schema in a catalog database from CSV files, validate it, and return control totals.

    Malformed or incomplete lines go to ``quarantine``. Lines are deduplicated by id, keeping the first in file
    order. With ``caseless_ids``, customer and product ids are matched ignoring case and accents.
    """
    output = resolve_output_folder(spark, source, output)
    database = create_database(spark, output, database)
    # Stage first so that unreadable input leaves the existing tables unchanged.
    with staging_table(
        stage_order_lines(read_csv_lines(spark, source)), database
    ) as staged:
        rejected = staged.filter(isnotnull("reason")).select(
            *LINE_KEY, "line_text", "reason"
        )
        lines = staged.filter(isnull("reason"))
        if caseless_ids:
            lines = star.normalize_ids(
                star.normalize_ids(lines, "customer_id"), "product_id"
            )
        with in_background(spark) as submit:
            quarantine_future = submit(replace_table, rejected, output, "quarantine")
            line_count_future = submit(lines.count)
            counts = load_star_schema(lines, database, first_by=LINE_KEY)
    count_columns = {name: lit(count).cast("long") for name, count in counts.items()}
    return quality.fact_sanity(read_facts(spark, CATALOG_PREFIX + database)).select(
        count_columns["dim_customers"].alias("customers"),
        count_columns["dim_products"].alias("products"),
        count_columns["fact_orders"].alias("facts"),
        "first_order",
        "last_order",
        "total_sales",
        quarantine_future.result().agg(F.count("*")).scalar().alias("rejected_lines"),
        (line_count_future.result() - count_columns["fact_orders"]).alias(
            "repeated_lines"
        ),
    )


def _distinct_dimension_keys(lines: DataFrame) -> list[DataFrame]:
    """Return the distinct customer ids and distinct product ids of loadable lines in a single scan."""
    keys = ("customer_id", "product_id")
    grouped_keys = materialize(
        lines.groupingSets([[key] for key in keys], *keys).count().select(*keys)
    )
    return [grouped_keys.select(key).dropna() for key in keys]


def _distinct_line_ids(lines: DataFrame) -> DataFrame:
    """Return the distinct line ids, materialized only if broadcastable, since a join would otherwise shuffle anyway."""
    # Unlike ``distinct``, this does not add a hash table to the downstream sort-merge join.
    ids = dedup_rows(lines.select("row_id", lit(0).alias("_any_order"))).select(
        "row_id"
    )
    return materialize(ids) if fits_broadcast(ids) else ids


def _distinct_keys(lines: DataFrame) -> StarSchema:
    """Return each table's distinct keys in ``lines``, materializing broadcast candidates so their size is known."""
    dimension_keys, line_ids = run_concurrently(
        lines.sparkSession,
        (
            partial(get_keys, lines)
            for get_keys in (_distinct_dimension_keys, _distinct_line_ids)
        ),
    )
    return StarSchema(*dimension_keys, line_ids)


def _insert_new_rows(lines: DataFrame, warehouse: str) -> dict[str, int]:
    """Append and validate new rows, dimensions first, and return the distinct incoming key count per table."""
    spark = lines.sparkSession
    keys = _distinct_keys(lines)

    def read_matching_rows() -> StarSchema:
        return star.filter_by_keys(read_star(spark, warehouse), keys)

    stored = star.prefilter_for_lookup(read_star(spark, warehouse), keys)
    with in_background(spark) as submit:
        submit(
            append_rows,
            star.dim_customers(lines, stored.dim_customers),
            warehouse,
            "dim_customers",
        )
        submit(
            append_rows,
            star.dim_products(lines, stored.dim_products),
            warehouse,
            "dim_products",
        )
        key_counts = _count_rows(keys)
    quality.require_no_violations(
        quality.check_foreign_keys(
            read_matching_rows()._replace(fact_orders=lines), keys
        )
    )
    append_rows(
        in_date_order(star.fact_orders(lines, stored.fact_orders)),
        warehouse,
        "fact_orders",
    )

    quality.require_no_violations(quality.primary_key_violations(read_matching_rows()))
    return key_counts


def load_increment(raw: DataFrame, warehouse: str, export_name: str) -> DataFrame:
    """Append an export's new customers, products and lines to a warehouse folder and return a per-table report.

    The load is insert-only and idempotent: existing keys are skipped, so rerunning an interrupted load
    completes it. Only the export's keys are looked up and validated. Rejected rows go to
    ``quarantined_rows``, in one partition per ``export_name``.
    """
    spark = raw.sparkSession
    with bounded_tasks(spark), in_background(spark) as submit:
        rejected = rejected_lines(raw, NOT_NULL_COLUMNS)
        submit(
            replace_table, rejected, warehouse, f"quarantined_rows/export={export_name}"
        )
        counts_future = submit(_count_rows, read_star(spark, warehouse))
        lines = materialize(loadable_lines(raw))
    counts_before = counts_future.result()
    with bounded_tasks(spark, max(lines.count(), *counts_before.values())):
        key_counts = _insert_new_rows(lines, warehouse)
    counts_after = _count_rows(read_star(spark, warehouse))
    inserted_counts = {
        name: counts_after[name] - counts_before[name] for name in StarSchema._fields
    }
    report = [
        (name, counts_before[name], count, key_counts[name] - count, counts_after[name])
        for name, count in inserted_counts.items()
    ]
    return create_local_table(spark, _LOAD_REPORT_SCHEMA, report)


def _copy_missing_rows(
    spark: SparkSession, source: str, output: str, name: str
) -> None:
    """Copy only the rows missing from the output, so an interrupted copy resumes without overwriting data."""
    source_df = read_table(spark, source, name)
    path = table_path(spark, output, name)
    key = PRIMARY_KEYS[name]
    missing = source_df.join(
        read_if_present(spark, path, source_df.select(key).schema), key, "left_anti"
    )
    append_rows(
        with_delivery(missing) if name == "fact_orders" else missing, output, name
    )


def initialize_warehouse(spark: SparkSession, source: str, output: str) -> None:
    """Copy any warehouse tables in the source that are missing or incomplete in the output folder."""
    with in_background(spark) as submit:
        for name in StarSchema._fields:
            if has_table(spark, source, name) and not storage.is_complete(
                spark, table_path(spark, output, name)
            ):
                submit(_copy_missing_rows, spark, source, output, name)


def star_incremental_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Insert an export's new customers, products and lines into the warehouse in the output folder.

    The first run initializes the output warehouse by copying the source warehouse.
    """
    output = resolve_output_folder(spark, source, output)
    initialize_warehouse(spark, source, output)
    return load_increment(
        read_export(spark, source), output, input_fingerprint(spark, source)
    )


def dim_customers_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 customer history, with the line count and sales for each version.

    Replaces ``dim_customers_history`` and ``versioned_lines``. The latter contains the loadable lines, including
    duplicates, each with the customer ``version`` in effect on its order date.
    """
    lines = _read_loadable_lines(spark, source)
    daily_snapshots = materialize(history.daily_customer_snapshots(lines))
    tables = {
        "dim_customers_history": history.customer_versions(daily_snapshots),
        "versioned_lines": history.with_customer_version(lines, daily_snapshots),
    }
    return replace_tables(spark, tables, resolve_output_folder(spark, source, output))[
        "dim_customers_history"
    ]


def dim_customers_merge(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge the export's new customers with the stored dimension (insert-only) and write the result."""
    stored = read_table(spark, source, "dim_customers")
    merged = star.union_new_rows(
        stored, star.dim_customers(_read_loadable_lines(spark, source), stored)
    )
    return replace_table(
        merged, resolve_output_folder(spark, source, output), "dim_customers"
    )


def dim_products_merge(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge the export's new products with the stored dimension (insert-only) and write the result."""
    stored = read_table(spark, source, "dim_products")
    merged = star.union_new_rows(
        stored, star.dim_products(_read_loadable_lines(spark, source), stored)
    )
    return replace_table(
        merged, resolve_output_folder(spark, source, output), "dim_products"
    )


def fact_orders_merge(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge new export lines with the stored facts (insert-only), write the result, and quarantine incomplete rows."""
    raw = read_export(spark, source)
    stored = with_delivery(read_facts(spark, source))
    tables = {
        "fact_orders": star.union_new_rows(
            stored, star.fact_orders(loadable_lines(raw), stored)
        ),
        "quarantine": rejected_lines(raw, NOT_NULL_COLUMNS),
    }
    return replace_tables(spark, tables, resolve_output_folder(spark, source, output))[
        "fact_orders"
    ]


def update_daily_sales(
    stored: DataFrame, output: str, offered: DataFrame | None = None
) -> DataFrame:
    """Publish the next version of ``daily_sales`` from the ``stored`` facts and all incoming facts received so far.

    Incoming facts (``offered``) are tracked in ``daily_sales_pending`` until their ids appear in ``stored``,
    so warehouse loads and mart updates can run in any order.
    """
    spark = stored.sparkSession
    mart, pending = (
        Versions(spark, f"{output}/{name}")
        for name in ("daily_sales", "daily_sales_pending")
    )
    initial_mart = marts.daily_sales(stored)
    if mart.current() is None:
        mart.write(initial_mart)
    current_version = mart.current()
    next_version = mart.next_number()
    previous_pending = pending_candidates = read_if_present(
        spark, pending.path(current_version), stored.schema
    )
    if offered is not None:
        new_facts = offered.select(*stored.columns).join(
            previous_pending, "row_id", "left_anti"
        )
        pending_candidates = previous_pending.unionByName(materialize(new_facts))
    loaded_ids = stored.select("row_id").join(pending_candidates, "row_id", "left_semi")
    pending.write(
        pending_candidates.join(loaded_ids, "row_id", "left_anti"), next_version
    )

    still_pending = pending.read(stored.schema, next_version)
    # A pending line may have been loaded with different values, which line counts alone would not detect.
    replaced = previous_pending.join(still_pending, "row_id", "left_anti")
    facts = stored.unionByName(still_pending)
    updated = marts.upsert_daily_sales(
        mart.read(initial_mart.schema, current_version), facts, replaced
    )
    mart.write(updated, next_version)
    return mart.read(updated.schema, next_version)


def daily_sales_mart_upsert(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert an export's new lines into the ``daily_sales`` mart, recomputing only the groups that changed.

    The first run builds the mart from the stored facts. The export may be loaded into the fact table before or after.
    """
    output = resolve_output_folder(spark, source, output)
    return update_daily_sales(
        read_facts(spark, source),
        output,
        star.fact_orders(_read_loadable_lines(spark, source)),
    )


def fact_table_publish(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    database: str | None = None,
) -> DataFrame:
    """Replace ``fact_orders`` in the reporting database, and return yearly control totals read back from it.

    The target is the JDBC database configured on the session, falling back to a catalog database.
    """
    table = "fact_orders"
    if (jdbc := jdbc_options(spark)) is None:
        table = f"{create_database(spark, resolve_output_folder(spark, source, output), database)}.{table}"
    published = overwrite_table(with_delivery(read_facts(spark, source)), table, jdbc)
    return published.groupBy(year("order_date").alias("yr")).agg(
        F.count("*").alias("line_count"),
        F.sum("sales").cast("double").alias("total_sales"),
        F.sum("delivery_days").alias("total_delivery_days"),
        F.sum("is_delayed").alias("delayed_count"),
    )


def star_schema_publish(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    database: str | None = None,
) -> DataFrame:
    """Replace the star schema in the reporting database, and return totals by region and category read back from it.

    The target is the JDBC database configured on the session, falling back to a catalog database. Orphan facts
    with no matching customer or product go to ``quarantine`` in the output folder. All three tables are written and
    their row counts and keys validated before any is swapped in, dimensions first.
    """
    output = resolve_output_folder(spark, source, output)
    stored = read_star(spark, source)
    checked_facts = materialize(star.with_missing_references(stored))
    quarantined = replace_table(
        checked_facts.filter(isnotnull("reason")), output, "quarantine"
    )
    valid_facts = in_date_order(
        with_delivery(checked_facts.filter(isnull("reason")).drop("reason"))
    )
    tables = stored._replace(fact_orders=valid_facts)._asdict()
    expected = _count_rows(stored)
    expected["fact_orders"] -= quarantined.count()

    if jdbc := jdbc_options(spark):
        return marts.star_totals(
            StarSchema(
                **replace_database_tables(
                    spark, tables, jdbc, partial(_verify_star, expected)
                )
            )
        )
    versions = Versions(spark, f"{output}/star")
    folder = versions.publish(
        lambda folder: _verify_star(expected, replace_tables(spark, tables, folder))
    )
    database = create_database(spark, output, database)
    for name, df in tables.items():
        set_catalog_table_location(
            spark, f"{database}.{name}", f"{folder}/{name}", df.schema
        )
    return marts.star_totals(
        StarSchema(*(spark.table(f"{database}.{name}") for name in tables))
    )

"""Backfill the warehouse from daily CSV drops, with the same result as loading each day on arrival.

All pending days are computed in one pass and persisted as a write-ahead *plan* before the warehouse is modified.
Applying a plan is idempotent: it inserts only missing keys and commits the ledger last. A run that finds an
uncommitted plan replays it, so no rows are lost or double-counted.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull

from orderlens.operators import quality, star
from orderlens.operators.csv_lines import LINE_KEY, stage_order_lines
from orderlens.operators.joins import join_lookup_tables
from orderlens.operators.ledger import LEDGER_SCHEMA, build_ledger_entries
from orderlens.plans.warehouse import (
    in_date_order,
    initialize_warehouse,
    update_daily_sales,
)
from orderlens.schema import PRIMARY_KEYS, StarSchema
from orderlens.session import bounded_tasks, in_background, materialize
from orderlens.sources.tables import (
    append_rows,
    resolve_output_folder,
    read_csv_lines,
    read_facts,
    read_star,
    replace_table,
    replace_tables,
)
from orderlens.sources.versions import Versions


def _write_plan(
    lines: DataFrame, ledger: DataFrame, warehouse: str, folder: str
) -> None:
    spark = lines.sparkSession
    staged = materialize(stage_order_lines(lines))
    existing = read_star(spark, warehouse)
    valid = staged.filter(isnull("reason"))
    matched = star.filter_by_keys(
        existing,
        StarSchema(*(valid.select(key).distinct() for key in PRIMARY_KEYS.values())),
    )
    rejected = staged.filter(isnotnull("reason")).select(
        "received_on", *LINE_KEY, "line_text", "reason"
    )
    tables = star.daily_inserts(valid, matched, LINE_KEY)._asdict() | {
        "quarantine": rejected
    }
    written = replace_tables(spark, tables, folder)
    entries = build_ledger_entries(
        staged,
        StarSchema(*(written[name] for name in StarSchema._fields)),
        existing.fact_orders,
    )
    replace_table(ledger.unionByName(entries), folder, "ledger")


def _apply_plan(plans: Versions, ledger: Versions, warehouse: str) -> None:
    """Apply the latest plan unless its version is already committed to the ledger."""
    spark, version = plans.spark, plans.current()
    if version == ledger.current():
        return

    def read_plan_table(name: str) -> DataFrame:
        return spark.read.parquet(f"{plans.path(version)}/{name}")

    inserts = StarSchema(
        *(read_plan_table(name).drop("received_on") for name in StarSchema._fields)
    )
    existing = star.filter_by_keys(read_star(spark, warehouse), inserts)
    missing = StarSchema(
        *map(
            partial(DataFrame.join, how="left_anti"),
            inserts,
            existing,
            PRIMARY_KEYS.values(),
        )
    )
    with in_background(spark) as submit:
        submit(append_rows, missing.dim_customers, warehouse, "dim_customers")
        submit(append_rows, missing.dim_products, warehouse, "dim_products")
        submit(
            replace_table,
            read_plan_table("quarantine"),
            warehouse,
            f"quarantined_lines/backfill={version}",
        )
    with bounded_tasks(
        spark, max(inserts.fact_orders.count(), read_facts(spark, warehouse).count())
    ):
        append_rows(in_date_order(missing.fact_orders), warehouse, "fact_orders")
        with in_background(spark) as submit:
            submit(update_daily_sales, read_facts(spark, warehouse), warehouse)
            loaded = star.filter_by_keys(read_star(spark, warehouse), inserts)
            quality.require_no_violations(quality.primary_key_violations(loaded))
    ledger.write(read_plan_table("ledger"), version)


def warehouse_daily_backfill(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the daily CSV drops not yet in the ledger into the warehouse at ``output``, and return the ledger.

    The ledger has one row per day with counts of rejected lines, duplicate lines and inserted rows, and the size of
    the ``daily_sales`` mart after that day. Rejected lines are written to ``quarantined_lines``. The first run
    initializes the warehouse by copying the one in ``source``.
    """
    output = resolve_output_folder(spark, source, output)
    initialize_warehouse(spark, source, output)
    plans = Versions(spark, f"{output}/backfill_plans")
    ledger = Versions(spark, f"{output}/ledger")
    _apply_plan(plans, ledger, output)

    loaded_days = ledger.read(LEDGER_SCHEMA)
    lines = read_csv_lines(spark, source).filter(col("line_no") != 1)
    pending_lines = join_lookup_tables(
        lines, {"received_on": loaded_days.select("received_on")}, "left_anti"
    )
    if not pending_lines.isEmpty():
        plans.publish(partial(_write_plan, pending_lines, loaded_days, output))
        _apply_plan(plans, ledger, output)
    return ledger.read(LEDGER_SCHEMA)

"""Audit ledger for daily incremental warehouse loads."""

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count, count_if, row_number

from orderlens.functions.numbers import total
from orderlens.operators.marts import DAILY_KEYS
from orderlens.schema import StarSchema

LEDGER_SCHEMA = (
    "received_on date, rejected_lines long, repeated_lines long, customers_inserted long, products_inserted long, "
    "facts_inserted long, mart_rows long, mart_lines long, mart_sales double"
)
_INSERT_COUNT_COLUMNS = ("customers_inserted", "products_inserted", "facts_inserted")


def build_ledger_entries(
    lines: DataFrame, inserts: StarSchema, existing_facts: DataFrame
) -> DataFrame:
    """Return the load counts and cumulative daily mart totals for each ``received_on`` date in the staged ``lines``.

    ``inserts`` is the ``daily_inserts`` output for these lines. ``existing_facts`` holds the facts loaded
    before the first date.
    """
    staged_counts = lines.groupBy("received_on").agg(
        count("*").alias("lines"), count("reason").alias("rejected_lines")
    )
    insert_counts = (
        df.groupBy("received_on").agg(count("*").alias(name))
        for df, name in zip(inserts, _INSERT_COUNT_COLUMNS)
    )
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    metrics = reduce(
        union,
        [
            staged_counts,
            *insert_counts,
            _daily_mart_deltas(union(existing_facts, inserts.fact_orders)),
        ],
    )
    daily_totals = metrics.groupBy("received_on").agg(
        *(total(name).alias(name) for name in metrics.columns[1:])
    )

    cumulative_window = Window.orderBy(asc_nulls_first("received_on"))
    return daily_totals.select(
        "received_on",
        "rejected_lines",
        (col("lines") - col("rejected_lines") - col("facts_inserted")).alias(
            "repeated_lines"
        ),
        *_INSERT_COUNT_COLUMNS,
        F.sum("new_groups").over(cumulative_window).alias("mart_rows"),
        F.sum("new_lines").over(cumulative_window).alias("mart_lines"),
        F.sum("new_sales").over(cumulative_window).cast("double").alias("mart_sales"),
    ).dropna(subset="received_on")


def _daily_mart_deltas(facts: DataFrame) -> DataFrame:
    """Return the groups, lines and sales added to the mart per ``received_on``. A null date marks existing facts."""
    group_totals = facts.groupBy(*DAILY_KEYS, "received_on").agg(
        count("*").alias("lines"), F.sum("sales").alias("sales")
    )
    is_new_group = (
        row_number().over(
            Window.partitionBy(*DAILY_KEYS).orderBy(asc_nulls_first("received_on"))
        )
        == 1
    )
    return (
        group_totals.withColumn("opens_group", is_new_group)
        .groupBy("received_on")
        .agg(
            count_if("opens_group").alias("new_groups"),
            F.sum("lines").alias("new_lines"),
            F.sum("sales").alias("new_sales"),
        )
    )

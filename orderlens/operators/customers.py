"""Customer lifetime value, churn and retention metrics from the warehouse."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    lit,
    months_between,
    year,
)

from orderlens.functions.dates import month_start
from orderlens.functions.numbers import percent, rounded, rounded_ratio
from orderlens.functions.rules import churn_status
from orderlens.operators.kpis import totals_by_customer
from orderlens.operators.ranking import with_row_number
from orderlens.schema import StarSchema


def customer_values(star: StarSchema, as_of: datetime.date | None = None) -> DataFrame:
    """Return the order count, lifetime value and churn status of each known customer with fact rows.

    Churn is evaluated at ``as_of``, which defaults to the day after the latest order so that reports on
    historical data do not flag every customer as a churn risk. Pass today's date for a live view.
    """
    reference_date = (
        lit(as_of)
        if as_of
        else star.fact_orders.agg(date_add(F.max("order_date"), 1)).scalar()
    )
    return totals_by_customer(star).select(
        "customer_id",
        "customer_name",
        "segment",
        "region",
        col("orders").alias("order_count"),
        rounded("sales", 2).alias("lifetime_value"),
        rounded_ratio("sales", "lines", 2).alias("avg_order_line"),
        "first_order",
        "last_order",
        churn_status(datediff(reference_date, "last_order")).alias("churn_status"),
    )


def top_customers(
    star: StarSchema, as_of: datetime.date | None = None, n: int = 10
) -> DataFrame:
    """Return the top ``n`` customers by lifetime value, breaking ties by ascending customer ID."""
    return (
        customer_values(star, as_of)
        .orderBy(desc("lifetime_value"), "customer_id")
        .limit(n)
    )


def customer_lifetime_value(
    star: StarSchema, as_of: datetime.date | None = None
) -> DataFrame:
    """Return ``customer_values`` with each customer's overall ``value_rank``."""
    ranked = with_row_number(
        customer_values(star, as_of), [desc("lifetime_value"), "customer_id"]
    )
    return ranked.withColumnRenamed("position", "value_rank").drop("group_size")


def new_vs_returning(facts: DataFrame) -> DataFrame:
    """Count new and returning customers per year. Returning customers first ordered in an earlier year."""
    # Deduplicate to one row per customer and year so window partitions stay small even for high-volume customers.
    customer_years = facts.select(
        "customer_id", year("order_date").alias("yr")
    ).distinct()
    return (
        customer_years.withColumn(
            "is_new", col("yr") == F.min("yr").over(Window.partitionBy("customer_id"))
        )
        .groupBy("yr")
        .agg(
            count_if("is_new").alias("new_customers"),
            count_if(~col("is_new")).alias("returning_customers"),
        )
        .orderBy("yr")
    )


def cohort_retention(facts: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and sales for cohorts defined by first order month."""
    customer_months = facts.groupBy(
        "customer_id", month_start("order_date").alias("month")
    ).agg(F.sum("sales").alias("sales"))
    cohorts = (
        customer_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", "month")
        .agg(
            count("*").alias("active_customers"),
            F.sum("sales").cast("double").alias("sales"),
        )
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
    )
    return cohorts.select(
        "cohort_month",
        months_between("month", "cohort_month").cast("int").alias("months_since"),
        "active_customers",
        "cohort_size",
        percent("active_customers", "cohort_size").alias("retention_pct"),
        "sales",
    )

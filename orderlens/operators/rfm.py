"""Customer segmentation by recency, frequency and monetary value (RFM).

Customers are keyed by id and name. Rounded metrics use half-even rounding.
"""

import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    isnotnull,
    lit,
    when,
    year,
)

from orderlens.functions.numbers import (
    HALF_EVEN,
    ratio,
    rounded_percent,
    rounded_ratio,
    total,
)
from orderlens.functions.rules import is_late, rfm_segment
from orderlens.operators.ranking import quantile_score, rank_quantile_score, rank_top_n
from orderlens.session import checkpointed, run_concurrently

CUSTOMER_KEYS = ("customer_id", "customer_name")
# Spend per unit of bubble area in the scatter chart.
SPEND_PER_BUBBLE_UNIT = 80


def _drop_incomplete_lines(lines: DataFrame) -> DataFrame:
    return lines.dropna(subset=[*CUSTOMER_KEYS, "order_date"])


def _aggregate_by_customer(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    customers = (
        _drop_incomplete_lines(lines)
        .groupBy(*CUSTOMER_KEYS)
        .agg(
            F.max("order_date").alias("last_order"),
            count_distinct("order_id").alias("frequency"),
            total("sales").alias("monetary"),
            *extra_aggs,
        )
    )
    # Scoring reads this aggregate several times, so checkpoint it to scan the lines only once.
    return checkpointed(customers)


def _with_recency(
    customers: DataFrame, snapshot_date: datetime.date | None = None
) -> DataFrame:
    snapshot_date = (
        snapshot_date or customers.agg(date_add(F.max("last_order"), 1)).first()[0]
    )
    return customers.withColumn(
        "recency", datediff(lit(snapshot_date).cast("date"), "last_order")
    )


def rfm_metrics(
    lines: DataFrame, snapshot_date: datetime.date | None = None
) -> DataFrame:
    """Compute each customer's days since the last order, distinct order count and exact total sales.

    Recency is measured as of ``snapshot_date``, which defaults to the day after the latest order.
    """
    customers = _with_recency(_aggregate_by_customer(lines), snapshot_date)
    return customers.select(*CUSTOMER_KEYS, "recency", "frequency", "monetary")


def _with_scores(customers: DataFrame, *score_cols: str) -> DataFrame:
    scorers = {
        "r_score": lambda: quantile_score(customers, "recency", reverse=True),
        "f_score": lambda: rank_quantile_score(customers, "frequency", CUSTOMER_KEYS),
        "m_score": lambda: quantile_score(customers, "monetary"),
    }
    scores = run_concurrently(
        customers.sparkSession, (scorers[name] for name in score_cols)
    )
    return customers.withColumns(dict(zip(score_cols, scores)))


def _with_segment(scored: DataFrame) -> DataFrame:
    return scored.withColumn("segment", rfm_segment(col("r_score"), col("f_score")))


def _segment_customers(customers: DataFrame) -> DataFrame:
    """Assign each customer a segment, skipping the unneeded monetary score."""
    return _with_segment(_with_scores(_with_recency(customers), "r_score", "f_score"))


def rfm_scores(
    lines: DataFrame, snapshot_date: datetime.date | None = None
) -> DataFrame:
    """Return ``rfm_metrics`` with each metric's quintile from 1 (worst) to 5 (best), and their sum ``rfm_score``.

    Many customers share a frequency, so it is scored by rank, with ties broken by id and name.
    """
    scored = _with_scores(
        rfm_metrics(lines, snapshot_date), "r_score", "f_score", "m_score"
    )
    return scored.withColumn(
        "rfm_score", col("r_score") + col("f_score") + col("m_score")
    )


def rfm_segments(
    lines: DataFrame, snapshot_date: datetime.date | None = None
) -> DataFrame:
    """Return ``rfm_scores`` with each customer's ``segment``, based only on recency and frequency."""
    return _with_segment(rfm_scores(lines, snapshot_date))


def _percent_of_total(column: str) -> Column:
    return rounded_percent(column, F.sum(column).over(Window.partitionBy()), HALF_EVEN)


def rfm_summary(rfm: DataFrame) -> DataFrame:
    """Return customer count, mean RFM metrics, revenue and revenue share per segment, highest revenue first.

    Shares are computed from the rounded revenues.
    """
    segments = rfm.groupBy("segment").agg(
        count("*").alias("customers"),
        *(
            rounded_ratio(F.sum(metric), count("*"), 1, HALF_EVEN).alias(
                f"avg_{metric}"
            )
            for metric in ("recency", "frequency", "monetary")
        ),
        HALF_EVEN(F.sum("monetary"), 1).alias("total_revenue"),
    )
    return segments.withColumns(
        {
            "revenue_share_pct": _percent_of_total("total_revenue"),
            "total_revenue": col("total_revenue").cast("double"),
        }
    ).orderBy(desc("total_revenue"), "segment")


def segment_distribution(rfm: DataFrame) -> DataFrame:
    """Return customer count, unrounded revenue and revenue share per segment, by descending customer count."""
    segments = rfm.groupBy("segment").agg(
        count("*").alias("customers"), F.sum("monetary").alias("revenue")
    )
    return segments.select(
        "segment",
        "customers",
        col("revenue").cast("double"),
        _percent_of_total("revenue").alias("revenue_share_pct"),
    ).orderBy(desc("customers"), "segment")


def _top_customers_in_segment(rfm: DataFrame, segment: str, n: int) -> DataFrame:
    ranked = rank_top_n(
        rfm.filter(col("segment") == segment),
        [desc("monetary"), *CUSTOMER_KEYS],
        n,
        "list_rank",
    )
    return ranked.select(
        "segment",
        "list_rank",
        *CUSTOMER_KEYS,
        "recency",
        "frequency",
        col("monetary").cast("double"),
        "rfm_score",
    )


def top_champions(rfm: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` Champions by spend, to target with rewards."""
    return _top_customers_in_segment(rfm, "Champions", n)


def top_at_risk(rfm: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` At Risk customers by spend, to target with win-back campaigns."""
    return _top_customers_in_segment(rfm, "At Risk", n)


def priority_lists(rfm: DataFrame, n: int = 10) -> DataFrame:
    """Return the union of ``top_champions`` and ``top_at_risk``."""
    return top_champions(rfm, n).unionByName(top_at_risk(rfm, n))


def rfm_scatter(rfm: DataFrame) -> DataFrame:
    """Return one row per customer for a recency-frequency bubble chart, sized by spend."""
    bubble_size = ratio("monetary", lit(SPEND_PER_BUBBLE_UNIT))
    return rfm.select(
        *CUSTOMER_KEYS,
        "segment",
        "recency",
        "frequency",
        bubble_size.alias("bubble_size"),
    )


def segment_migration(lines: DataFrame) -> DataFrame:
    """Aggregate customer count and spend by prior and current segment.

    The prior segment is based on orders before the latest year, and is ``New`` for customers who had none.
    """
    valid_lines = _drop_incomplete_lines(lines)
    is_prior_period = (
        year("order_date") < valid_lines.agg(year(F.max("order_date"))).scalar()
    )
    # Both periods are computed in the same two aggregations, so the lines are shuffled only once.
    customers = checkpointed(
        valid_lines.withColumn("earlier_date", when(is_prior_period, col("order_date")))
        .groupBy(*CUSTOMER_KEYS, "order_id")
        .agg(
            *(F.max(name).alias(name) for name in ("order_date", "earlier_date")),
            total("sales").alias("sales"),
        )
        .groupBy(*CUSTOMER_KEYS)
        .agg(
            F.max("order_date").alias("last_order"),
            count("order_id").alias("frequency"),
            F.max("earlier_date").alias("earlier_last_order"),
            count_if(isnotnull("order_id") & isnotnull("earlier_date")).alias(
                "earlier_frequency"
            ),
            F.sum("sales").alias("monetary"),
        )
    )
    prior_customers = customers.dropna(subset=["earlier_last_order"]).select(
        *CUSTOMER_KEYS,
        *(col(f"earlier_{name}").alias(name) for name in ("last_order", "frequency")),
    )
    prior, current = run_concurrently(
        lines.sparkSession,
        [
            partial(_segment_customers, prior_customers),
            partial(_segment_customers, customers),
        ],
    )
    return (
        current.join(
            prior.select(*CUSTOMER_KEYS, col("segment").alias("from_segment")),
            list(CUSTOMER_KEYS),
            "left",
        )
        .fillna({"from_segment": "New"})
        .groupBy("from_segment", col("segment").alias("to_segment"))
        .agg(
            count("*").alias("customers"),
            F.sum("monetary").cast("double").alias("monetary"),
        )
    )


def delay_exposure(lines: DataFrame) -> DataFrame:
    """Aggregate the customers, lines and sales affected by late delivery, per segment."""
    delay_aggs = [
        count("*").alias("line_count"),
        count_if(is_late()).alias("delayed_lines"),
        total(when(is_late(), col("sales"))).alias("delayed_sales"),
    ]
    return (
        _segment_customers(_aggregate_by_customer(lines, *delay_aggs))
        .groupBy("segment")
        .agg(
            count("*").alias("customers"),
            count_if(col("delayed_lines") > 0).alias("delayed_customers"),
            F.sum("line_count").alias("line_count"),
            F.sum("delayed_lines").alias("delayed_lines"),
            F.sum("delayed_sales").cast("double").alias("delayed_sales"),
        )
    )

"""Business rules shared by batch jobs, streaming jobs and models."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, datediff, greatest, least, lit, when

# An order line is late when it ships more than this many days after the order date.
ON_TIME_DAYS = 5
# Minimum sales per order line for the medium and high revenue bands.
MEDIUM_REVENUE = 200
HIGH_REVENUE = 1000
# A customer becomes at risk, and then a churn risk, when the days since their last order exceed these thresholds.
AT_RISK_DAYS = 180
CHURN_RISK_DAYS = 365
UNKNOWN_POSTAL_CODE = "00000"


def days_to_ship() -> Column:
    """Return the days from ``order_date`` to ``ship_date``: negative if shipped earlier, null if not shipped."""
    return datediff("ship_date", "order_date")


def is_late(threshold: int = ON_TIME_DAYS) -> Column:
    """Check whether an order line shipped late. Return false if either date is null."""
    return coalesce(days_to_ship() > threshold, lit(False))


def _format_dollars(amount: int) -> str:
    return f"${amount / 1000:g}K" if amount >= 1000 else f"${amount}"


def revenue_label(
    sales: Column, medium: int = MEDIUM_REVENUE, high: int = HIGH_REVENUE
) -> Column:
    """``High (>$1K)``, ``Medium ($200-$1K)`` or ``Low (<$200)``. A band includes its lower edge."""
    return (
        when(sales >= high, f"High (>{_format_dollars(high)})")
        .when(
            sales >= medium,
            f"Medium ({_format_dollars(medium)}-{_format_dollars(high)})",
        )
        .otherwise(f"Low (<{_format_dollars(medium)})")
    )


def churn_status(days_since_last_order: Column) -> Column:
    """Classify a customer as ``Active``, ``At Risk`` or ``Churn Risk`` by the days since their last order."""
    return (
        when(days_since_last_order <= AT_RISK_DAYS, "Active")
        .when(days_since_last_order <= CHURN_RISK_DAYS, "At Risk")
        .otherwise("Churn Risk")
    )


def rfm_segment(r_score: Column, f_score: Column) -> Column:
    """Assign one of six customer segments from recency and frequency scores of 1 (worst) to 5 (best)."""
    min_score = least(r_score, f_score)
    return (
        when(min_score >= 4, "Champions")
        .when(min_score >= 3, "Loyal Customers")
        .when(r_score >= 4, "Recent Customers")
        .when(f_score >= 3, "At Risk")
        .when(greatest(r_score, f_score) == 1, "Lost")
        .otherwise("Potential Loyalists")
    )

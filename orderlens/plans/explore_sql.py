"""DuckDB queries for the exploratory reports."""

from orderlens.plans.shared_sql import (
    DELIVERY_DAYS_EXPR,
    DELAYED_COUNT_EXPR,
    TOTAL_SALES_EXPR,
    SHIPPED_CTES,
    TYPED_CTES,
    half_even,
)

_DELAY_RATE = half_even(f"100 * {DELAYED_COUNT_EXPR}", 1, per="count(*)")

DATASET_PROFILE = f"""
WITH {TYPED_CTES}
SELECT count(*) AS line_count, min(order_date) AS first_order, max(order_date) AS last_order,
    count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
    count(DISTINCT product_id) AS products,
    {half_even(TOTAL_SALES_EXPR, 2)} AS total_revenue, {half_even("sum(sales)", 2, per="count(sales)")} AS avg_order_line,
    {_DELAY_RATE} AS delay_rate_pct
FROM typed
"""

EDA_REPORT = DATASET_PROFILE

ANNUAL_SUMMARY = f"""
WITH {TYPED_CTES}, years AS (
    SELECT year(order_date)::INT AS yr, count(DISTINCT order_id) AS orders, {half_even(TOTAL_SALES_EXPR, 0)}::BIGINT AS whole,
        count(DISTINCT customer_id) AS customers
    FROM typed WHERE order_date IS NOT NULL GROUP BY ALL
), compared AS (SELECT *, lag(whole) OVER (ORDER BY yr) AS earlier FROM years)
SELECT yr, orders, whole::DOUBLE AS sales, customers,
    {half_even("100 * (whole - earlier)", 1, per="earlier")} AS yoy_pct
FROM compared
"""

MONTHLY_SALES_PEAK = f"""
WITH {TYPED_CTES}, months AS (
    SELECT month(order_date)::INT AS mon, {TOTAL_SALES_EXPR} AS amount FROM typed WHERE year(order_date) = 2018 GROUP BY ALL
)
SELECT mon AS "month", amount::DOUBLE AS sales, rank() OVER (ORDER BY amount DESC, mon) = 1 AS is_peak FROM months
"""

PEAK_MONTH = f"SELECT * EXCLUDE (is_peak) FROM ({MONTHLY_SALES_PEAK}) WHERE is_peak"


def _sales_by_ctes(column: str) -> str:
    return f"{TYPED_CTES}, sums AS (SELECT {column}, {TOTAL_SALES_EXPR} AS amount FROM typed WHERE {column} IS NOT NULL GROUP BY ALL)"


SALES_BY_REGION = (
    f"WITH {_sales_by_ctes('region')} SELECT region, amount::DOUBLE AS sales FROM sums"
)

CATEGORY_SHARE = f"""
WITH {_sales_by_ctes("category")}
SELECT category, amount::DOUBLE AS sales, {half_even("100 * amount", 1, per="sum(amount) OVER ()")} AS share_pct
FROM sums
"""

TOP_SUB_CATEGORIES = f"""
WITH {_sales_by_ctes("sub_category")}
SELECT sub_category, amount::DOUBLE AS sales, (rank() OVER (ORDER BY amount DESC, sub_category))::INT AS sales_rank
FROM sums QUALIFY sales_rank <= 10
"""

DELIVERY_HISTOGRAM = f"""
WITH {SHIPPED_CTES}, waits AS (SELECT {DELIVERY_DAYS_EXPR}::DOUBLE AS wait FROM shipped), extent AS (
    SELECT unnest(range(1, 9))::INT AS bin, min(wait) - if(min(wait) = max(wait), 0.5, 0) AS low,
        max(wait) + if(min(wait) = max(wait), 0.5, 0) AS high
    FROM waits HAVING count(*) > 0
), bins AS (
    SELECT bin, low + (high - low) * (bin - 1) / 8 AS bin_start, low + (high - low) * bin / 8 AS bin_end FROM extent
)
SELECT bins.*, count(wait) AS line_count
FROM bins LEFT JOIN waits ON wait >= bin_start AND (wait < bin_end OR bin = 8) GROUP BY ALL
"""

_DELAY_COUNTS = f"""count(*) AS total_lines, {DELAYED_COUNT_EXPR} AS delayed_lines,
    count(*) - {DELAYED_COUNT_EXPR} AS on_time_lines, {_DELAY_RATE} AS delay_rate_pct"""

_OVERALL_DELAYS = f"""WITH {SHIPPED_CTES} SELECT 'all' AS dimension, 'all' AS "value", {_DELAY_COUNTS} FROM shipped"""

DELAY_OVERVIEW = _OVERALL_DELAYS + "".join(
    f" UNION ALL SELECT '{name}', {name}, {_DELAY_COUNTS} FROM shipped WHERE {name} IS NOT NULL GROUP BY {name}"
    for name in ("ship_mode", "region", "category")
)

DELAY_BY_SHIP_MODE = f"""
SELECT "value" AS ship_mode, delayed_lines, total_lines, delay_rate_pct
FROM ({DELAY_OVERVIEW}) WHERE dimension = 'ship_mode'
"""

DELAY_RATE_BY = f"""
SELECT dimension, "value", delay_rate_pct FROM ({DELAY_OVERVIEW}) WHERE dimension IN ('region', 'category')
"""

"""DuckDB queries for the KPI reports."""

from orderlens.plans.shared_sql import DELIVERY_DAYS_EXPR, DELAYED_COUNT_EXPR, half_up

_FACTS_JOIN_CUSTOMERS = "fact_orders JOIN dim_customers USING (customer_id)"
_FACTS_JOIN_PRODUCTS = "fact_orders JOIN dim_products USING (product_id)"
_FACTS_JOIN_DIMENSIONS = f"{_FACTS_JOIN_CUSTOMERS} JOIN dim_products USING (product_id)"
_YEAR_COLUMN = "year(order_date)::INT AS yr"


def _totals_subquery(keys: str, from_clause: str = "fact_orders") -> str:
    """Build a subquery that aggregates unrounded measures by ``keys``."""
    return f"""(
    SELECT {keys}, count(*) AS lines, sum(sales) AS amount, count(DISTINCT order_id) AS order_ids,
        count(DISTINCT customer_id) AS customer_ids, min(order_date) AS earliest, max(order_date) AS latest,
        sum({DELIVERY_DAYS_EXPR}) AS waited, min({DELIVERY_DAYS_EXPR}) AS min_days, max({DELIVERY_DAYS_EXPR}) AS max_days, {DELAYED_COUNT_EXPR} AS late
    FROM {from_clause} GROUP BY ALL
    )"""


_ROUNDED_SALES = half_up("amount", 0)
_AVG_LINE_VALUE = half_up("amount", 2, per="lines")
_AVG_ORDER_VALUE = half_up("amount", 2, per="order_ids")
_AVG_DELIVERY_DAYS = half_up("waited", 1, per="lines")
_DELAY_RATE = half_up("100 * late", 1, per="lines")

ANNUAL_KPIS = f"""
WITH years AS (
    SELECT *, round(amount, 2) AS cents, lag(round(amount, 2)) OVER (ORDER BY yr) AS earlier FROM {_totals_subquery(_YEAR_COLUMN)}
)
SELECT yr, order_ids AS total_orders, cents::DOUBLE AS total_sales, customer_ids AS active_customers,
    {half_up("100 * (cents - earlier)", 1, per="earlier")} AS yoy_growth_pct
FROM years
"""

MONTHLY_TREND = f"""
WITH months AS (
    SELECT *, sum(amount) OVER (PARTITION BY label[:4] ORDER BY label) AS so_far
    FROM {_totals_subquery("strftime(order_date, '%Y-%m') AS label")}
)
SELECT label AS "month", order_ids AS orders, {half_up("amount", 2)} AS monthly_sales, {_AVG_LINE_VALUE} AS avg_order_line,
    {half_up("so_far", 2)} AS ytd_sales
FROM months
"""

REGIONAL_PERFORMANCE = f"""
SELECT region, order_ids AS total_orders, customer_ids AS customers, {_ROUNDED_SALES} AS total_sales,
    {half_up("100 * amount", 1, per="sum(amount) OVER ()")} AS pct_of_revenue, {_AVG_ORDER_VALUE} AS avg_order_value,
    {_AVG_DELIVERY_DAYS} AS avg_delivery_days, {_DELAY_RATE} AS delay_rate_pct
FROM {_totals_subquery("region", _FACTS_JOIN_CUSTOMERS)}
"""

CATEGORY_BREAKDOWN = f"""
SELECT category, sub_category, lines AS line_items, {_ROUNDED_SALES} AS total_sales,
    {half_up("amount", 0, per="lines")} AS avg_sale,
    {half_up("100 * amount", 1, per="sum(amount) OVER (PARTITION BY category)")} AS pct_within_category
FROM {_totals_subquery("category, sub_category", _FACTS_JOIN_PRODUCTS)}
"""

CUSTOMER_LIFETIME_VALUE = f"""
WITH buyers AS (
    SELECT *, (SELECT max(order_date) + 1 FROM fact_orders) - latest AS idle
    FROM {_totals_subquery("customer_id, customer_name, segment, region", _FACTS_JOIN_CUSTOMERS)}
)
SELECT customer_id, customer_name, segment, region, order_ids AS order_count, {half_up("amount", 2)} AS lifetime_value,
    {_AVG_LINE_VALUE} AS avg_order_line, earliest AS first_order, latest AS last_order,
    if(idle > 365, 'Churn Risk', if(idle > 180, 'At Risk', 'Active')) AS churn_status,
    row_number() OVER (ORDER BY round(amount, 2) DESC, customer_id) AS value_rank
FROM buyers
"""

TOP_CUSTOMERS = f"SELECT * EXCLUDE (value_rank) FROM ({CUSTOMER_LIFETIME_VALUE}) WHERE value_rank <= 10"

SEGMENT_ANALYSIS = f"""
SELECT segment, customer_ids AS customers, order_ids AS orders, {_ROUNDED_SALES} AS total_sales,
    {_AVG_LINE_VALUE} AS avg_order_line, {_AVG_ORDER_VALUE} AS avg_order_value
FROM {_totals_subquery("segment", _FACTS_JOIN_CUSTOMERS)}
"""

SHIP_MODE_PERFORMANCE = f"""
SELECT ship_mode, lines AS total_rows, {_AVG_DELIVERY_DAYS} AS avg_delivery_days, min_days, max_days, late AS delayed_count,
    {_DELAY_RATE} AS delay_rate_pct
FROM {_totals_subquery("ship_mode")}
"""

STATE_SALES = f"""
SELECT state, region, order_ids AS orders, customer_ids AS customers, {_ROUNDED_SALES} AS total_sales,
    {_AVG_DELIVERY_DAYS} AS avg_delivery_days, {_DELAY_RATE} AS delay_rate_pct
FROM {_totals_subquery("state, region", _FACTS_JOIN_CUSTOMERS)}
"""

NEW_VS_RETURNING = f"""
WITH visits AS (SELECT DISTINCT customer_id, {_YEAR_COLUMN} FROM fact_orders), judged AS (
    SELECT yr, EXISTS (FROM visits past WHERE past.customer_id = visits.customer_id AND past.yr < visits.yr) AS known
    FROM visits
)
SELECT yr, count(*) FILTER (NOT known) AS new_customers, count(*) FILTER (known) AS returning_customers
FROM judged GROUP BY ALL
"""

SHIP_MODE_BY_SEGMENT = f"""
SELECT segment, ship_mode, lines AS orders, {_ROUNDED_SALES} AS sales,
    {half_up("100 * lines", 1, per="sum(lines) OVER (PARTITION BY segment)")} AS pct_of_segment
FROM {_totals_subquery("segment, ship_mode", _FACTS_JOIN_CUSTOMERS)}
"""

TOP_PRODUCTS = f"""
SELECT product_id, product_name, category, sub_category, lines AS times_ordered, {_ROUNDED_SALES} AS total_sales,
    {half_up("amount", 0, per="lines")} AS avg_unit_sale
FROM {_totals_subquery("product_id, product_name, category, sub_category", _FACTS_JOIN_PRODUCTS)}
ORDER BY total_sales DESC, product_id LIMIT 10
"""

QUARTERLY_HEATMAP = f"""
SELECT region, yr, qtr, {_ROUNDED_SALES} AS sales, order_ids AS orders, {_DELAY_RATE} AS delay_pct
FROM {_totals_subquery(f"region, {_YEAR_COLUMN}, quarter(order_date)::INT AS qtr", _FACTS_JOIN_CUSTOMERS)}
"""

KPI_REPORT_EXPORT = " UNION ALL ".join(
    f"SELECT '{report}' AS report, count(*) AS row_count FROM ({query})"
    for report, query in {
        "annual_kpis": ANNUAL_KPIS,
        "monthly_trend": MONTHLY_TREND,
        "regional_performance": REGIONAL_PERFORMANCE,
        "category_breakdown": CATEGORY_BREAKDOWN,
        "top_customers": TOP_CUSTOMERS,
        "segment_analysis": SEGMENT_ANALYSIS,
        "ship_mode_performance": SHIP_MODE_PERFORMANCE,
        "state_sales": STATE_SALES,
        "new_vs_returning": NEW_VS_RETURNING,
        "ship_mode_by_segment": SHIP_MODE_BY_SEGMENT,
        "top_products": TOP_PRODUCTS,
        "quarterly_heatmap": QUARTERLY_HEATMAP,
    }.items()
)

EXECUTIVE_SNAPSHOT = f"""
SELECT {_ROUNDED_SALES} AS total_revenue, order_ids AS total_orders, customer_ids AS total_customers,
    {_AVG_ORDER_VALUE} AS avg_order_value, {_DELAY_RATE} AS overall_delay_rate_pct, earliest AS data_from, latest AS data_to
FROM {_totals_subquery("count(row_id) AS facts")}
"""

BEST_REGION = f"""
SELECT region, {_ROUNDED_SALES} AS sales FROM {_totals_subquery("region", _FACTS_JOIN_CUSTOMERS)} ORDER BY sales DESC, region LIMIT 1
"""

BEST_CUSTOMER = f"SELECT customer_name, lifetime_value AS ltv FROM ({CUSTOMER_LIFETIME_VALUE}) WHERE value_rank = 1"

BEST_SUB_CATEGORY = f"""
SELECT sub_category, {_ROUNDED_SALES} AS sales FROM {_totals_subquery("sub_category", _FACTS_JOIN_PRODUCTS)}
ORDER BY sales DESC, sub_category LIMIT 1
"""

EXECUTIVE_SUMMARY = f"""
SELECT * FROM ({EXECUTIVE_SNAPSHOT})
POSITIONAL JOIN ({BEST_REGION}) r (best_region, best_region_sales)
POSITIONAL JOIN ({BEST_CUSTOMER}) c (best_customer_name, best_customer_ltv)
POSITIONAL JOIN ({BEST_SUB_CATEGORY}) s (best_sub_category, best_sub_category_sales)
"""

COHORT_RETENTION = """
WITH members AS (
    SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month FROM fact_orders GROUP BY ALL
),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since,
    count(DISTINCT customer_id) AS active_customers, cohort_size,
    100 * count(DISTINCT customer_id) / cohort_size AS retention_pct, sum(sales)::DOUBLE AS sales
FROM fact_orders JOIN members USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
"""

DELAY_HOT_SPOTS = f"""
SELECT ship_mode, region, sub_category, lines AS line_count, late AS delayed_count, late / lines AS delay_rate,
    late / nullif(sum(late) OVER (), 0) AS share_of_delays,
    (late / lines) / nullif(sum(late) OVER same_mode / sum(lines) OVER same_mode, 0) AS lift
FROM {_totals_subquery("ship_mode, region, sub_category", _FACTS_JOIN_DIMENSIONS)}
WINDOW same_mode AS (PARTITION BY ship_mode)
"""

SEASONALITY_PROFILE = f"""
WITH months AS (
    SELECT *, rank() OVER (PARTITION BY category, yr ORDER BY amount DESC, mon) AS place,
        sum(amount) OVER (PARTITION BY category) AS overall
    FROM {_totals_subquery(f"category, {_YEAR_COLUMN}, month(order_date)::INT AS mon", _FACTS_JOIN_PRODUCTS)}
)
SELECT category, mon AS "month", sum(amount)::DOUBLE AS sales,
    12 * sum(amount) / nullif(max(overall), 0) AS seasonal_index,
    count(*) FILTER (place = 1) AS peak_years
FROM months GROUP BY ALL
"""

REVENUE_GROWTH_DRIVERS = f"""
WITH years AS (SELECT *, amount / order_ids AS worth FROM {_totals_subquery(f"region, {_YEAR_COLUMN}", _FACTS_JOIN_CUSTOMERS)})
SELECT this.region, this.yr, this.amount::DOUBLE AS sales, this.order_ids AS orders, this.worth AS avg_order_value,
    (this.amount - past.amount)::DOUBLE AS sales_change,
    (this.order_ids - past.order_ids) * past.worth AS volume_effect,
    (this.worth - past.worth) * this.order_ids AS value_effect
FROM years this LEFT JOIN years past ON past.region = this.region AND past.yr = this.yr - 1
"""

DASHBOARD_CUBE = f"""
SELECT yr, region, segment, category, count(*) AS line_count, sum(sales)::DOUBLE AS total_sales,
    count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
    sum(sales) / count(DISTINCT order_id) AS avg_order_value, {DELAYED_COUNT_EXPR} AS delayed_count
FROM (SELECT *, {_YEAR_COLUMN} FROM {_FACTS_JOIN_DIMENSIONS}) GROUP BY CUBE (yr, region, segment, category) HAVING count(*) > 0
"""

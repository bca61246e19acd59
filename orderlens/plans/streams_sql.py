"""DuckDB queries for the expected output of each streaming job after it has processed the full input table."""

from orderlens.plans.ingest_sql import PARSED_CTES
from orderlens.plans.refresh_sql import KPI_REGIONAL_MART
from orderlens.plans.shared_sql import (
    CLEANED_CTES,
    DELIVERY_DAYS_EXPR,
    IS_DELAYED_EXPR,
    DELAYED_COUNT_EXPR,
    TOTAL_SALES_EXPR,
    SHIPPED_CTES,
    TYPED_CTES,
)

STREAM_CSV_INGEST = f"""
WITH {PARSED_CTES}
SELECT received_on, count(*) FILTER (well_formed) AS staged_lines,
    count(*) FILTER (NOT well_formed) AS quarantined_lines,
    {TOTAL_SALES_EXPR}::DOUBLE AS staged_sales
FROM parsed GROUP BY ALL
"""

STREAM_ORDER_LINES_UPSERT = f"""
WITH {CLEANED_CTES}
SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, product_id, sales, {DELIVERY_DAYS_EXPR} AS delivery_days,
    {IS_DELAYED_EXPR} AS is_delayed
FROM cleaned
"""

STREAM_KPI_REGIONAL = KPI_REGIONAL_MART

STREAM_CUSTOMER_ACTIVITY = f"""
WITH {TYPED_CTES}, buyers AS (
    SELECT customer_id, min(order_date) AS first_order, max(order_date) AS last_order,
        count(DISTINCT order_id) AS frequency, {TOTAL_SALES_EXPR}::DOUBLE AS monetary,
        (max(max(order_date)) OVER () - max(order_date) + 1)::INT AS recency
    FROM typed WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id
)
SELECT *, if(recency > 365, 'Churn Risk', if(recency > 180, 'At Risk', 'Active')) AS churn_status FROM buyers
"""

STREAM_WEEKLY_DELAY_RATE = f"""
WITH {SHIPPED_CTES}
SELECT date_trunc('week', order_date)::DATE AS week_start, ship_mode, count(*) AS line_count,
    {DELAYED_COUNT_EXPR} AS delayed_count, 100 * avg({IS_DELAYED_EXPR}) AS delay_rate_pct, avg({DELIVERY_DAYS_EXPR}) AS avg_delivery_days
FROM shipped GROUP BY ALL
"""

STREAM_STAR_SALES = f"""
WITH {TYPED_CTES}
SELECT date_trunc('month', order_date)::DATE AS order_month, dim_customers.segment, dim_products.category,
    count(*) AS line_count, {TOTAL_SALES_EXPR}::DOUBLE AS total_sales
FROM typed LEFT JOIN dim_customers USING (customer_id) LEFT JOIN dim_products USING (product_id)
WHERE order_date IS NOT NULL GROUP BY ALL
"""

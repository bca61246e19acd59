"""DuckDB reference query for dashboard totals. SQL cannot reproduce the forecast or its months without orders."""

from orderlens.plans.rfm_sql import rfm_segments_cte
from orderlens.plans.shared_sql import CLEANED_CTES, TOTAL_SALES_EXPR

OBSERVED_PAGE_TOTALS = f"""
WITH {CLEANED_CTES}, named AS (SELECT * FROM cleaned WHERE customer_name IS NOT NULL), {rfm_segments_cte("rfm", "named")},
items AS (
    SELECT order_id, sales, unnest(['executive', 'regional', 'product', 'customers', 'forecast']) AS page,
        unnest([year(order_date)::TEXT, region, sub_category, rfm.segment, strftime(order_date, '%Y-%m')]) AS item
    FROM cleaned LEFT JOIN rfm USING (customer_id, customer_name)
)
SELECT page, item, count(*) AS line_count, count(DISTINCT order_id) AS orders, {TOTAL_SALES_EXPR}::DOUBLE AS sales
FROM items GROUP BY ALL
"""

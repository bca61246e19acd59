"""DuckDB queries for the RFM reports."""

from orderlens.plans.shared_sql import (
    DELAYED_COUNT_EXPR,
    TOTAL_SALES_EXPR,
    TYPED_CTES,
    all_not_null,
    half_even,
)

_VALID_LINES_CTES = f"{TYPED_CTES}, kept AS (SELECT * FROM typed WHERE {all_not_null(('customer_id', 'customer_name', 'order_date'))})"


def _quintile_score_sql(metric: str, table: str) -> str:
    """Build SQL for 1 plus the number of interpolated quintile edges below a value, scaling both by 5 for exactness."""
    edges = f"""(
        SELECT [ranked[k * (n - 1) // 5 + 1] * (5 - k * (n - 1) % 5)
            + ranked[least(k * (n - 1) // 5 + 2, n)] * (k * (n - 1) % 5) FOR k IN [1, 2, 3, 4]]
        FROM (SELECT list({metric} ORDER BY {metric}) AS ranked, count(*) AS n FROM {table})
    )"""
    return (
        "(1 + "
        + " + ".join(f"({edges}[{k}] < 5 * {metric})::INT" for k in range(1, 5))
        + ")"
    )


def rfm_segments_cte(name: str, lines_table: str) -> str:
    """Build the CTE ``name``, which scores and segments the customers in ``lines_table``."""
    return f"""{name}_metrics AS (
        SELECT customer_id, customer_name,
            ((SELECT max(order_date) FROM {lines_table}) - max(order_date) + 1)::INT AS recency,
            count(DISTINCT order_id) AS frequency, {TOTAL_SALES_EXPR} AS monetary,
            row_number() OVER (ORDER BY count(DISTINCT order_id), customer_id, customer_name) AS place
        FROM {lines_table} GROUP BY customer_id, customer_name
    ), {name}_scores AS (
        SELECT * EXCLUDE (place), 6 - {_quintile_score_sql("recency", f"{name}_metrics")} AS r_score,
            {_quintile_score_sql("place", f"{name}_metrics")} AS f_score, {_quintile_score_sql("monetary", f"{name}_metrics")} AS m_score
        FROM {name}_metrics
    ), {name} AS (
        SELECT *, r_score + f_score + m_score AS rfm_score, CASE
            WHEN r_score >= 4 AND f_score >= 4 THEN 'Champions'
            WHEN r_score >= 3 AND f_score >= 3 THEN 'Loyal Customers'
            WHEN r_score >= 4 THEN 'Recent Customers'
            WHEN f_score >= 3 THEN 'At Risk'
            WHEN r_score = 1 AND f_score = 1 THEN 'Lost'
            ELSE 'Potential Loyalists' END AS segment
        FROM {name}_scores
    )"""


_RFM_CTES = f"{_VALID_LINES_CTES}, {rfm_segments_cte('rfm', 'kept')}"

RFM_SEGMENTATION = (
    f"WITH {_RFM_CTES} SELECT * REPLACE (monetary::DOUBLE AS monetary) FROM rfm"
)

RFM_METRICS = f"SELECT customer_id, customer_name, recency, frequency, monetary FROM ({RFM_SEGMENTATION})"

RFM_SCORES = f"SELECT * EXCLUDE (segment) FROM ({RFM_SEGMENTATION})"

RFM_SEGMENT_SUMMARY = f"""
WITH {_RFM_CTES}, segments AS (
    SELECT segment, count(*) AS customers, {half_even("sum(recency)", 1, per="count(*)")} AS avg_recency,
        {half_even("sum(frequency)", 1, per="count(*)")} AS avg_frequency,
        {half_even("sum(monetary)", 1, per="count(*)")} AS avg_monetary,
        {half_even("sum(monetary)", 1)}::DECIMAL(20, 1) AS revenue
    FROM rfm GROUP BY segment
)
SELECT * EXCLUDE (revenue), revenue::DOUBLE AS total_revenue,
    {half_even("100 * revenue", 1, per="sum(revenue) OVER ()")} AS revenue_share_pct
FROM segments
"""

SEGMENT_DISTRIBUTION = f"""
WITH {_RFM_CTES}, segments AS (SELECT segment, count(*) AS customers, sum(monetary) AS amount FROM rfm GROUP BY segment)
SELECT segment, customers, amount::DOUBLE AS revenue,
    {half_even("100 * amount", 1, per="sum(amount) OVER ()")} AS revenue_share_pct
FROM segments
"""

RFM_PRIORITY_LISTS = f"""
WITH {_RFM_CTES}
SELECT segment, (row_number() OVER (PARTITION BY segment ORDER BY rfm.monetary DESC, customer_id, customer_name))::INT
    AS list_rank, customer_id, customer_name, recency, frequency, monetary::DOUBLE AS monetary, rfm_score
FROM rfm WHERE segment IN ('Champions', 'At Risk') QUALIFY list_rank <= 10
"""

TOP_CHAMPIONS = f"SELECT * FROM ({RFM_PRIORITY_LISTS}) WHERE segment = 'Champions'"

TOP_AT_RISK = f"SELECT * FROM ({RFM_PRIORITY_LISTS}) WHERE segment = 'At Risk'"

RFM_SCATTER = f"""
SELECT customer_id, customer_name, segment, recency, frequency, monetary / 80 AS bubble_size FROM ({RFM_SEGMENTATION})
"""

RFM_SEGMENT_MIGRATION = f"""
WITH {_RFM_CTES}, earlier AS (SELECT * FROM kept WHERE year(order_date) < (SELECT max(year(order_date)) FROM kept)),
{rfm_segments_cte("past", "earlier")}
SELECT coalesce(past.segment, 'New') AS from_segment, rfm.segment AS to_segment, count(*) AS customers,
    sum(rfm.monetary)::DOUBLE AS monetary
FROM rfm LEFT JOIN past USING (customer_id, customer_name) GROUP BY ALL
"""

RFM_DELAY_EXPOSURE = f"""
WITH {_RFM_CTES}
SELECT rfm.segment, count(DISTINCT row(customer_id, customer_name)) AS customers,
    count(DISTINCT row(customer_id, customer_name)) FILTER (ship_date - order_date > 5) AS delayed_customers,
    count(*) AS line_count, {DELAYED_COUNT_EXPR} AS delayed_lines,
    coalesce(sum(sales) FILTER (ship_date - order_date > 5), 0)::DOUBLE AS delayed_sales
FROM kept JOIN rfm USING (customer_id, customer_name) GROUP BY ALL
"""

"""DuckDB reference query for the backfill ledger."""

from orderlens.plans.ingest_sql import PARSED_CTES
from orderlens.plans.shared_sql import all_not_null, build_typed_ctes
from orderlens.schema import NOT_NULL_COLUMNS, PRIMARY_KEYS


def _new_rows_sql(table: str) -> str:
    """Build a CTE that selects the first valid line for each primary key not already in ``table``."""
    return f"""new_{table} AS (
        SELECT * FROM loadable ANTI JOIN {table} USING ({PRIMARY_KEYS[table]})
        QUALIFY row_number() OVER (PARTITION BY {PRIMARY_KEYS[table]} ORDER BY received_on, file_name, line_no) = 1
    )"""


def _daily_count_sql(table: str) -> str:
    return f"(SELECT count(*) FROM {table} WHERE received_on = days.received_on)"


WAREHOUSE_DAILY_BACKFILL = f"""
WITH {PARSED_CTES}, {build_typed_ctes("parsed")}, loadable AS (SELECT * FROM typed WHERE {all_not_null(NOT_NULL_COLUMNS)}),
{", ".join(map(_new_rows_sql, PRIMARY_KEYS))}, facts AS (
    SELECT order_date, ship_mode, sales, DATE '-infinity' AS since FROM fact_orders
    UNION ALL SELECT order_date, ship_mode, sales, received_on FROM new_fact_orders
), days AS (SELECT received_on, count(*) AS lines FROM parsed GROUP BY ALL), marts AS (
    SELECT received_on, count(DISTINCT row(order_date, ship_mode)) FILTER (since IS NOT NULL) AS mart_rows,
        count(since) AS mart_lines, coalesce(sum(sales), 0)::DOUBLE AS mart_sales
    FROM days LEFT JOIN facts ON since <= received_on GROUP BY ALL
)
SELECT received_on, lines - {_daily_count_sql("loadable")} AS rejected_lines,
    {_daily_count_sql("loadable")} - {_daily_count_sql("new_fact_orders")} AS repeated_lines,
    {_daily_count_sql("new_dim_customers")} AS customers_inserted,
    {_daily_count_sql("new_dim_products")} AS products_inserted,
    {_daily_count_sql("new_fact_orders")} AS facts_inserted, mart_rows, mart_lines, mart_sales
FROM days JOIN marts USING (received_on)
"""

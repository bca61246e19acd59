"""DuckDB SQL queries for the warehouse loads."""

from orderlens.plans.ingest_sql import PARSED_CTES
from orderlens.plans.shared_sql import (
    DELIVERY_DAYS_EXPR,
    IS_DELAYED_EXPR,
    DELAYED_COUNT_EXPR,
    LOADABLE_CTES,
    all_not_null,
    build_typed_ctes,
)
from orderlens.schema import (
    CUSTOMER_ATTRIBUTES,
    NOT_NULL_COLUMNS,
    PRIMARY_KEYS,
    TABLE_SCHEMAS,
)


def _exported_cte(table: str) -> str:
    columns = ", ".join(TABLE_SCHEMAS[table].names)
    return f"""{LOADABLE_CTES}, exported AS (
        SELECT {columns} FROM loadable
        QUALIFY row_number() OVER (PARTITION BY {PRIMARY_KEYS[table]} ORDER BY row_id, {columns}) = 1
    )"""


def _merged_cte(table: str) -> str:
    return f"""{_exported_cte(table)}, merged AS (
        SELECT *, false AS is_new FROM {table}
        UNION ALL BY NAME
        SELECT *, true AS is_new FROM exported ANTI JOIN {table} USING ({PRIMARY_KEYS[table]})
    )"""


DIM_CUSTOMERS = f"WITH {_exported_cte('dim_customers')} SELECT * FROM exported"

DIM_PRODUCTS = f"WITH {_exported_cte('dim_products')} SELECT * FROM exported"

FACT_ORDERS = f"""
WITH {_exported_cte("fact_orders")} SELECT *, {DELIVERY_DAYS_EXPR} AS delivery_days, {IS_DELAYED_EXPR} AS is_delayed FROM exported
"""

DIM_CUSTOMERS_MERGE = f"WITH {_merged_cte('dim_customers')} SELECT * FROM merged"

DIM_PRODUCTS_MERGE = f"WITH {_merged_cte('dim_products')} SELECT * FROM merged"

FACT_ORDERS_MERGE = f"""
WITH {_merged_cte("fact_orders")}
SELECT * EXCLUDE (is_new), {DELIVERY_DAYS_EXPR} AS delivery_days, {IS_DELAYED_EXPR} AS is_delayed, is_new FROM merged
"""

DAILY_SALES_MART_UPSERT = f"""
WITH {_merged_cte("fact_orders")}
SELECT order_date, ship_mode, count(DISTINCT order_id) AS orders, count(*) AS line_count,
    sum(sales)::DOUBLE AS total_sales, {DELAYED_COUNT_EXPR} AS delayed_count,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END AS change
FROM merged GROUP BY ALL
"""

STAR_SCHEMA_LOAD = f"""
WITH {PARSED_CTES}, {build_typed_ctes("parsed")},
loadable AS (SELECT * FROM typed WHERE {all_not_null(NOT_NULL_COLUMNS)}),
kept AS (SELECT * FROM loadable QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY file_name, line_no) = 1)
SELECT (SELECT count(DISTINCT customer_id) FROM loadable) AS customers,
    (SELECT count(DISTINCT product_id) FROM loadable) AS products,
    count(*) AS facts, min(order_date) AS first_order, max(order_date) AS last_order, sum(sales)::DOUBLE AS total_sales,
    (SELECT count(*) FROM parsed) - (SELECT count(*) FROM loadable) AS rejected_lines,
    (SELECT count(*) FROM loadable) - count(*) AS repeated_lines
FROM kept
"""

STAR_INCREMENTAL_LOAD = f"WITH {LOADABLE_CTES}" + "UNION ALL".join(f"""
    SELECT '{table}' AS table_name, count(held.{key}) AS rows_before,
        count(*) FILTER (held.{key} IS NULL) AS rows_inserted,
        count(*) FILTER (held.{key} = offered.{key}) AS keys_skipped, count(*) AS rows_after
    FROM {table} held FULL JOIN (SELECT DISTINCT {key} FROM loadable) offered ON held.{key} = offered.{key}
    """ for table, key in PRIMARY_KEYS.items())

FACT_TABLE_PUBLISH = f"""
SELECT year(order_date)::INT AS yr, count(*) AS line_count, sum(sales)::DOUBLE AS total_sales,
    sum({DELIVERY_DAYS_EXPR})::BIGINT AS total_delivery_days, {DELAYED_COUNT_EXPR} AS delayed_count
FROM fact_orders GROUP BY ALL
"""

STAR_SCHEMA_PUBLISH = f"""
SELECT region, category, count(*) AS line_count, sum(sales)::DOUBLE AS total_sales,
    sum({DELIVERY_DAYS_EXPR})::BIGINT AS total_delivery_days, {DELAYED_COUNT_EXPR} AS delayed_count, region_customers, category_products
FROM fact_orders
JOIN (SELECT *, count(*) OVER (PARTITION BY region) AS region_customers FROM dim_customers) USING (customer_id)
JOIN (SELECT *, count(*) OVER (PARTITION BY category) AS category_products FROM dim_products) USING (product_id)
GROUP BY ALL
"""

_ATTRIBUTES = ", ".join(CUSTOMER_ATTRIBUTES)

DIM_CUSTOMERS_HISTORY = f"""
WITH {LOADABLE_CTES}, days AS (
    SELECT * FROM loadable
    QUALIFY row_number() OVER (PARTITION BY customer_id, order_date ORDER BY row_id, {_ATTRIBUTES}) = 1
), starts AS (
    SELECT * FROM days
    QUALIFY [{_ATTRIBUTES}] IS DISTINCT FROM lag([{_ATTRIBUTES}]) OVER (PARTITION BY customer_id ORDER BY order_date)
), versions AS (
    SELECT customer_id, (row_number() OVER by_date)::INT AS version, {_ATTRIBUTES},
        order_date AS valid_from, lead(order_date) OVER by_date AS valid_to
    FROM starts WINDOW by_date AS (PARTITION BY customer_id ORDER BY order_date)
)
SELECT versions.*, count(*) AS line_count, sum(sales)::DOUBLE AS total_sales
FROM loadable ASOF JOIN versions ON loadable.customer_id = versions.customer_id AND order_date >= valid_from
GROUP BY ALL
"""

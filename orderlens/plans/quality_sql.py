"""DuckDB queries for the data quality checks."""

from orderlens.plans.shared_sql import (
    LOADABLE_CTES,
    TOTAL_SALES_EXPR,
    TEXT_COLUMNS,
    TYPED_CTES,
    all_not_null,
    try_parse_date,
    title_case,
    trim,
)
from orderlens.schema import (
    CUSTOMER_ATTRIBUTES,
    DATE_COLUMNS,
    EXPORT_COLUMNS,
    FACT_ATTRIBUTES,
    KEY_COLUMNS,
    MAX_WIDTHS,
    PRODUCT_ATTRIBUTES,
)


def _invalid_date_count_sql(name: str) -> str:
    return f"count(*) FILTER ({name} IS NOT NULL AND {try_parse_date(name)} IS NULL)"


_NEEDS_TRIM = " OR ".join(f"{name} <> {trim(name)}" for name in TEXT_COLUMNS)

CLEANSING_AUDIT = f"""
WITH {TYPED_CTES}, kept AS (SELECT row_id FROM typed WHERE {all_not_null(KEY_COLUMNS)})
SELECT count(*) AS rows_in,
    (SELECT count(*) FROM raw_order_lines WHERE {_NEEDS_TRIM}) AS rows_trimmed,
    count(*) FILTER (postal_code IS NULL) AS postal_filled,
    count(*) FILTER (segment <> {title_case("segment")}) AS segment_recased,
    {_invalid_date_count_sql("order_date")} AS bad_order_dates,
    {_invalid_date_count_sql("ship_date")} AS bad_ship_dates,
    (SELECT count(*) FROM typed WHERE ship_date < order_date) AS shipped_before_order,
    count(*) - (SELECT count(*) FROM kept) AS rows_rejected,
    (SELECT count(*) - count(DISTINCT row_id) FROM kept) AS rows_repeated,
    (SELECT count(DISTINCT row_id) FROM kept) AS rows_out
FROM trimmed
"""

_COLUMN_COUNTS = "UNION ALL".join(f"""
    SELECT '{name}' AS column_name, {MAX_WIDTHS.get(name, "NULL")}::INT AS max_width,
        count(*) FILTER ({name} IS NULL) AS null_count,
        count(*) FILTER (length({name}::TEXT) > {MAX_WIDTHS.get(name, "NULL")}) AS too_long_count,
        {_invalid_date_count_sql(name) if name in DATE_COLUMNS else "0::BIGINT"} AS bad_date_count
    FROM trimmed
    """ for name in EXPORT_COLUMNS)

CHECK_COLUMNS = f"""
WITH {TYPED_CTES}, counts AS ({_COLUMN_COUNTS})
SELECT *, if(column_name = 'postal_code', 0, null_count) + too_long_count + bad_date_count AS violations FROM counts
"""

CHECK_PRIMARY_KEY = """
WITH versions AS (SELECT *, count(*) AS copies FROM raw_order_lines GROUP BY ALL)
SELECT row_id, sum(copies)::BIGINT AS row_count, count(*) AS versions,
    CASE WHEN row_id IS NULL THEN 'null_key' WHEN count(*) = 1 THEN 'exact_copies' ELSE 'conflict' END AS problem
FROM versions GROUP BY row_id HAVING row_id IS NULL OR sum(copies) > 1
"""

CHECK_FOREIGN_KEYS = """
SELECT row_id, 'fk_customer' AS constraint_name, customer_id AS missing_id, sales
FROM fact_orders ANTI JOIN dim_customers USING (customer_id)
UNION ALL
SELECT row_id, 'fk_product', product_id, sales FROM fact_orders ANTI JOIN dim_products USING (product_id)
"""

TABLE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for table in ("dim_customers", "dim_products", "fact_orders")
)

FACT_SANITY = """
SELECT min(order_date) AS first_order, max(order_date) AS last_order, sum(sales)::DOUBLE AS total_sales,
    count(DISTINCT customer_id) AS customers, count(DISTINCT product_id) AS products
FROM fact_orders
"""

WAREHOUSE_SANITY = f"""
SELECT (SELECT count(*) FROM dim_customers) AS dim_customers_rows,
    (SELECT count(*) FROM dim_products) AS dim_products_rows,
    (SELECT count(*) FROM fact_orders) AS fact_orders_rows, *
FROM ({FACT_SANITY})
"""

CUSTOMER_IDS_CASELESS = f"""
WITH {TYPED_CTES}, spelled AS (SELECT row_id, customer_id AS spelling, sales FROM typed WHERE customer_id IS NOT NULL)
SELECT first(spelling ORDER BY row_id NULLS LAST, spelling) AS customer_id, count(DISTINCT spelling) AS spellings,
    count(*) AS line_count, {TOTAL_SALES_EXPR}::DOUBLE AS total_sales
FROM spelled GROUP BY strip_accents(lower(spelling))
"""


def _conflicts_sql(dimension: str, attributes: tuple[str, ...]) -> str:
    return f"""
    SELECT '{dimension}' AS dimension, {dimension}_id AS member_id, count(*) AS versions,
        sum(lines)::BIGINT AS line_count, max(lines) AS commonest_version_lines
    FROM (SELECT {dimension}_id, {", ".join(attributes)}, count(*) AS lines FROM recased GROUP BY ALL)
    WHERE {dimension}_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
    """


DIMENSION_CONFLICTS = f"""
WITH {TYPED_CTES}, recased AS (SELECT * REPLACE ({title_case("segment")} AS segment) FROM typed)
{_conflicts_sql("customer", CUSTOMER_ATTRIBUTES)} UNION ALL {_conflicts_sql("product", PRODUCT_ATTRIBUTES)}
"""

REGION_ATTRIBUTION_GAP = f"""
WITH {TYPED_CTES}, pairs AS (
    SELECT typed.region AS line_region, dim_customers.region AS customer_region, count(*) AS line_count,
        {TOTAL_SALES_EXPR} AS amount
    FROM typed LEFT JOIN dim_customers USING (customer_id) GROUP BY ALL
)
SELECT line_region, customer_region, line_count, amount::DOUBLE AS total_sales,
    100 * amount / nullif(sum(amount) OVER (PARTITION BY line_region), 0) AS pct_of_line_region
FROM pairs
"""

_UNCHANGED_CONDITION = " AND ".join(
    f"sent.{name} = held.{name}" for name in FACT_ATTRIBUTES
)

LOAD_RECONCILIATION = f"""
WITH {LOADABLE_CTES}, compared AS (
    SELECT count(sent.row_id) AS export_rows, max(held.sales) AS sales, CASE
        WHEN count(held.row_id) = 0 THEN 'export_only' WHEN count(sent.row_id) = 0 THEN 'warehouse_only'
        WHEN bool_and({_UNCHANGED_CONDITION}) THEN 'same' ELSE 'changed' END AS status
    FROM loadable sent FULL JOIN fact_orders held ON sent.row_id = held.row_id
    GROUP BY coalesce(sent.row_id, held.row_id)
)
SELECT status, count(compared.export_rows) AS row_ids, coalesce(sum(compared.export_rows), 0)::BIGINT AS export_rows,
    {TOTAL_SALES_EXPR}::DOUBLE AS warehouse_sales
FROM (VALUES ('export_only'), ('warehouse_only'), ('same'), ('changed')) statuses (status)
LEFT JOIN compared USING (status) GROUP BY status
"""

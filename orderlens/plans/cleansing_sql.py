"""DuckDB reference queries for the individual cleansing steps."""

from orderlens.plans.shared_sql import (
    DELIVERY_DAYS_EXPR,
    IS_DELAYED_EXPR,
    DEDUP_ORDER_BY,
    STANDARDIZED_CTE,
    TEXT_COLUMNS,
    TYPED_CTES,
    try_parse_date,
    trim,
)

CALENDAR_COLUMNS = """year(order_date)::INT AS order_year, month(order_date)::INT AS order_month,
    'Q' || quarter(order_date) AS order_quarter"""
REVENUE_BAND_COLUMN = """CASE WHEN sales >= 1000 THEN 'High (>$1K)' WHEN sales >= 200 THEN 'Medium ($200-$1K)'
    ELSE 'Low (<$200)' END AS revenue_band"""

_TRIMMED_COLUMNS = ", ".join(f"{trim(name)} AS {name}" for name in TEXT_COLUMNS)
_BLANK_TO_NULL_COLUMNS = ", ".join(
    f"nullif({name}, '') AS {name}" for name in TEXT_COLUMNS
)

TRIM_STRINGS = f"SELECT * REPLACE ({_TRIMMED_COLUMNS}) FROM raw_order_lines"

BLANK_TO_NULL = f"SELECT * REPLACE ({_BLANK_TO_NULL_COLUMNS}) FROM raw_order_lines"

FILL_POSTAL_CODE = f"WITH {TYPED_CTES}, {STANDARDIZED_CTE} SELECT row_id, postal_code FROM standardized"

DEDUP_ROWS = f"""
SELECT * FROM raw_order_lines WHERE row_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY {DEDUP_ORDER_BY}) = 1
"""

NORMALIZE_SEGMENT = (
    f"WITH {TYPED_CTES}, {STANDARDIZED_CTE} SELECT row_id, segment FROM standardized"
)

PARSE_DATES = f"WITH {TYPED_CTES} SELECT row_id, order_date, ship_date FROM typed"

DELIVERY_DAYS = f"WITH {TYPED_CTES} SELECT row_id, order_date, ship_date, {DELIVERY_DAYS_EXPR} AS delivery_days FROM typed"

DELAY_FLAG = f"WITH {TYPED_CTES} SELECT row_id, order_date, ship_date, {IS_DELAYED_EXPR} AS is_delayed FROM typed"

CALENDAR_PARTS = (
    f"WITH {TYPED_CTES} SELECT row_id, order_date, {CALENDAR_COLUMNS} FROM typed"
)

REVENUE_BAND = f"SELECT row_id, sales, {REVENUE_BAND_COLUMN} FROM raw_order_lines"

REJECTED_LINES = f"""
SELECT *, CASE
    WHEN row_id IS NULL THEN 'missing row_id'
    WHEN coalesce({trim("order_id")}, '') = '' THEN 'missing order_id'
    WHEN coalesce({trim("customer_id")}, '') = '' THEN 'missing customer_id'
    WHEN coalesce({trim("product_id")}, '') = '' THEN 'missing product_id'
    WHEN coalesce({trim("order_date")}, '') = '' THEN 'missing order_date'
    WHEN {try_parse_date(trim("order_date"))} IS NULL THEN 'unreadable order_date'
END AS reason
FROM raw_order_lines WHERE reason IS NOT NULL
"""

"""DuckDB queries for the daily refresh."""

from orderlens.plans.cleansing_sql import REVENUE_BAND_COLUMN, CALENDAR_COLUMNS
from orderlens.plans.ingest_sql import PARSED_CTES
from orderlens.plans.shared_sql import (
    CLEANED_CTES,
    DELIVERY_DAYS_EXPR,
    IS_DELAYED_EXPR,
    DEDUP_ORDER_BY,
    TOTAL_SALES_EXPR,
    STANDARDIZED_CTE,
    all_not_null,
    build_typed_ctes,
)
from orderlens.schema import EXPORT_COLUMNS, KEY_COLUMNS

_ENRICHED_CTES = f"""{CLEANED_CTES}, enriched AS (
    SELECT *, {DELIVERY_DAYS_EXPR} AS delivery_days, {IS_DELAYED_EXPR} AS is_delayed, {CALENDAR_COLUMNS}, {REVENUE_BAND_COLUMN} FROM cleaned
)"""

DAILY_ETL_REFRESH = f"WITH {_ENRICHED_CTES} SELECT * FROM enriched"

KPI_REGIONAL_MART = f"""
WITH {_ENRICHED_CTES}
SELECT region, order_year, order_quarter, {TOTAL_SALES_EXPR}::DOUBLE AS total_sales, count(DISTINCT order_id) AS order_count,
    avg(delivery_days) AS avg_delivery_days, sum(is_delayed)::BIGINT AS delayed_count
FROM enriched GROUP BY ALL
"""

KPI_CATEGORY_MART = f"""
WITH {_ENRICHED_CTES}
SELECT category, sub_category, order_year, {TOTAL_SALES_EXPR}::DOUBLE AS total_sales, count(*) AS line_items,
    avg(sales) AS avg_sale
FROM enriched GROUP BY ALL
"""

DAILY_ETL_RESTART = f"""
WITH {_ENRICHED_CTES}
SELECT 'order_lines' AS table_name, count(*) AS row_count, {TOTAL_SALES_EXPR}::DOUBLE AS total_sales FROM enriched
UNION ALL
SELECT 'kpi_regional', count(DISTINCT row(region, order_year, order_quarter)), {TOTAL_SALES_EXPR}::DOUBLE FROM enriched
UNION ALL
SELECT 'kpi_category', count(DISTINCT row(category, sub_category, order_year)), {TOTAL_SALES_EXPR}::DOUBLE FROM enriched
"""

DAILY_ETL_STRICT_IMPORT = f"""
WITH {PARSED_CTES}, accepted AS (SELECT * FROM parsed QUALIFY bool_and(well_formed) OVER (PARTITION BY file_name)),
{build_typed_ctes("accepted")}, {STANDARDIZED_CTE}
SELECT {", ".join(EXPORT_COLUMNS)}, file_name, line_no FROM standardized WHERE {all_not_null(KEY_COLUMNS)}
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY {DEDUP_ORDER_BY}, file_name, line_no) = 1
"""

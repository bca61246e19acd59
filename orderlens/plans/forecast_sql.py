"""DuckDB queries for the monthly series. Fitted forecasts have no SQL equivalent and are tested on accuracy."""

from orderlens.plans.shared_sql import TOTAL_SALES_EXPR, TYPED_CTES, all_not_null

_SERIES_CTES = f"""{TYPED_CTES}, sums AS (
    SELECT region, sub_category, date_trunc('month', order_date)::DATE AS ds, {TOTAL_SALES_EXPR} AS y
    FROM typed WHERE {all_not_null(("region", "sub_category", "order_date"))} GROUP BY ALL
), series AS (
    SELECT *, (rank() OVER (PARTITION BY region, sub_category ORDER BY ds))::INT AS month_index,
        rank() OVER (PARTITION BY region, sub_category ORDER BY ds DESC) <= 4 AS is_holdout
    FROM sums
)"""

MONTHLY_SERIES = f"""
WITH {TYPED_CTES}
SELECT date_trunc('month', order_date)::DATE AS ds, {TOTAL_SALES_EXPR}::DOUBLE AS y
FROM typed WHERE order_date IS NOT NULL GROUP BY ALL
"""

MONTHLY_SERIES_SPLIT = (
    f"WITH {_SERIES_CTES} SELECT * REPLACE (y::DOUBLE AS y) FROM series"
)

MONTHLY_SERIES_STATS = f"""
WITH {_SERIES_CTES}
SELECT region, sub_category, count(*) AS months, avg(y) AS mean_sales, max(y)::DOUBLE AS max_sales,
    min(y)::DOUBLE AS min_sales, first(ds ORDER BY y DESC, ds) AS peak_month, first(ds ORDER BY y, ds) AS low_month
FROM series GROUP BY ALL
"""

FUTURE_CALENDAR = f"""
WITH {_SERIES_CTES}, train AS (SELECT region, sub_category, ds FROM series WHERE NOT is_holdout)
SELECT * FROM train
UNION ALL
SELECT region, sub_category, (max(ds) + to_months(unnest(range(1, 11))::INT))::DATE
FROM train GROUP BY region, sub_category
"""

SEASONAL_BASELINE_ACCURACY = f"""
WITH {_SERIES_CTES}
SELECT this.region, this.sub_category, count(*) AS holdout_months, avg(abs(this.y - coalesce(past.y, 0))) AS mae,
    100 * avg(abs((this.y - coalesce(past.y, 0)) / nullif(this.y, 0))) AS mape
FROM series this LEFT JOIN series past
    ON past.region = this.region AND past.sub_category = this.sub_category AND past.ds = this.ds - INTERVAL 12 MONTH
WHERE this.is_holdout GROUP BY ALL
"""

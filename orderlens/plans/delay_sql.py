"""DuckDB reference queries for the exact parts of delay modelling. Fitted models are tested on accuracy instead."""

from orderlens.operators.features import TEXT_FEATURES
from orderlens.plans.shared_sql import IS_DELAYED_EXPR, SHIPPED_CTES

_LABEL_CODE_COLUMNS = ", ".join(
    f"(dense_rank() OVER (ORDER BY coalesce({name}, 'nan')) - 1)::INT AS {name}_code"
    for name in TEXT_FEATURES
)

DELAY_FEATURES = f"""
WITH {SHIPPED_CTES}
SELECT row_id, {_LABEL_CODE_COLUMNS}, month(order_date)::INT AS order_month, quarter(order_date)::INT AS order_quarter,
    {IS_DELAYED_EXPR} AS is_delayed
FROM shipped
"""

LABEL_CODES = (
    f"WITH {SHIPPED_CTES}, coded AS (SELECT *, {_LABEL_CODE_COLUMNS} FROM shipped) "
    + " UNION ".join(
        f"""SELECT '{name}' AS feature, coalesce({name}, 'nan') AS "value", {name}_code AS code FROM coded"""
        for name in TEXT_FEATURES
    )
)

STRATIFIED_FOLDS_AND_WEIGHTS = f"""
WITH labelled AS (SELECT row_id, {IS_DELAYED_EXPR} AS is_delayed FROM fact_orders)
SELECT row_id, is_delayed,
    (5 * (row_number() OVER (PARTITION BY is_delayed ORDER BY row_id) - 1) // count(*) OVER alike + 1)::INT AS fold,
    count(*) OVER () / (count(*) OVER alike * count(DISTINCT is_delayed) OVER ()) AS weight
FROM labelled WINDOW alike AS (PARTITION BY is_delayed)
"""

BASELINE_DELAY_ROC = f"""
WITH {SHIPPED_CTES}, scored AS (
    SELECT {IS_DELAYED_EXPR} AS late, sum({IS_DELAYED_EXPR}) OVER alike / count(*) OVER alike AS threshold
    FROM shipped WINDOW alike AS (PARTITION BY ship_mode, region, sub_category, month(order_date))
), counted AS (
    SELECT row_number() OVER falling AS point, threshold, (sum(sum(late)) OVER falling)::BIGINT AS true_positives,
        (sum(sum(1 - late)) OVER falling)::BIGINT AS false_positives
    FROM scored GROUP BY threshold WINDOW falling AS (ORDER BY threshold DESC)
    UNION ALL SELECT 0, NULL, 0, 0
), points AS (
    SELECT *, coalesce(true_positives / nullif(max(true_positives) OVER (), 0), 0) AS tpr,
        coalesce(false_positives / nullif(max(false_positives) OVER (), 0), 0) AS fpr,
        coalesce(true_positives / nullif(true_positives + false_positives, 0), 0) AS precision_score
    FROM counted
), strips AS (
    SELECT (fpr - lag(fpr) OVER (ORDER BY point)) * (tpr + lag(tpr) OVER (ORDER BY point)) / 2 AS area FROM points
)
SELECT *, (SELECT coalesce(sum(area), 0) FROM strips) AS auc FROM points
"""

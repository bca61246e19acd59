"""Monthly sales time series in long format: the series ``keys``, ``ds`` (first day of the month) and ``y``.

Without keys there is a single series. Each series has one row per month, so window partitions stay small.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    first,
    lit,
    min_by,
    month,
    row_number,
    struct,
    year,
)

from orderlens.functions.dates import month_start
from orderlens.functions.numbers import ratio, total

HOLDOUT_MONTHS = 4


def monthly_series(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sum exact sales per series and month. Lines with a null key or date are dropped; empty months are omitted."""
    return (
        lines.dropna(subset=[*keys, "order_date"])
        .groupBy(*keys, month_start("order_date").alias("ds"))
        .agg(total("sales").alias("y"))
    )


def series_stats(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the length, mean, maximum and minimum of each series. Ties resolve to the earliest month."""
    return series.groupBy(*keys).agg(
        count("*").alias("months"),
        ratio(F.sum("y"), count("*")).alias("mean_sales"),
        F.max("y").cast("double").alias("max_sales"),
        F.min("y").cast("double").alias("min_sales"),
        min_by("ds", struct(-col("y"), "ds")).alias("peak_month"),
        min_by("ds", struct("y", "ds")).alias("low_month"),
    )


def months_from_end(keys: Sequence[str]) -> Column:
    """Number each series' observed months in reverse chronological order, starting at 1."""
    return row_number().over(Window.partitionBy(*keys).orderBy(desc("ds")))


def holdout_split(
    series: DataFrame, keys: Sequence[str] = (), n: int = HOLDOUT_MONTHS
) -> DataFrame:
    """Add a 1-based chronological ``month_index`` and an ``is_holdout`` flag for the last ``n`` observed months."""
    month_index = row_number().over(Window.partitionBy(*keys).orderBy("ds"))
    return series.withColumns(
        {"month_index": month_index, "is_holdout": months_from_end(keys) <= n}
    )


def forecast_errors() -> dict[str, Column]:
    """Return the ``mae`` and ``mape`` aggregates of ``y`` against ``yhat``. MAPE excludes months with zero sales."""
    abs_error = F.abs(col("y") - col("yhat")).cast("double")
    return {"mae": avg(abs_error), "mape": avg(100 * ratio(abs_error, F.abs("y")))}


def forecast_accuracy(holdout: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the month count, MAE and MAPE of each series from actuals ``y`` and forecasts ``yhat``."""
    error_aggs = (expr.alias(name) for name, expr in forecast_errors().items())
    return holdout.groupBy(*keys).agg(count("*").alias("holdout_months"), *error_aggs)


def seasonal_baseline(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add a seasonal naive forecast ``yhat``: sales for the same month a year earlier, or 0 if missing."""
    prior_year_window = (
        Window.partitionBy(*keys)
        .orderBy(year("ds") * 12 + month("ds"))
        .rangeBetween(-12, -12)
    )
    return series.withColumn(
        "yhat", coalesce(first("y").over(prior_year_window), lit(0))
    )

"""Distributed forecasting of monthly time series.

Each series has one row per month and is shuffled to a single task for fitting. The result is a table
with one row of coefficients per series, from which predictions are computed with native column expressions.
"""

from collections.abc import Sequence
from statistics import NormalDist

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    col,
    concat,
    date_format,
    datediff,
    element_at,
    explode,
    get,
    greatest,
    inline,
    lit,
    month,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from orderlens.functions.numbers import HALF_EVEN
from orderlens.operators import trend_fit
from orderlens.operators.joins import join_summary
from orderlens.operators.series import HOLDOUT_MONTHS, holdout_split, months_from_end
from orderlens.session import get_shuffle_partitions

CHANGEPOINT_PRIOR_SCALE = 0.1
INTERVAL_WIDTH = 0.8
FORWARD_MONTHS = 6

# Serialize the fitting code with the task, so executors need NumPy and pandas but not this package.
cloudpickle.register_pickle_by_value(trend_fit)


def forecast_fit(
    train: DataFrame,
    keys: Sequence[str] = (),
    changepoint_prior_scale: float = CHANGEPOINT_PRIOR_SCALE,
) -> DataFrame:
    """Fit each series and return one row of trend, changepoint and seasonal coefficients per series.

    Series with fewer than two months are skipped. A larger ``changepoint_prior_scale`` makes the trend more flexible.
    """
    schema = StructType(
        [
            *(train.schema[key] for key in keys),
            *StructType.fromDDL(trend_fit.MODEL_SCHEMA),
        ]
    )
    columns = schema.names

    def fit_group(key: tuple, history: pd.DataFrame) -> pd.DataFrame:
        if len(history) < 2:
            return pd.DataFrame(columns=columns)
        return pd.DataFrame(
            [
                dict(zip(keys, key))
                | trend_fit.fit_series(history, changepoint_prior_scale)
            ]
        )

    history = train.select(*keys, "ds", col("y").cast("double"))
    if keys:
        # Series are small but expensive to fit. Repartition so Spark does not coalesce them into a few tasks by size.
        history = history.repartition(get_shuffle_partitions(train.sparkSession), *keys)
    return history.groupBy(*keys).applyInPandas(fit_group, schema)


def fit_before_holdout(
    series: DataFrame, keys: Sequence[str] = (), holdout: int = HOLDOUT_MONTHS
) -> DataFrame:
    """Run ``forecast_fit`` on each series, excluding its last ``holdout`` observed months."""
    return forecast_fit(
        holdout_split(series, keys, holdout).where(~col("is_holdout")), keys
    )


def _future_months(series: DataFrame, keys: Sequence[str], periods: int) -> DataFrame:
    last_months = (
        series.groupBy(*keys).agg(F.max("ds").alias("end")).dropna(subset=["end"])
    )
    month_offsets = last_months.withColumn(
        "step", explode(sequence(lit(1), lit(periods)))
    )
    return month_offsets.select(*keys, add_months("end", "step").alias("ds"))


def future_calendar(
    train: DataFrame,
    keys: Sequence[str] = (),
    periods: int = HOLDOUT_MONTHS + FORWARD_MONTHS,
) -> DataFrame:
    """Return each series' training months plus the next ``periods`` calendar months."""
    return train.select(*keys, "ds").unionByName(_future_months(train, keys, periods))


def _days_since(date: Column | str) -> Column:
    return greatest(datediff("ds", date), lit(0))


def forecast_predict(
    model: DataFrame,
    calendar: DataFrame,
    keys: Sequence[str] = (),
    interval_width: float = INTERVAL_WIDTH,
) -> DataFrame:
    """Add ``trend``, ``seasonal``, their sum ``yhat`` and a prediction interval to the calendar rows of fitted series.

    In-sample intervals are based on the residuals. Out-of-sample intervals use backtest errors from the last
    training year, scaled to the trend, because real seasonality grows with sales while the model's is additive.
    """
    changepoint_effects = zip_with(
        "changepoints", "slope_changes", lambda date, delta: delta * _days_since(date)
    )
    base_trend = col("level") + col("daily_slope") * datediff("ds", "first_month")
    trend = aggregate(changepoint_effects, base_trend, lambda acc, effect: acc + effect)
    days_ahead = _days_since("last_month")
    forecast_sd = when(
        days_ahead > 0, col("relative_error") * greatest(F.abs("trend"), "typical_size")
    )
    variance = (
        greatest("noise_sd", forecast_sd) ** 2 + col("drift_variance") * days_ahead**3
    )
    calendar_with_trend = join_summary(calendar, model, keys).withColumn("trend", trend)
    components = calendar_with_trend.select(
        *calendar.columns,
        "trend",
        element_at("month_effects", month("ds")).alias("seasonal"),
        (NormalDist().inv_cdf((1 + interval_width) / 2) * sqrt(variance)).alias(
            "margin"
        ),
    )
    yhat = col("trend") + col("seasonal")
    margin = col("margin")
    return components.withColumns(
        {"yhat": yhat, "yhat_lower": yhat - margin, "yhat_upper": yhat + margin}
    ).drop("margin")


def actual_vs_forecast(
    model: DataFrame,
    series: DataFrame,
    keys: Sequence[str] = (),
    periods: int = HOLDOUT_MONTHS + FORWARD_MONTHS,
) -> DataFrame:
    """Return actuals and predictions for the training months and the next ``periods`` calendar months.

    ``phase`` is ``train``, ``holdout`` (observed, but unseen by the model) or ``future`` (no actual).
    """
    actuals = join_summary(series, model.select(*keys, "last_month"), keys).select(
        *keys,
        "ds",
        when(col("ds") <= col("last_month"), "train")
        .otherwise("holdout")
        .alias("phase"),
        col("y").cast("double"),
    )
    calendar = future_calendar(actuals.where(col("phase") == "train"), keys, periods)
    calendar_with_actuals = calendar.join(actuals, [*keys, "ds"], "left").fillna(
        {"phase": "future"}
    )
    return forecast_predict(model, calendar_with_actuals, keys)


def forward_forecast(
    model: DataFrame,
    series: DataFrame,
    keys: Sequence[str] = (),
    n: int = FORWARD_MONTHS,
) -> DataFrame:
    """Forecast the ``n`` months after each series' last observation, rounded to whole units."""
    aliases = {
        "yhat": "forecast",
        "yhat_lower": "lower_bound",
        "yhat_upper": "upper_bound",
    }
    return forecast_predict(model, _future_months(series, keys, n), keys).select(
        *keys,
        "ds",
        date_format("ds", "MMM yyyy").alias("month_label"),
        *(
            HALF_EVEN(column, 0).cast("long").alias(name)
            for column, name in aliases.items()
        ),
    )


def with_forecast_total(
    forecast: DataFrame, keys: Sequence[str] = (), name: str = "six_month_total"
) -> DataFrame:
    """Add the per-series sum of the rounded monthly forecasts to the output of ``forward_forecast``."""
    return forecast.withColumn(name, F.sum("forecast").over(Window.partitionBy(*keys)))


def decompose_series(
    model: DataFrame, series: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Decompose observed monthly sales into ``trend``, ``seasonal`` and ``residual`` components."""
    components = forecast_predict(
        model, series.select(*keys, "ds", col("y").cast("double")), keys
    )
    return components.select(
        *keys,
        "ds",
        "y",
        "trend",
        "seasonal",
        (col("y") - col("yhat")).alias("residual"),
    )


def rolling_backtest(
    series: DataFrame,
    keys: Sequence[str] = (),
    holdouts: Sequence[int] = (4, 8, 12),
    horizon: int = HOLDOUT_MONTHS,
) -> DataFrame:
    """Run a rolling-origin backtest, refitting each series once per holdout size in ``holdouts``.

    Each fit excludes that many trailing months and forecasts the first ``horizon`` of them.
    Each cutoff is treated as a separate series, so all fits run in parallel.
    """
    backtest_keys = [*keys, "months_withheld"]
    splits = (
        series.select(
            *keys,
            "ds",
            col("y").cast("double"),
            months_from_end(keys).alias("from_end"),
        )
        .withColumn("months_withheld", explode(lit(list(holdouts))))
        .withColumn("horizon", col("months_withheld") - col("from_end") + 1)
    )
    model = forecast_fit(splits.where(col("horizon") < 1), backtest_keys)
    return forecast_predict(
        model, splits.where(col("horizon").between(1, horizon)), backtest_keys
    ).select(
        *backtest_keys,
        "horizon",
        "ds",
        "y",
        "yhat",
        F.abs(col("y") - col("yhat")).alias("abs_error"),
    )


def model_parameters(model: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Unpivot fitted models to one row per coefficient for inspection and auditing.

    ``position`` is the 1-based index of a slope change or the calendar month of a month effect.
    ``effective_from`` is the month in which a trend coefficient takes effect.
    """

    def build_entry(
        name: str,
        value: Column,
        start_date: Column | None = None,
        index: Column | None = None,
    ) -> Column:
        return struct(
            lit(name).alias("parameter"),
            (lit(1) if index is None else index + 1).alias("position"),
            (lit(None).cast("date") if start_date is None else start_date).alias(
                "effective_from"
            ),
            value.alias("value"),
        )

    fit_stat_columns = ("noise_sd", "typical_size", "relative_error", "converged")
    entries = concat(
        array(
            *(
                build_entry(name, col(name), col("first_month"))
                for name in ("level", "daily_slope")
            )
        ),
        transform(
            "slope_changes",
            lambda value, i: build_entry(
                "slope_change", value, get("changepoints", i), i
            ),
        ),
        transform(
            "month_effects",
            lambda value, i: build_entry("month_effect", value, index=i),
        ),
        array(
            build_entry("drift_variance", col("drift_variance"), col("last_month")),
            *(build_entry(name, col(name).cast("double")) for name in fit_stat_columns),
        ),
    )
    return model.select(*keys, "training_months", inline(entries))

"""Monthly sales forecasts from an export. The last four observed months of each series are held out from training."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col

from orderlens.operators import forecast, series
from orderlens.operators.cleansing import dated_lines
from orderlens.session import checkpointed, in_background
from orderlens.sources.csv_files import csv_sink
from orderlens.sources.tables import (
    resolve_output_folder,
    read_export,
    replace_table,
    replace_tables,
)

logger = logging.getLogger(__name__)

DETAIL_KEYS = ("region", "sub_category")

_PREDICTION_COLUMNS = ("yhat", "yhat_lower", "yhat_upper")


def _read_monthly_series(
    spark: SparkSession, source: str, keys: Sequence[str]
) -> DataFrame:
    return series.monthly_series(
        dated_lines(read_export(spark, source), *keys, "sales"), keys
    )


def _fit_models(
    spark: SparkSession, source: str, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the fitted models and their monthly series. The export is read once and each series is fitted once."""
    monthly = checkpointed(_read_monthly_series(spark, source, keys))
    model = checkpointed(forecast.fit_before_holdout(monthly, keys))
    if unconverged_count := model.filter(~col("converged")).count():
        logger.warning(
            "the fit of %d series did not converge; forecast_model_parameters names them",
            unconverged_count,
        )
    return model, monthly


def _predict_holdout(
    model: DataFrame, monthly: DataFrame, keys: Sequence[str]
) -> DataFrame:
    holdout = series.holdout_split(monthly, keys).filter("is_holdout")
    return forecast.forecast_predict(
        model, holdout.select(*keys, "ds", col("y").cast("double")), keys
    )


def monthly_series(
    spark: SparkSession, source: str, *, keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate sales by month, in total or per series."""
    return _read_monthly_series(spark, source, keys).withColumn(
        "y", col("y").cast("double")
    )


def monthly_series_split(
    spark: SparkSession, source: str, *, keys: Sequence[str] = DETAIL_KEYS
) -> DataFrame:
    """Return the monthly sales series with each month flagged as training or holdout."""
    return series.holdout_split(monthly_series(spark, source, keys=keys), keys)


def monthly_series_stats(
    spark: SparkSession, source: str, *, keys: Sequence[str] = DETAIL_KEYS
) -> DataFrame:
    """Return the length, mean, maximum and minimum of each monthly series."""
    return series.series_stats(_read_monthly_series(spark, source, keys), keys)


def future_calendar(
    spark: SparkSession, source: str, *, keys: Sequence[str] = DETAIL_KEYS
) -> DataFrame:
    """Return the forecast calendar for each series: its training months plus a ten-month horizon."""
    train = series.holdout_split(
        _read_monthly_series(spark, source, keys), keys
    ).filter(~col("is_holdout"))
    return forecast.future_calendar(checkpointed(train), keys)


def seasonal_baseline_accuracy(
    spark: SparkSession, source: str, *, keys: Sequence[str] = DETAIL_KEYS
) -> DataFrame:
    """Return the holdout MAE and MAPE of the seasonal naive baseline (same month of the previous year)."""
    baseline = series.seasonal_baseline(
        series.holdout_split(_read_monthly_series(spark, source, keys), keys), keys
    )
    return series.forecast_accuracy(baseline.filter("is_holdout"), keys)


def sales_forecast(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Forecast total monthly sales and write series statistics, holdout accuracy, the forward forecast and a CSV."""
    output = resolve_output_folder(spark, source, output)
    model, monthly = _fit_models(spark, source, ())
    predictions = checkpointed(
        forecast.actual_vs_forecast(model, monthly).orderBy("ds")
    )
    tables = {
        "series_stats": series.series_stats(monthly),
        "holdout_accuracy": series.forecast_accuracy(
            _predict_holdout(model, monthly, ())
        ),
        "forward_forecast": forecast.with_forecast_total(
            forecast.forward_forecast(model, monthly)
        ),
    }
    with in_background(spark) as submit:
        submit(
            csv_sink,
            predictions.select("ds", *_PREDICTION_COLUMNS),
            output,
            "forecast_csv",
        )
        replace_tables(spark, tables, output)
    return predictions.select("ds", "phase", "y", *_PREDICTION_COLUMNS, "trend")


def grouped_sales_forecast(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    keys: Sequence[str] = DETAIL_KEYS,
) -> DataFrame:
    """Forecast each series independently and export actuals, fitted values and 80% intervals as CSV."""
    model, monthly = _fit_models(spark, source, keys)
    predictions = forecast.actual_vs_forecast(model, monthly, keys)
    predictions = checkpointed(
        predictions.select(*keys, "ds", "phase", "y", *_PREDICTION_COLUMNS)
    )
    csv_sink(predictions, resolve_output_folder(spark, source, output), "forecast_csv")
    return predictions


def forecast_accuracy(
    spark: SparkSession, source: str, *, keys: Sequence[str] = DETAIL_KEYS
) -> DataFrame:
    """Return the holdout MAE and MAPE per series, with the same schema as ``seasonal_baseline_accuracy``."""
    return series.forecast_accuracy(
        _predict_holdout(*_fit_models(spark, source, keys), keys), keys
    )


def forecast_holdout_accuracy(
    spark: SparkSession, source: str, *, keys: Sequence[str] = ("region", "category")
) -> DataFrame:
    """Return actual and forecast sales for each holdout month, with the MAE and MAPE of its series."""
    errors = (
        error.over(Window.partitionBy(*keys)).alias(name)
        for name, error in series.forecast_errors().items()
    )
    return _predict_holdout(*_fit_models(spark, source, keys), keys).select(
        *keys, "ds", "y", "yhat", *errors
    )


def forward_forecast(
    spark: SparkSession,
    source: str,
    *,
    keys: Sequence[str] = ("region",),
    model: str | None = None,
) -> DataFrame:
    """Return a six-month forecast per series, rounded to whole units, with 80% intervals and the forecast total.

    To skip fitting, set ``model`` to the path of a table written by ``forecast_model_parameters`` for the same keys.
    """
    if model is None:
        fitted_model, monthly = _fit_models(spark, source, keys)
    else:
        fitted_model = spark.read.parquet(model)
        monthly = _read_monthly_series(spark, source, keys)
    return forecast.with_forecast_total(
        forecast.forward_forecast(fitted_model, monthly, keys), keys
    )


def forecast_trend_component(
    spark: SparkSession, source: str, *, keys: Sequence[str] = ("category",)
) -> DataFrame:
    """Decompose each series into trend, seasonal and residual components."""
    return forecast.decompose_series(*_fit_models(spark, source, keys), keys)


def forecast_rolling_backtest(
    spark: SparkSession, source: str, *, keys: Sequence[str] = ("region",)
) -> DataFrame:
    """Backtest each series by refitting at cutoffs 4, 8 and 12 months back to measure accuracy across the year."""
    return forecast.rolling_backtest(
        checkpointed(_read_monthly_series(spark, source, keys)), keys
    )


def forecast_model_parameters(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    keys: Sequence[str] = DETAIL_KEYS,
) -> DataFrame:
    """Fit every series, write the models to ``forecast_models``, and return one row per coefficient.

    ``forward_forecast`` can reuse the stored table to avoid refitting.
    """
    model = forecast.fit_before_holdout(_read_monthly_series(spark, source, keys), keys)
    stored_model = replace_table(
        model, resolve_output_folder(spark, source, output), "forecast_models"
    )
    return forecast.model_parameters(stored_model, keys)

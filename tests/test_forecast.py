import datetime
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from orderlens.operators import forecast, series, trend_fit
from orderlens.operators.cleansing import dated_lines
from orderlens.plans import forecast as plans
from orderlens.session import checkpointed, create_local_table
from orderlens.sources.tables import read_export
from tests.support import (
    assert_same_rows,
    parse_date,
    append_parquet_file,
    raw_line,
    collect_rows,
)

_KEYS = ("name",)
_STEP = np.arange(48)
_TREND = 1000 + 10 * _STEP + 25 * np.maximum(_STEP - 20, 0)
_SEASON = 200 * np.sin(2 * np.pi * _STEP / 12)
_SYNTHETIC_SERIES = (_TREND + _SEASON) * np.random.default_rng(0).normal(1, 0.01, 48)

_SERIES = {
    "planted": dict(enumerate(_SYNTHETIC_SERIES)),
    "other holdout": dict(enumerate([*_SYNTHETIC_SERIES[:44], 0, 0, 9e9, -5])),
    "zero": dict.fromkeys(range(30), 0),
    "credits": dict.fromkeys(range(30), -7),
    "gaps": {0: 5, 1: 9, 14: 2, 15: 7, 17: 1, 20: 3, 40: 8},
    "two months": dict(enumerate([1, 3, 2, 2, 2, 2])),
    "too short": dict.fromkeys(range(5), 1),
}


def _month(index: int) -> datetime.date:
    return datetime.date(2015 + index // 12, index % 12 + 1, 1)


@pytest.fixture(scope="module")
def monthly(spark):
    rows = [
        (name, _month(index), float(y))
        for name, values in _SERIES.items()
        for index, y in values.items()
    ]
    return create_local_table(spark, "name string, ds date, y double", rows)


@pytest.fixture(scope="module")
def model(monthly):
    return checkpointed(forecast.fit_before_holdout(monthly, _KEYS))


@pytest.fixture(scope="module")
def months(model, monthly) -> dict[str, pd.DataFrame]:
    forecast_pdf = (
        forecast.actual_vs_forecast(model, monthly, _KEYS).toPandas().sort_values("ds")
    )
    return {
        name: group.reset_index(drop=True)
        for name, group in forecast_pdf.groupby("name")
    }


def test_recovers_synthetic_trend_and_seasonality(months):
    synthetic = months["planted"]
    assert synthetic.phase.tolist() == ["train"] * 44 + ["holdout"] * 4 + ["future"] * 6
    assert synthetic.trend[:48].to_numpy() == pytest.approx(_TREND, rel=0.02)
    assert synthetic.seasonal[:48].to_numpy() == pytest.approx(_SEASON, abs=25)
    assert synthetic.yhat[44:48].to_numpy() == pytest.approx(
        _SYNTHETIC_SERIES[44:], rel=0.03
    )


def test_extrapolated_trend_is_linear_and_prediction_interval_widens(months):
    extrapolated = months["planted"][43:]
    daily_slopes = np.diff(extrapolated.trend) / np.diff(
        [date.toordinal() for date in extrapolated.ds]
    )
    assert daily_slopes == pytest.approx(daily_slopes[0])
    assert (np.diff(extrapolated.yhat_upper - extrapolated.yhat_lower) > 0).all()


def test_holdout_sales_do_not_affect_forecast(months):
    columns = ["yhat", "yhat_lower", "yhat_upper", "trend"]
    assert months["other holdout"][columns].equals(months["planted"][columns])


def test_edge_case_series_have_finite_ordered_bounds_or_are_skipped(months):
    assert set(months) == set(_SERIES) - {"too short"}
    for forecast_pdf in months.values():
        bounds = forecast_pdf[["yhat_lower", "yhat", "yhat_upper"]].to_numpy()
        assert np.isfinite(bounds).all() and (np.diff(bounds) >= 0).all()
    assert months["credits"].yhat.to_numpy() == pytest.approx(-7)
    assert months["zero"].yhat.to_numpy() == pytest.approx(0)


def test_horizon_covers_ten_calendar_months_after_training(months):
    gaps = months["gaps"]
    assert gaps.ds.tolist() == [_month(index) for index in (0, 1, *range(14, 25))]
    assert gaps.ds[gaps.phase == "holdout"].tolist() == [
        _month(index) for index in (15, 17, 20)
    ]
    assert gaps.y[gaps.phase == "future"].isna().all()


def test_forward_forecast_starts_after_last_observed_month_and_sums_rounded_values(
    model, monthly
):
    forecast_df = forecast.with_forecast_total(
        forecast.forward_forecast(model, monthly, _KEYS), _KEYS
    )
    rows = forecast_df.where("name = 'gaps'").orderBy("ds").collect()
    assert [row.month_label for row in rows] == [
        "Jun 2018",
        "Jul 2018",
        "Aug 2018",
        "Sep 2018",
        "Oct 2018",
        "Nov 2018",
    ]
    assert {row.six_month_total for row in rows} == {sum(row.forecast for row in rows)}


def test_components_sum_to_actuals_for_every_observed_month(model, monthly):
    components = forecast.decompose_series(model, monthly, _KEYS).toPandas()
    assert len(components) == monthly.count() - len(_SERIES["too short"])
    assert (
        components.trend + components.seasonal + components.residual
    ).to_numpy() == pytest.approx(components.y.to_numpy(), abs=1e-6)


def test_backtest_matches_fit_on_truncated_series(monthly):
    backtest_df = forecast.rolling_backtest(monthly, _KEYS).where(
        "name = 'planted' AND months_withheld = 8"
    )
    truncated_df = monthly.where(
        (col("name") == "planted") & (col("ds") < _month(44))
    ).drop("name")
    predictions_df = forecast.forecast_predict(
        forecast.fit_before_holdout(truncated_df), truncated_df
    ).orderBy("ds")
    expected = [
        (horizon, *row)
        for horizon, row in enumerate(
            collect_rows(predictions_df, "ds", "yhat")[-4:], 1
        )
    ]
    assert_same_rows(collect_rows(backtest_df, "horizon", "ds", "yhat"), expected)


def test_zero_sales_months_count_in_mae_but_not_in_mape(spark):
    holdout_df = create_local_table(
        spark, "y double, yhat double", [(100, 110), (-200, -180), (0, 30)]
    )
    assert collect_rows(series.forecast_accuracy(holdout_df)) == [(3, 20.0, 10.0)]


def test_saved_model_forecasts_without_refitting(spark, awkward_tables, tmp_path):
    parameters_df = plans.forecast_model_parameters(
        spark, awkward_tables, str(tmp_path)
    )
    saved_model_df = spark.read.parquet(str(tmp_path / "forecast_models"))
    assert (
        parameters_df.where("parameter = 'month_effect'").count()
        == 12 * saved_model_df.count()
        > 0
    )

    expected_df = plans.grouped_sales_forecast(spark, awkward_tables)
    columns = (*plans.DETAIL_KEYS, "ds", "yhat", "yhat_upper")
    actual_df = forecast.forecast_predict(
        saved_model_df, expected_df.select(*plans.DETAIL_KEYS, "ds"), plans.DETAIL_KEYS
    )
    assert_same_rows(
        collect_rows(actual_df, *columns), collect_rows(expected_df, *columns)
    )

    run_forecast = partial(
        plans.forward_forecast, spark, awkward_tables, keys=plans.DETAIL_KEYS
    )
    assert_same_rows(
        collect_rows(run_forecast(model=str(tmp_path / "forecast_models"))),
        collect_rows(run_forecast()),
    )


def test_total_forecast_beats_linear_baseline_on_train_and_mean_on_holdout(
    spark, sample_tables, tmp_path
):
    forecast_pdf = (
        plans.sales_forecast(spark, sample_tables, str(tmp_path))
        .toPandas()
        .sort_values("ds")
    )
    train = forecast_pdf[forecast_pdf.phase == "train"]
    holdout = forecast_pdf[forecast_pdf.phase == "holdout"]
    linear_sse = np.polyfit(np.arange(len(train)), train.y, 1, full=True)[1][0]
    assert ((train.y - train.yhat) ** 2).sum() < linear_sse
    assert train.y.between(train.yhat_lower, train.yhat_upper).mean() >= 0.7
    mae = (holdout.y - holdout.yhat).abs().mean()
    assert mae < 0.6 * (holdout.y - train.y.mean()).abs().mean()

    assert spark.read.parquet(
        f"{tmp_path}/holdout_accuracy"
    ).first().mae == pytest.approx(mae)
    assert (
        spark.read.parquet(f"{tmp_path}/series_stats").first().months == len(train) + 4
    )
    assert spark.read.parquet(f"{tmp_path}/forward_forecast").count() == 6
    exported_df = spark.read.csv(f"{tmp_path}/forecast_csv", header=True)
    assert exported_df.columns == [
        "ds",
        "yhat",
        "yhat_lower",
        "yhat_upper",
    ] and exported_df.count() == len(forecast_pdf)


def test_holdout_metrics_match_mean_monthly_errors(spark, sample_tables):
    keys = ["region", "category"]
    holdout = plans.forecast_holdout_accuracy(spark, sample_tables).toPandas()
    abs_error = (holdout.y - holdout.yhat).abs()
    grouped_errors = holdout.assign(
        error=abs_error, relative=100 * abs_error / holdout.y.abs()
    ).groupby(keys)[["error", "relative"]]
    assert holdout[["mae", "mape"]].to_numpy() == pytest.approx(
        grouped_errors.transform("mean").to_numpy()
    )
    summary_df = plans.forecast_accuracy(spark, sample_tables, keys=keys).orderBy(*keys)
    assert np.array(collect_rows(summary_df, "mae", "mape")) == pytest.approx(
        grouped_errors.mean().to_numpy()
    )


def test_regional_forecasts_are_close_to_prior_year_sales(spark, sample_tables):
    first_half_df = plans.monthly_series(spark, sample_tables, keys=["region"]).where(
        col("ds").between(parse_date("2018-01-01"), parse_date("2018-06-01"))
    )
    prior_year_totals = dict(collect_rows(first_half_df.groupBy("region").sum("y")))
    forecast_totals = dict(
        collect_rows(
            plans.forward_forecast(spark, sample_tables), "region", "six_month_total"
        )
    )
    assert forecast_totals.keys() == prior_year_totals.keys()
    assert all(
        0.8 < forecast_totals[region] / prior_year_totals[region] < 1.6
        for region in prior_year_totals
    )


def test_sample_series_converge_and_non_convergence_is_reported(
    spark, sample_tables, monkeypatch
):
    convergence_df = plans.forecast_model_parameters(spark, sample_tables).where(
        "parameter = 'converged'"
    )
    assert convergence_df.count() >= 68 and set(
        collect_rows(convergence_df, "value")
    ) == {(1,)}
    monkeypatch.setattr(trend_fit, "_PATIENCE", 2)
    assert not trend_fit.fit_series(
        pd.DataFrame({"ds": map(_month, _STEP), "y": _SYNTHETIC_SERIES}), 0.1
    )["converged"]


def _beats_linear_baseline(train: pd.DataFrame, residuals: pd.Series) -> bool:
    days = [date.toordinal() for date in train.ds]
    return (residuals**2).sum() <= np.polyfit(days, train.y, 1, full=True)[1][0]


@pytest.mark.parametrize(
    "keys", [["region"], ["region", "category"], ["region", "sub_category"]]
)
def test_grouped_forecasts_beat_baselines_and_have_calibrated_intervals(
    spark, large_sample_tables, keys
):
    forecast_pdf = plans.grouped_sales_forecast(
        spark, large_sample_tables, keys=keys
    ).toPandas()
    train = forecast_pdf[forecast_pdf.phase == "train"]
    holdout = forecast_pdf[forecast_pdf.phase == "holdout"]
    assert all(
        _beats_linear_baseline(group, group.y - group.yhat)
        for _, group in train.groupby(keys)
        if len(group) >= 24
    )
    if "sub_category" in keys:
        assert (
            0.7
            <= holdout.y.between(holdout.yhat_lower, holdout.yhat_upper).mean()
            <= 0.9
        )

    group_sizes = (
        dated_lines(read_export(spark, large_sample_tables), *keys)
        .groupBy(keys)
        .count()
        .toPandas()
    )
    large_groups = holdout.merge(group_sizes[group_sizes["count"] >= 2000]).join(
        train.groupby(keys).y.mean().rename("usual"), on=keys
    )
    assert (
        0
        < (large_groups.y - large_groups.yhat).abs().sum()
        <= 0.9 * (large_groups.y - large_groups.usual).abs().sum()
    )


def test_backtest_beats_training_mean_baseline(spark, large_sample_tables):
    backtest = plans.forecast_rolling_backtest(spark, large_sample_tables).toPandas()
    sales = (
        plans.monthly_series(spark, large_sample_tables, keys=["region"])
        .toPandas()
        .sort_values("ds")
    )
    train_means = [
        sales.y[sales.region == row.region][: -row.months_withheld].mean()
        for row in backtest.itertuples()
    ]
    assert len(backtest) == 12 * backtest.region.nunique() > 0
    assert backtest.abs_error.sum() <= 0.8 * (backtest.y - train_means).abs().sum()


def test_trend_and_seasonality_explain_category_sales(spark, sample_tables):
    components = (
        plans.forecast_trend_component(spark, sample_tables)
        .toPandas()
        .sort_values("ds")
    )
    assert components.category.nunique() >= 3
    for _, group in components.groupby("category"):
        assert _beats_linear_baseline(group[:-4], group.residual[:-4])
        assert (
            group.groupby([date.month for date in group.ds]).seasonal.nunique() == 1
        ).all()
        slopes = np.diff(group.trend[-5:]) / np.diff(
            [date.toordinal() for date in group.ds[-5:]]
        )
        assert slopes == pytest.approx(slopes[0])


@pytest.mark.parametrize("lines", [[], [raw_line()]])
def test_insufficient_history_returns_empty_forecast(spark, tmp_path, lines):
    assert (
        plans.sales_forecast(
            spark, append_parquet_file(tmp_path, "raw_order_lines", lines)
        ).collect()
        == []
    )

"""Daily dashboard job: build the data for all five pages from one cleaned export and publish it as one release."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderlens.operators import dashboard, forecast, kpis, rfm, series
from orderlens.operators.cleansing import clean_lines, rejected_lines
from orderlens.plans.refresh import ReleaseWriter, new_release
from orderlens.session import bounded_tasks, checkpointed, in_background
from orderlens.sources.tables import resolve_output_folder, read_export


def _write_customer_page(release: ReleaseWriter, lines: DataFrame) -> DataFrame:
    return release.export(
        "customer_segments", release.table("customer_segments", rfm.rfm_segments(lines))
    )


def _write_forecast_page(release: ReleaseWriter, lines: DataFrame) -> DataFrame:
    monthly_sales = checkpointed(series.monthly_series(lines))
    monthly_forecast = forecast.actual_vs_forecast(
        checkpointed(forecast.fit_before_holdout(monthly_sales)), monthly_sales
    )
    monthly_forecast = monthly_forecast.select(
        "ds", "phase", "y", "yhat", "yhat_lower", "yhat_upper"
    ).orderBy("ds")
    return release.export("forecast", release.table("forecast", monthly_forecast))


def dashboard_refresh(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    run_date: datetime.date | None = None
) -> DataFrame:
    """Build and reconcile all five dashboard pages, publish them as one release and return their totals.

    The release contains all daily refresh outputs, plus ``headline_kpis``, ``annual_kpis``,
    ``customer_segments`` and ``forecast`` (both also exported as CSV) and ``page_totals``. A failed run leaves the
    previous release in place.
    """
    output = resolve_output_folder(spark, source, output)
    with new_release(spark, source, output, "dashboard", run_date=run_date) as release:
        raw = read_export(spark, source)
        with bounded_tasks(spark, raw.count()):
            lines = release.write_main_tables(
                clean_lines(raw, find_repeats_first=True), rejected_lines(raw)
            )
            with in_background(spark) as submit:
                segments_future = submit(_write_customer_page, release, lines)
                forecast_future = submit(_write_forecast_page, release, lines)
                submit(release.table, "headline_kpis", kpis.executive_snapshot(lines))
                submit(release.table, "annual_kpis", kpis.annual_kpis(lines))
            totals = release.table(
                "page_totals",
                dashboard.page_totals(
                    lines, segments_future.result(), forecast_future.result()
                ),
            )
            dashboard.reconcile_totals(totals, lines)
    return totals.withColumn("sales", col("sales").cast("double"))

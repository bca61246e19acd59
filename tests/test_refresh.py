import re
from pathlib import Path

import pytest

from orderlens.errors import ConfigurationError, OrderLensError
from orderlens.plans import refresh
from orderlens.sources.csv_files import read_csv_export
from orderlens.sources.database import JDBC_SETTING_PREFIX
from orderlens.sources.releases import get_current_release, read_published
from orderlens.sources.run_log import read_run_log
from orderlens.sources.tables import input_fingerprint
from tests.support import (
    assert_same_rows,
    parse_date,
    append_parquet_file,
    executed_plans,
    export,
    raw_line,
    collect_rows,
)


@pytest.fixture
def source(tmp_path) -> str:
    lines = [
        raw_line(1),
        raw_line(1),
        raw_line(2, 5, order_date="1/1/2018", ship_date="9/1/2018"),
        raw_line(None),
    ]
    return append_parquet_file(tmp_path / "in put", "raw_order_lines", lines)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "out")


def _outcomes(spark, output_dir: str, stage: str) -> list[str]:
    log_df = (
        read_run_log(spark, output_dir)
        .filter(f"stage = '{stage}'")
        .orderBy("logged_at")
    )
    return [outcome for (outcome,) in collect_rows(log_df, "outcome")]


def _published_ids(spark, output_dir: str) -> list[int]:
    return sorted(
        row_id
        for (row_id,) in collect_rows(
            read_published(spark, output_dir, "order_lines"), "row_id"
        )
    )


def test_run_publishes_tables_exports_and_quarantine(spark, source, output):
    tables = refresh.run_etl(spark, source, output, run_date=parse_date("2019-01-02"))
    assert list(tables) == ["order_lines", "kpi_regional", "kpi_category"]
    for name, df in tables.items():
        exported_df = read_csv_export(
            spark, f"{get_current_release(spark, output)}/csv/{name}", df.schema
        )
        assert df.count() == 2
        assert_same_rows(collect_rows(exported_df), collect_rows(df))
    assert collect_rows(read_published(spark, output, "quarantine"), "reason") == [
        ("missing row_id",)
    ]
    assert set(collect_rows(read_run_log(spark, output), "run_date")) == {
        (parse_date("2019-01-02"),)
    }


def test_run_scans_source_ids_once_and_full_rows_twice(
    spark, source, output, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.maxMetadataStringLength", "1000")
    plans = "".join(
        executed_plans(spark, lambda: refresh.run_etl(spark, source, output))
    )
    scans = re.findall(
        r"Location: .*raw_order_lines.*\n(?:PushedFilters.*\n)?ReadSchema: struct<(row_id.*|)>",
        plans,
    )
    assert sorted(columns.count(":") for columns in scans) == [1, 18, 18]


def test_stopped_run_publishes_nothing_and_restart_reuses_completed_stages(
    spark, source, output
):
    with pytest.raises(refresh.RunStopped):
        refresh.run_etl(spark, source, output, stop_after="order_lines")
    with pytest.raises(OrderLensError, match="nothing has been published"):
        get_current_release(spark, output)

    refresh.run_etl(spark, source, output)
    assert _published_ids(spark, output) == [1, 2]
    assert _outcomes(spark, output, "run") == [
        "started",
        "failed",
        "started",
        "succeeded",
    ]
    assert _outcomes(spark, output, "order_lines") == ["written", "kept"]


def test_readers_see_previous_release_until_new_release_is_complete(
    spark, source, output
):
    refresh.run_etl(spark, source, output)
    append_parquet_file(Path(source), "raw_order_lines", [raw_line(3)])
    with pytest.raises(refresh.RunStopped):
        refresh.run_etl(spark, source, output, stop_after="kpi_regional")
    assert _published_ids(spark, output) == [1, 2]

    # The input has changed again, so the stopped run's tables must not be reused.
    append_parquet_file(Path(source), "raw_order_lines", [raw_line(4)])
    tables = refresh.run_etl(spark, source, output)
    assert _published_ids(spark, output) == [1, 2, 3, 4]
    assert (
        sum(sales for (sales,) in collect_rows(tables["kpi_regional"], "total_sales"))
        == 35
    )


def test_restart_rewrites_partially_written_table(spark, source, output):
    with pytest.raises(refresh.RunStopped):
        refresh.run_etl(spark, source, output, stop_after="order_lines")
    table_dir = next(Path(output).glob("releases/*/order_lines"))
    (table_dir / "_SUCCESS").unlink()
    next(table_dir.rglob("*.parquet")).unlink()
    refresh.run_etl(spark, source, output)
    assert _published_ids(spark, output) == [1, 2]


def test_missing_input_is_logged_as_failure(spark, tmp_path, output):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        refresh.run_etl(spark, str(tmp_path / "nowhere"), output)
    assert _outcomes(spark, output, "run") == ["started", "failed"]


def test_catalog_table_fingerprint_changes_only_when_files_change(spark):
    spark.sql("CREATE DATABASE exports")
    append_to_table = export(spark, raw_line()).write.mode("append").saveAsTable
    append_to_table("exports.raw_order_lines")
    first, second = (input_fingerprint(spark, "catalog:exports") for _ in range(2))
    append_to_table("exports.raw_order_lines")
    assert first == second != input_fingerprint(spark, "catalog:exports")


def test_old_releases_expire_and_single_mart_refresh_is_rejected(spark, source, output):
    for _ in range(3):
        refresh.daily_etl_refresh(spark, source, output, keep_releases=2)
    assert [
        marker.parent.name for marker in Path(output).glob("releases/*/_EXPIRED")
    ] == ["version=0"]
    with pytest.raises(ConfigurationError, match="run the whole refresh"):
        refresh.kpi_regional_mart(spark, source, output)


def test_scoring_adds_delay_probability_to_published_lines(spark, source, output):
    refresh.etl_delay_scoring(spark, source, output)
    lines_df = read_published(spark, output, "order_lines")
    assert len(lines_df.columns) == 25
    assert dict(collect_rows(lines_df, "row_id", "delay_probability")) == pytest.approx(
        {1: 0, 2: 1}, abs=1e-3
    )


def test_run_writes_tables_to_configured_jdbc_database(
    spark, source, output, configure
):
    url = "jdbc:derby:memory:refresh;create=true"
    configure(f"{JDBC_SETTING_PREFIX}url", url)
    for name, df in refresh.run_etl(spark, source, output).items():
        assert_same_rows(collect_rows(spark.read.jdbc(url, name)), collect_rows(df))

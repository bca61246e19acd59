from types import SimpleNamespace

import pytest

from orderlens import cli
from orderlens.errors import ConfigurationError
from orderlens.session import run_concurrently, get_shared_folder
from orderlens.sources.releases import read_published
from orderlens.sources.tables import resolve_output_folder
from tests.support import csv_file, csv_record, collect_rows


def test_refresh_accepts_csv_input(spark, tmp_path):
    csv_path = tmp_path / "export.csv"
    csv_path.write_text(
        "\n".join(
            line["line_text"] for line in csv_file("export.csv", [csv_record(row_id=5)])
        )
    )
    argv = [
        "daily_etl_refresh",
        "--input",
        str(csv_path),
        "--output",
        f"{tmp_path}/out",
        "--run-date",
        "2019-01-02",
    ]
    assert cli.main(argv) == 0
    assert collect_rows(
        read_published(spark, f"{tmp_path}/out", "order_lines"), "row_id", "postal_code"
    ) == [(5, "05401")]


def test_report_accepts_options_and_writes_to_folder_named_after_job(
    spark, awkward_tables, tmp_path
):
    argv = [
        "top_customers",
        "--input",
        awkward_tables,
        "--output",
        str(tmp_path),
        "--n=2",
        "--as-of=2030-01-01",
    ]
    assert cli.main(argv) == 0
    assert (
        collect_rows(spark.read.parquet(f"{tmp_path}/top_customers"), "churn_status")
        == [("Churn Risk",)] * 2
    )


def test_failed_job_returns_nonzero_exit_code(spark, tmp_path):
    assert cli.main(["annual_kpis", "--input", str(tmp_path / "nowhere")]) == 1


def test_help_lists_all_jobs():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.discover_all_jobs())


def _fake_session(master: str, conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_default_output_uses_configured_shared_folder():
    cluster_session = _fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert resolve_output_folder(cluster_session, "hdfs:///tables", None).startswith(
        "hdfs:///shared/orderlens-"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_folder(master):
    with pytest.raises(ConfigurationError):
        get_shared_folder(_fake_session(master, {}))


def test_run_concurrently_preserves_result_order_and_propagates_exceptions(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])

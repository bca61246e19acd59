"""Check that every report with a DuckDB reference query returns exactly the same columns and rows as that query."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from orderlens.cli import discover_all_jobs
from orderlens.plans import explore, rfm
from tests.support import assert_matches_sql, write_empty_tables


def _reference_sql(report) -> str | None:
    module_name = f"{report.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), report.__name__.upper(), None)


REPORTS = {
    name: report
    for name, report in discover_all_jobs().items()
    if _reference_sql(report)
}

JOINS_TO_DIMENSIONS = [
    "regional_performance",
    "dashboard_cube",
    "check_foreign_keys",
    "region_attribution_gap",
    "delay_features",
    "stream_star_sales",
]


def _compare(spark, name: str, folder: str) -> None:
    assert_matches_sql(
        REPORTS[name](spark, folder), _reference_sql(REPORTS[name]), folder
    )


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(
    scope="module", params=["awkward_tables", "empty_tables", "sample_tables"]
)
def comparisons(request, spark) -> dict:
    """Return comparison futures by report name. They run concurrently because a small job leaves most cores idle."""
    folder = request.getfixturevalue(request.param)
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(_compare, spark, name, folder) for name in REPORTS}


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", JOINS_TO_DIMENSIONS)
def test_report_matches_reference_sql_without_broadcast(
    spark, awkward_tables, without_broadcast, name
):
    _compare(spark, name, awkward_tables)


@pytest.mark.parametrize(
    ("job", "tables"), [(explore.eda_report, 7), (rfm.rfm_segmentation, 3)]
)
def test_job_output_tables_match_reference_sql(
    spark, awkward_tables, tmp_path, job, tables
):
    job(spark, awkward_tables, str(tmp_path))
    table_paths = [
        path for path in tmp_path.iterdir() if not path.name.endswith("_csv")
    ]
    assert len(table_paths) == tables
    for path in table_paths:
        assert_matches_sql(
            spark.read.parquet(str(path)),
            _reference_sql(REPORTS[path.name]),
            awkward_tables,
        )

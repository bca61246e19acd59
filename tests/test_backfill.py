from pathlib import Path

import pytest

from orderlens.operators import marts
from orderlens.plans import backfill, backfill_sql
from orderlens.sources.tables import read_facts
from orderlens.sources.versions import Versions
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    csv_file,
    csv_record,
    customer,
    append_parquet_file,
    fact,
    product,
    collect_rows,
)

# The line "1,2" is synthetic, intentionally malformed test data.
_FIRST_DAYS = [
    *csv_file(
        "b.csv",
        [csv_record(row_id=2, sales=5), csv_record(row_id=1, customer_id="C2"), "1,2"],
        "2018-01-01",
    ),
    *csv_file(
        "a.csv",
        [csv_record(row_id=2, sales=1), csv_record(row_id=3, ship_mode="Same Day")],
        "2018-01-02",
    ),
    *csv_file("empty.csv", [], "2018-01-03"),
]
_LATER_DAY = csv_file(
    "c.csv", [csv_record(row_id=4, product_id="P2", sales=100)], "2018-01-04"
)


@pytest.fixture
def source(tmp_path) -> str:
    for name, row in {
        "dim_customers": customer(),
        "dim_products": product(),
        "fact_orders": fact(1),
    }.items():
        append_parquet_file(tmp_path / "in", name, [row])
    return append_parquet_file(tmp_path / "in", "order_csv_lines", _FIRST_DAYS)


def _interrupt(*_):
    raise InterruptedError


@pytest.mark.parametrize("stopped_at", ["in_date_order", "update_daily_sales"])
def test_interrupted_backfill_resumes_with_new_data_and_is_idempotent(
    spark, source, tmp_path, monkeypatch, stopped_at
):
    output = str(tmp_path / "out")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(backfill, stopped_at, _interrupt)
        backfill.warehouse_daily_backfill(spark, source, output)
    append_parquet_file(Path(source), "order_csv_lines", _LATER_DAY)
    backfill.warehouse_daily_backfill(spark, source, output)
    load_log = backfill.warehouse_daily_backfill(spark, source, output)

    assert collect_rows(load_log.orderBy("received_on").drop("received_on")) == [
        (1, 1, 1, 0, 1, 1, 2, 15),
        (0, 1, 0, 0, 1, 2, 3, 25),
        (0, 0, 0, 1, 1, 2, 4, 125),
    ]
    assert_matches_sql(load_log, backfill_sql.WAREHOUSE_DAILY_BACKFILL, source)
    facts = read_facts(spark, output)
    assert sorted(collect_rows(facts, "row_id", "sales")) == [
        (1, 10),
        (2, 5),
        (3, 10),
        (4, 100),
    ]
    rebuilt = marts.daily_sales(facts)
    assert_same_rows(
        collect_rows(Versions(spark, f"{output}/daily_sales").read(rebuilt.schema)),
        collect_rows(rebuilt),
    )
    quarantine = spark.read.parquet(f"{output}/quarantined_lines")
    assert collect_rows(quarantine, "file_name", "line_no", "reason") == [
        ("b.csv", 4, "wrong number of fields")
    ]

import os
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest

from orderlens.errors import ConfigurationError, DataQualityError
from orderlens.operators import quality
from orderlens.operators.cleansing import with_delivery
from orderlens.plans import explore, kpis, warehouse
from orderlens.sources.database import (
    JDBC_SETTING_PREFIX,
    create_database,
    jdbc_options,
    overwrite_table,
)
from orderlens.sources.tables import resolve_output_folder, read_facts, read_star
from tests.support import (
    assert_same_rows,
    csv_file,
    csv_record,
    customer,
    parse_date,
    append_parquet_file,
    fact,
    product,
    raw_line,
    collect_rows,
    make_star_schema,
    table,
)

_EXPORT = [
    raw_line(1, 999, region="East"),
    raw_line(
        3,
        5,
        customer_id="C2",
        product_id="P2",
        region="South",
        product_name="Later name",
    ),
    raw_line(
        2,
        7,
        customer_id="C2",
        product_id="P2",
        region="East",
        postal_code=None,
        order_date="2/3/2017",
    ),
    raw_line(
        2,
        7,
        customer_id="C2",
        product_id="P2",
        region="East",
        postal_code=None,
        order_date="2/3/2017",
    ),
    raw_line(4, ship_date=None, customer_id="C3"),
]


@pytest.fixture
def source(tmp_path) -> str:
    folder = tmp_path / "in"
    append_parquet_file(folder, "dim_customers", [customer(postal_code=None)])
    append_parquet_file(folder, "dim_products", [product()])
    append_parquet_file(
        folder, "fact_orders", [fact(1, sales="10.1234", order_id="O1")]
    )
    return append_parquet_file(folder, "raw_order_lines", _EXPORT)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "out")


def test_full_load_overwrites_tables_and_leaves_no_staging_tables(
    spark, tmp_path, output
):
    old_source = append_parquet_file(
        tmp_path / "old",
        "order_csv_lines",
        csv_file("z.csv", [csv_record(row_id=9, customer_id="C9")]),
    )
    warehouse.star_schema_load(spark, old_source, output, database="full_load")
    csv_lines = [
        *csv_file(
            "b.csv",
            [
                csv_record(row_id=2, sales=1),
                csv_record(row_id=1, region="East", postal_code=""),
            ],
        ),
        *csv_file(
            "a.csv",
            [
                csv_record(row_id=2, sales=50, ship_date="9/3/2017"),
                "cut off",
                csv_record(city=" "),
            ],
        ),
    ]
    new_source = append_parquet_file(tmp_path / "new", "order_csv_lines", csv_lines)
    totals = warehouse.star_schema_load(spark, new_source, output, database="full_load")

    assert collect_rows(totals) == [
        (1, 1, 2, parse_date("2017-03-01"), parse_date("2017-03-01"), 60.0, 2, 1)
    ]
    tables = sorted(entry.name for entry in spark.catalog.listTables("full_load"))
    assert tables == ["dim_customers", "dim_products", "fact_orders"]
    assert collect_rows(
        spark.table("full_load.dim_customers"), "region", "postal_code"
    ) == [("East", "00000")]
    facts = spark.table("full_load.fact_orders").orderBy("row_id")
    assert collect_rows(facts, "delivery_days", "is_delayed") == [(3, 0), (8, 1)]
    assert sorted(
        collect_rows(
            spark.read.parquet(f"{output}/quarantine"), "file_name", "line_no", "reason"
        )
    ) == [
        ("a.csv", 3, "wrong number of fields"),
        ("a.csv", 4, "missing city"),
    ]
    assert collect_rows(kpis.best_region(spark, "catalog:full_load")) == [
        ("East", 60.0)
    ]


def test_full_load_overwrites_tables_from_another_catalog_and_allows_incremental_load(
    spark, source, tmp_path, output
):
    csv_source = append_parquet_file(
        tmp_path / "drops", "order_csv_lines", csv_file("a.csv", [csv_record()])
    )
    relative_output = os.path.relpath(output)
    for database in ("first_session", "second_session"):
        assert collect_rows(
            warehouse.star_schema_load(
                spark, csv_source, relative_output, database=database
            ),
            "facts",
        ) == [(1,)]
    report = warehouse.star_incremental_load(
        spark, f"{source}/raw_order_lines.parquet", output
    )
    assert collect_rows(report, "rows_before", "rows_after") == [(1, 2), (1, 2), (1, 3)]


def test_full_load_supports_case_and_accent_insensitive_ids(spark, tmp_path, output):
    lines = [
        csv_record(row_id=row_id, customer_id=customer_id)
        for row_id, customer_id in enumerate(["é1", "E1", "e1", "E2"])
    ]
    source = append_parquet_file(
        tmp_path / "in", "order_csv_lines", csv_file("a.csv", lines)
    )
    warehouse.star_schema_load(
        spark, source, output, database="caseless_load", caseless_ids=True
    )
    facts = spark.table("caseless_load.fact_orders").orderBy("row_id")
    assert collect_rows(facts, "customer_id") == [("é1",), ("é1",), ("é1",), ("E2",)]


def test_incremental_load_inserts_only_new_keys_and_is_idempotent(
    spark, source, output
):
    first_report = warehouse.star_incremental_load(spark, source, output)
    assert collect_rows(first_report) == [
        ("dim_customers", 1, 1, 1, 2),
        ("dim_products", 1, 1, 1, 2),
        ("fact_orders", 1, 2, 1, 3),
    ]
    rerun_report = warehouse.star_incremental_load(spark, source, output)
    assert collect_rows(rerun_report) == [
        ("dim_customers", 2, 0, 2, 2),
        ("dim_products", 2, 0, 2, 2),
        ("fact_orders", 3, 0, 3, 3),
    ]

    loaded = read_star(spark, output)
    assert sorted(
        collect_rows(loaded.dim_customers, "customer_id", "region", "postal_code")
    ) == [
        ("C1", "West", None),
        ("C2", "East", "00000"),
    ]
    assert sorted(collect_rows(loaded.fact_orders, "row_id", "sales")) == [
        (1, Decimal("10.1234")),
        (2, 7),
        (3, 5),
    ]
    assert collect_rows(
        spark.read.parquet(f"{output}/quarantined_rows"), "row_id", "reason"
    ) == [(4, "missing ship_date")]
    assert read_facts(spark, source).count() == 1


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_incremental_load_counts_each_valid_key_once(
    spark, source, tmp_path, output, configure, threshold
):
    def load(name: str, *lines: dict) -> list[tuple]:
        report = warehouse.star_incremental_load(
            spark,
            append_parquet_file(tmp_path / name, "raw_order_lines", lines),
            output,
        )
        return collect_rows(report, "rows_inserted", "keys_skipped", "rows_after")

    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    warehouse.initialize_warehouse(spark, source, output)
    incomplete_lines = [
        raw_line(None),
        raw_line(7, customer_id=None),
        raw_line(8, product_id=" "),
    ]
    assert load("empty") == load("incomplete", *incomplete_lines) == [(0, 0, 1)] * 3
    # The version of line 2 dropped by deduplication still adds its customer and product, which share an id.
    lines = [raw_line(1), raw_line(2), raw_line(2, customer_id="X", product_id="X")]
    assert load("repeated", *lines, *lines, *incomplete_lines) == [(1, 1, 2)] * 3


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_foreign_key_violation_prevents_fact_inserts(
    spark, source, output, configure, monkeypatch, threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    monkeypatch.setattr(
        warehouse.star, "dim_products", lambda *_: table(spark, "dim_products", [])
    )
    with pytest.raises(DataQualityError, match=r"constraints: fk_product \(3\)$"):
        warehouse.star_incremental_load(spark, source, output)
    assert read_facts(spark, output).count() == 1


def test_existing_duplicate_key_fails_only_incremental_loads_with_that_key(
    spark, source, output, without_broadcast
):
    append_parquet_file(Path(source), "fact_orders", [fact(9), fact(9)])
    assert collect_rows(warehouse.star_incremental_load(spark, source, output))[-1] == (
        "fact_orders",
        3,
        2,
        1,
        5,
    )
    with pytest.raises(DataQualityError, match=r"pk_fact_orders \(1\)"):
        warehouse.star_incremental_load(
            spark,
            append_parquet_file(Path(source), "raw_order_lines", [raw_line(9)]),
            output,
        )


def test_rerun_completes_load_interrupted_after_dimension_writes(
    spark, source, output, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(quality, "check_foreign_keys", interrupt)
        warehouse.star_incremental_load(spark, source, output)
    report = warehouse.star_incremental_load(spark, source, output)
    assert collect_rows(report, "rows_inserted", "rows_after") == [
        (0, 2),
        (0, 2),
        (2, 3),
    ]


def test_rerun_does_not_commit_pending_files_from_killed_load(spark, source, output):
    pending_task_dir = f"{output}/fact_orders/_temporary/0/task_1_0001_m_000000"
    with_delivery(table(spark, "fact_orders", [fact(2)])).write.parquet(
        pending_task_dir
    )
    report = warehouse.star_incremental_load(spark, source, output)
    assert collect_rows(report)[-1] == ("fact_orders", 1, 2, 1, 3)

    with_delivery(table(spark, "fact_orders", [fact(2)])).write.parquet(
        pending_task_dir
    )
    assert collect_rows(warehouse.star_incremental_load(spark, source, output))[-1] == (
        "fact_orders",
        3,
        0,
        3,
        3,
    )


def test_first_load_preserves_existing_rows_in_output_warehouse(spark, source, output):
    table(spark, "fact_orders", [fact(1, sales=1), fact(50)]).write.parquet(
        f"{output}/fact_orders"
    )
    Path(output, "fact_orders", "_SUCCESS").unlink()
    warehouse.star_incremental_load(spark, source, output)
    assert sorted(collect_rows(read_facts(spark, output), "row_id", "sales")) == [
        (1, 1),
        (2, 7),
        (3, 5),
        (50, 10),
    ]


@pytest.mark.parametrize(
    "merge",
    [
        warehouse.dim_customers_merge,
        warehouse.dim_products_merge,
        warehouse.fact_orders_merge,
    ],
)
def test_merge_is_idempotent(spark, source, tmp_path, merge):
    first_result = merge(spark, source, str(tmp_path / "merged"))
    rerun_result = merge(
        spark, append_parquet_file(tmp_path / "merged", "raw_order_lines", _EXPORT)
    )
    assert set(collect_rows(rerun_result, "is_new")) == {(False,)}
    assert_same_rows(
        collect_rows(rerun_result.drop("is_new")),
        collect_rows(first_result.drop("is_new")),
    )


def test_merge_rejects_output_that_resolves_to_its_input(spark, source):
    for source_alias in (
        f"{source}/",
        os.path.relpath(source),
        f"catalog:{create_database(spark, source)}",
    ):
        with pytest.raises(ConfigurationError):
            resolve_output_folder(spark, source_alias, source)
    with pytest.raises(ConfigurationError):
        warehouse.dim_customers_merge(spark, source, source)


def test_daily_mart_upsert_counts_each_order_once_and_is_idempotent(
    spark, source, output
):
    first_result = warehouse.daily_sales_mart_upsert(spark, source, output).orderBy(
        "order_date"
    )
    metrics = collect_rows(
        first_result, "orders", "line_count", "total_sales", "change"
    )
    assert metrics == [(1, 2, 15.1234, "updated"), (1, 1, 7, "inserted")]
    rerun_result = warehouse.daily_sales_mart_upsert(spark, source, output)
    assert_same_rows(
        collect_rows(rerun_result.drop("change")),
        collect_rows(first_result.drop("change")),
    )


def test_daily_mart_matches_full_rebuild_regardless_of_load_and_upsert_order(
    spark, tmp_path, output
):
    def upsert(step: str, facts: list[dict], *lines: dict) -> list[tuple]:
        append_parquet_file(tmp_path / step, "fact_orders", facts)
        mart = warehouse.daily_sales_mart_upsert(
            spark,
            append_parquet_file(tmp_path / step, "raw_order_lines", lines),
            output,
        )
        return collect_rows(mart, "line_count", "total_sales", "change")

    stored_facts = [fact(1, sales=10)]
    assert upsert("first export", stored_facts, raw_line(2, 5)) == [(2, 15, "updated")]
    assert upsert("second export", stored_facts, raw_line(3, 7), raw_line(2, 1)) == [
        (3, 22, "updated")
    ]
    stored_facts += [fact(2, sales=5, order_id="O1")]
    assert upsert("loaded afterwards", stored_facts, raw_line(2, 5)) == [
        (3, 22, "kept")
    ]
    stored_facts += [fact(4, sales=100)]
    assert upsert("loaded before", stored_facts, raw_line(4, 100)) == [
        (4, 122, "updated")
    ]
    stored_facts += [fact(3, sales=8, order_id="O1")]
    assert upsert("loaded in another version", stored_facts) == [(4, 123, "updated")]


def test_customer_history_adds_version_when_city_reverts(spark, tmp_path, output):
    day_city_pairs = [(1, "A"), (2, "A"), (3, "B"), (3, "C"), (4, "A")]
    lines = [
        raw_line(row_id, order_date=f"{day}/3/2017", city=city)
        for row_id, (day, city) in enumerate(day_city_pairs)
    ]
    history = warehouse.dim_customers_history(
        spark,
        append_parquet_file(tmp_path / "in", "raw_order_lines", lines * 2),
        output,
    )
    assert sorted(
        collect_rows(history, "version", "city", "valid_to", "line_count")
    ) == [
        (1, "A", parse_date("2017-03-03"), 4),
        (2, "B", parse_date("2017-03-04"), 4),
        (3, "A", None, 2),
    ]
    line_versions = collect_rows(
        spark.read.parquet(f"{output}/versioned_lines"), "row_id", "version"
    )
    assert_same_rows(line_versions, list(enumerate([1, 1, 2, 2, 3])) * 2)


def test_publish_enforces_key_constraints_and_preserves_star_schema_on_failure(
    spark, source, output
):
    spark.sql("CREATE DATABASE dashboards")
    spark.range(5).write.saveAsTable("dashboards.dim_products")
    publish = partial(
        warehouse.star_schema_publish, spark, source, output, database="dashboards"
    )
    assert collect_rows(publish()) == [("West", "Office", 1, 10.1234, 3, 0, 1, 1)]

    append_parquet_file(
        Path(source),
        "fact_orders",
        [fact(2, days=6), fact(3, customer_id="c1", product_id="P1 ")],
    )
    assert collect_rows(publish()) == [("West", "Office", 2, 20.1234, 9, 1, 1, 1)]
    quarantined = spark.read.parquet(f"{output}/quarantine")
    assert collect_rows(quarantined, "row_id", "reason") == [
        (3, "unknown customer, unknown product")
    ]

    append_parquet_file(Path(source), "fact_orders", [fact(2)])
    with pytest.raises(DataQualityError, match="pk_fact_orders"):
        publish()
    assert spark.table("dashboards.fact_orders").count() == 2


def test_publish_overwrites_catalog_table_regardless_of_schema(spark, source):
    spark.sql("CREATE DATABASE reporting")
    spark.range(5).write.saveAsTable("reporting.fact_orders")
    for _ in range(2):
        assert collect_rows(
            warehouse.fact_table_publish(spark, source, database="reporting")
        ) == [(2017, 1, 10.1234, 3, 0)]


def test_publish_writes_to_configured_jdbc_database(spark, tmp_path, configure):
    # Use an in-process database so no server is needed; the credentials are dummy values.
    settings = {
        "url": "jdbc:derby:memory:reporting;create=true",
        "user": "tester",
        "password": "not-a-secret",
    }
    for name, value in settings.items():
        configure(JDBC_SETTING_PREFIX + name, value)
    source = append_parquet_file(
        tmp_path,
        "fact_orders",
        [fact(2**40, sales="-0.0001", days=6, ship_mode="Øver 夜")],
    )
    overwrite_table(spark.range(3), "fact_orders", jdbc_options(spark))

    assert collect_rows(warehouse.fact_table_publish(spark, source)) == [
        (2017, 1, -0.0001, 6, 1)
    ]
    published_facts = (
        spark.read.format("jdbc").options(dbtable="fact_orders", **settings).load()
    )
    assert collect_rows(published_facts) == collect_rows(
        with_delivery(read_facts(spark, source))
    )


def test_key_constraint_violations_fail_validation(spark):
    invalid_star = make_star_schema(
        spark, [fact(1), fact(1), fact(2, product_id="unknown")]
    )
    with pytest.raises(
        DataQualityError, match=r"fk_product \(1\), pk_fact_orders \(1\)"
    ):
        quality.require_no_violations(
            quality.primary_key_violations(invalid_star),
            quality.check_foreign_keys(invalid_star),
        )


def test_warehouse_uses_first_customer_region_and_export_uses_line_region(
    spark, tmp_path
):
    source = append_parquet_file(
        tmp_path,
        "raw_order_lines",
        [raw_line(2, 50, region="East"), raw_line(1, 100, region="West")],
    )
    assert collect_rows(warehouse.dim_customers(spark, source), "region") == [("West",)]
    assert collect_rows(explore.sales_by_region(spark, source)) == [
        ("East", 50.0),
        ("West", 100.0),
    ]

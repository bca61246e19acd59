"""Scalability tests for data skew handling, column pruning and cross join avoidance."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, spark_partition_id, when

from orderlens import session
from orderlens.operators import cleansing, joins
from orderlens.operators.joins import join_lookup_tables
from orderlens.operators.quality import primary_key_violations
from orderlens.operators.star import prefilter_for_lookup
from orderlens.plans import delay, explore, forecast, kpis, quality, warehouse
from orderlens.sources.tables import read_export
from tests.support import (
    assert_same_rows,
    append_parquet_file,
    executed_plans,
    fact,
    physical_plan,
    raw_line,
    collect_rows,
    make_star_schema,
)


def _make_skewed_tables(spark, hot_key: str):
    join_key = when(col("id") % 3 == 0, expr(hot_key)).otherwise(col("id") % 1000)
    skewed_df = spark.range(30_000, numPartitions=64).select(
        col("id").alias("row_id"), join_key.alias("key")
    )
    return skewed_df, spark.range(900).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )


@pytest.mark.parametrize(
    ("how", "hot_key"),
    [("inner", "7"), ("left", "null"), ("left_semi", "7"), ("left_anti", "950")],
)
def test_salted_join_matches_unsalted_join(spark, without_broadcast, how, hot_key):
    skewed_df, lookup_df = _make_skewed_tables(spark, hot_key)
    assert_same_rows(
        collect_rows(join_lookup_tables(skewed_df, {"key": lookup_df}, how)),
        collect_rows(skewed_df.join(lookup_df, "key", how)),
    )


@pytest.mark.parametrize("hot_key", ["7", "null"])
def test_hot_key_is_distributed_across_partitions(
    spark, without_broadcast, configure, hot_key
):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "32")
    skewed_df, lookup_df = _make_skewed_tables(spark, hot_key)
    partition_sizes_df = (
        join_lookup_tables(skewed_df, {"key": lookup_df}, "left")
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(size for _, size in partition_sizes_df.collect()) < 30_000 / 10


def test_lookup_table_is_broadcast_only_within_threshold(spark, configure):
    skewed_df, lookup_df = _make_skewed_tables(spark, "7")
    assert "_salt" not in physical_plan(
        join_lookup_tables(skewed_df, {"key": lookup_df})
    )
    configure("spark.sql.autoBroadcastJoinThreshold", "1000")
    assert "SortMergeJoin" in physical_plan(
        join_lookup_tables(skewed_df, {"key": lookup_df})
    )


def test_salted_lookup_uses_sort_merge_join_even_for_small_table(spark):
    skewed_df, lookup_df = _make_skewed_tables(spark, "7")
    joined_df = joins.join_salted_lookup(skewed_df, lookup_df, "key")
    assert (
        "SortMergeJoin" in physical_plan(joined_df)
        and joined_df.count() == skewed_df.join(lookup_df, "key").count()
    )


@pytest.mark.parametrize(
    ("limit", "join"), [(3, "BroadcastHashJoin"), (2, "SortMergeJoin")]
)
def test_ids_are_broadcast_only_within_limit(
    spark, configure, monkeypatch, limit, join
):
    configure("spark.sql.autoBroadcastJoinThreshold", "1")
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", limit)
    filtered_df = joins.filter_by_ids(spark.range(5), "id", spark.range(3), "left_anti")
    assert join in physical_plan(filtered_df) and sorted(collect_rows(filtered_df)) == [
        (3,),
        (4,),
    ]


@pytest.mark.parametrize(
    ("report", "scans"),
    [
        (explore.sales_by_region, [{"region", "sales"}]),
        (explore.delay_by_ship_mode, [{"order_date", "ship_date", "ship_mode"}]),
        (kpis.ship_mode_performance, [{"order_date", "ship_date", "ship_mode"}]),
        (
            kpis.category_breakdown,
            [{"product_id", "sales"}, {"product_id", "category", "sub_category"}],
        ),
    ],
)
def test_reports_prune_unused_columns(spark, awkward_tables, report, scans):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>", physical_plan(report(spark, awkward_tables))
    )
    assert [set(re.findall(r"(\w+):", schema)) for schema in schemas] == scans


@pytest.mark.parametrize(
    "report",
    [
        kpis.executive_summary,
        kpis.top_customers,
        quality.warehouse_sanity,
        explore.delivery_histogram,
        delay.baseline_delay_roc,
    ],
)
def test_global_aggregates_avoid_cross_joins_and_python_udfs(
    spark, awkward_tables, report
):
    assert not re.search(
        "Cartesian|NestedLoop|Python", physical_plan(report(spark, awkward_tables))
    )


def test_single_series_forecast_avoids_cross_join(spark, awkward_tables):
    assert not re.search(
        "Cartesian|NestedLoop",
        physical_plan(forecast.forward_forecast(spark, awkward_tables, keys=())),
    )


def test_eda_report_scans_source_twice(spark, awkward_tables, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")
    plans = executed_plans(spark, lambda: explore.eda_report(spark, awkward_tables))
    assert len(re.findall("Location: .*raw_order_lines", "".join(plans))) == 2


@pytest.mark.parametrize(
    "report",
    [
        kpis.ship_mode_by_segment,
        kpis.seasonality_profile,
        quality.region_attribution_gap,
    ],
)
def test_additive_reports_aggregate_before_joining(
    spark, awkward_tables, without_broadcast, report
):
    plan_nodes = re.findall(
        r"\n\(\d+\) (HashAggregate|Exchange|SortMergeJoin)",
        physical_plan(report(spark, awkward_tables)),
    )
    assert (
        plan_nodes[:3] == ["HashAggregate", "Exchange", "HashAggregate"]
        and "SortMergeJoin" in plan_nodes
    )


def test_small_incremental_load_filters_existing_facts_before_shuffle(
    spark, awkward_tables, tmp_path, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.maxMetadataStringLength", "1000")
    warehouse.initialize_warehouse(spark, awkward_tables, str(tmp_path))
    plans = executed_plans(
        spark,
        lambda: warehouse.star_incremental_load(spark, awkward_tables, str(tmp_path)),
    )
    id_scan_pattern = r"Location: .*/fact_orders\]\n(?:PushedFilters.*\n)?ReadSchema: struct<row_id:bigint>"
    nodes_after_scan = re.findall(
        id_scan_pattern + r"(?s:.*?)\n\(\d+\) (\w*Join|Exchange)", "".join(plans)
    )
    assert nodes_after_scan == ["BroadcastHashJoin"] * 2


def test_large_incremental_load_scans_staging_once_per_table_key_check_and_count(
    spark, awkward_tables, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.maxMetadataStringLength", "1000")
    plans = executed_plans(
        spark, lambda: warehouse.star_incremental_load(spark, awkward_tables)
    )
    (staging_dir,) = re.findall(
        r"Arguments: \S*/(orderlens-temporary-\w+), .*product_name", "".join(plans)
    )
    assert len(re.findall(f"Location: .*{staging_dir}", "".join(plans))) == 3 + 2 + 2


def test_existing_table_is_not_broadcast_when_prefilter_is_skipped(spark):
    existing_star = make_star_schema(spark, [fact(1)])
    ids_df = spark.range(10**9).toDF("row_id")
    lookup_df = prefilter_for_lookup(
        existing_star, existing_star._replace(fact_orders=ids_df)
    ).fact_orders
    assert re.findall(
        r"\n\(\d+\) (\w*Join)",
        physical_plan(ids_df.join(lookup_df, "row_id", "left_anti")),
    ) == ["SortMergeJoin"]


def test_incremental_load_scales_sort_partitions_with_row_count(
    spark, tmp_path, configure, monkeypatch
):
    configure("spark.sql.shuffle.partitions", "1")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1")
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    monkeypatch.setattr(session, "ROWS_PER_PARTITION", 100, raising=False)
    for name in ("dim_customers", "dim_products", "fact_orders"):
        append_parquet_file(tmp_path / "in", name, [])
    source = append_parquet_file(
        tmp_path / "in", "raw_order_lines", [raw_line(row_id) for row_id in range(600)]
    )
    report_df = warehouse.star_incremental_load(spark, source, str(tmp_path / "out"))
    assert collect_rows(report_df)[-1] == ("fact_orders", 0, 600, 0, 600)
    assert (
        max(
            pq.read_metadata(part_file).num_rows
            for part_file in tmp_path.glob("out/fact_orders/*.parquet")
        )
        < 150
    )


def test_bounded_tasks_keeps_smaller_partition_size_and_restores_conf_on_exit(
    spark, configure
):
    configure("spark.sql.files.maxPartitionBytes", "1k")
    original_conf = spark.conf.getAll
    with pytest.raises(InterruptedError), session.bounded_tasks(
        spark, 100 * session.ROWS_PER_PARTITION
    ):
        assert session.get_shuffle_partitions(spark) == 100
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1024"
        raise InterruptedError
    assert spark.conf.getAll == original_conf


def test_shuffle_partitions_scale_with_file_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "_FILE_BYTES_PER_PARTITION", 100)
    (tmp_path / "lines.txt").write_text("line\n" * 800)
    with session.bounded_tasks_by_size(spark.read.text(str(tmp_path / "lines.txt"))):
        assert session.get_shuffle_partitions(spark) == 40


def test_hot_key_duplicates_are_staged_in_small_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_PARTITION", 80)
    raw_df = read_export(
        spark, append_parquet_file(tmp_path, "raw_order_lines", [raw_line()] * 100)
    )
    original_conf = spark.conf.getAll
    _, rejected_df = cleansing.clean_and_rejected_lines(raw_df)
    assert len(rejected_df.inputFiles()) == 10 and spark.conf.getAll == original_conf


def test_primary_key_check_avoids_hash_aggregate_and_limits_rows_per_key_before_shuffle(
    spark,
):
    facts = [fact(row_id) for row_id in (1, 2, 2, 3, 3, 3, 3, None, None, None)]
    violations_df = primary_key_violations(make_star_schema(spark, facts))
    assert "HashAggregate" not in physical_plan(
        violations_df
    ) and "row_number(), 2, Partial" in physical_plan(violations_df)
    assert collect_rows(violations_df) == [("pk_fact_orders",)] * 3
    assert collect_rows(
        primary_key_violations(make_star_schema(spark, [fact(1), fact(None)]))
    ) == [("pk_fact_orders",)]

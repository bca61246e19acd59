"""Streaming results must match batch results regardless of micro-batch boundaries or where a run is interrupted."""

import random
import re
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from orderlens.plans import streams, streams_sql
from orderlens.plans.shared_sql import IS_DELAYED_EXPR, TYPED_CTES
from orderlens.streaming import monitors, order_lines
from orderlens.streaming.runner import read_table_stream, run_until_caught_up
from orderlens.streaming.sinks import ChangeLog
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    append_parquet_file,
    executed_plans,
    fact,
    physical_plan,
    raw_line,
    collect_rows,
)


def _read_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _split_into_batches(
    folder: str, name: str, num_batches: int = 3
) -> list[list[dict]]:
    rows = _read_rows(folder, name)
    random.Random(5).shuffle(rows)
    return [rows[start::num_batches] for start in range(num_batches)]


def _delete_last_commit(output: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash after the writes and force a replay of the batch."""
    commits_dir = Path(output, "checkpoint", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def inbox(tmp_path, awkward_tables) -> Path:
    for name in ("dim_customers", "dim_products", "fact_orders"):
        append_parquet_file(tmp_path / "in", name, _read_rows(awkward_tables, name))
    return tmp_path / "in"


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (streams.stream_csv_ingest, "order_csv_lines"),
        (streams.stream_order_lines_upsert, "raw_order_lines"),
        (streams.stream_kpi_regional, "raw_order_lines"),
        (streams.stream_customer_activity, "raw_order_lines"),
        (streams.stream_weekly_delay_rate, "raw_order_lines"),
        (streams.stream_star_sales, "raw_order_lines"),
    ],
)
def test_stream_matches_batch_result_with_out_of_order_rows_and_replay(
    spark, awkward_tables, inbox, output, job, table
):
    first_batch, second_batch, third_batch = _split_into_batches(awkward_tables, table)
    job(spark, append_parquet_file(inbox, table, first_batch), output)
    job(spark, append_parquet_file(inbox, table, second_batch), output)
    _delete_last_commit(output)
    result = job(spark, append_parquet_file(inbox, table, third_batch), output)
    assert_matches_sql(
        result, getattr(streams_sql, job.__name__.upper()), awkward_tables
    )


def test_backlog_is_processed_in_multiple_micro_batches(
    spark, awkward_tables, inbox, output
):
    for rows in _split_into_batches(awkward_tables, "raw_order_lines"):
        append_parquet_file(inbox, "raw_order_lines", rows)
    stream = read_table_stream(spark, str(inbox), "raw_order_lines", max_batch_bytes=1)
    run_until_caught_up(spark, monitors.weekly_delay_writer(stream, output))
    assert len(list(Path(output, "weekly_delays").glob("version=*"))) == 3
    assert_matches_sql(
        monitors.read_weekly_delays(spark, output),
        streams_sql.STREAM_WEEKLY_DELAY_RATE,
        awkward_tables,
    )


def _stop(*_):
    raise InterruptedError


def test_late_correction_is_applied_after_failure_between_line_and_mart_writes(
    spark, inbox, output, monkeypatch
):
    original_lines = [
        raw_line(1, 10, region="West"),
        raw_line(2, 5, region="East", order_date="5/1/2017"),
    ]
    streams.stream_kpi_regional(
        spark, append_parquet_file(inbox, "raw_order_lines", original_lines), output
    )
    source = append_parquet_file(
        inbox, "raw_order_lines", [raw_line(1, 7, region="East"), raw_line(None)]
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(order_lines, "add_to_totals", _stop)
        streams.stream_kpi_regional(spark, source, output)

    mart = streams.stream_kpi_regional(spark, source, output)
    assert collect_rows(mart, "region", "total_sales", "order_count") == [
        ("East", 12.0, 1)
    ]
    assert collect_rows(spark.read.parquet(f"{output}/quarantine"), "reason") == [
        ("missing row_id",)
    ]


def test_interrupted_write_loses_no_lines(spark, inbox, output):
    streams.stream_order_lines_upsert(
        spark,
        append_parquet_file(inbox, "raw_order_lines", [raw_line(1), raw_line(2**30)]),
        output,
    )
    source = append_parquet_file(inbox, "raw_order_lines", [raw_line(2)])
    streams.stream_order_lines_upsert(spark, source, output)
    _delete_last_commit(output)
    for file in Path(output, "order_lines", "batches-1-1").iterdir():
        file.unlink()
    assert sorted(
        collect_rows(streams.stream_order_lines_upsert(spark, source, output), "row_id")
    ) == [(1,), (2,), (2**30,)]


def test_micro_batch_writes_only_inserted_or_updated_lines(spark, inbox, output):
    def upsert_and_count_written(*lines: dict) -> int:
        files_before = set(Path(output).glob("order_lines/*/*.parquet"))
        streams.stream_order_lines_upsert(
            spark, append_parquet_file(inbox, "raw_order_lines", lines), output
        )
        files_after = set(Path(output).glob("order_lines/*/*.parquet"))
        assert files_before <= files_after
        return sum(
            pq.read_metadata(file).num_rows for file in files_after - files_before
        )

    assert upsert_and_count_written(*map(raw_line, range(100))) == 100
    assert (
        upsert_and_count_written(
            raw_line(5), raw_line(6, sales=11), raw_line(7, order_id=None)
        )
        == 0
    )
    assert (
        upsert_and_count_written(raw_line(100), raw_line(101), raw_line(8, sales=9))
        == 3
    )
    sales = collect_rows(order_lines.read_order_lines(spark, output), "row_id", "sales")
    assert sorted(sales) == [
        (row_id, 9 if row_id == 8 else 10) for row_id in range(102)
    ]


def test_change_log_write_reuses_deduplication_shuffle(spark, inbox, output):
    for ids in (range(50, 0, -1), range(100, 40, -1)):
        source = append_parquet_file(
            inbox, "raw_order_lines", [raw_line(row_id) for row_id in ids]
        )
        plans = executed_plans(
            spark, partial(streams.stream_order_lines_upsert, spark, source, output)
        )
        (write_plan,) = (
            plan
            for plan in plans
            if re.search(r"Arguments: \S*/order_lines/batches-", plan)
        )
        assert set(re.findall(r"hashpartitioning\((\w+)#", write_plan)) == {"row_id"}
        assert "row_number(), 1, Partial" in write_plan
    ids_per_file = [
        pq.read_table(file)["row_id"].to_pylist()
        for file in Path(output).glob("order_lines/*/*.parquet")
    ]
    assert sum(map(len, ids_per_file)) == 100 and all(
        ids == sorted(ids) for ids in ids_per_file
    )


def test_read_joins_only_id_ranges_with_corrections(
    spark, inbox, output, without_broadcast
):
    def upsert(*lines: dict):
        return streams.stream_order_lines_upsert(
            spark, append_parquet_file(inbox, "raw_order_lines", lines), output
        )

    upsert(raw_line(1), raw_line(2**30))
    assert "Exchange" not in physical_plan(upsert(raw_line(1), raw_line(2**30 + 1)))
    corrected = upsert(raw_line(2**30, sales=9))
    assert "Not(EqualTo(id_range,256))" in physical_plan(corrected)
    assert sorted(collect_rows(corrected, "row_id", "sales")) == [
        (1, 10),
        (2**30, 9),
        (2**30 + 1, 10),
    ]


def test_upsert_handles_empty_batches_nulls_duplicates_and_extreme_ids(
    spark, inbox, output
):
    def upsert(*lines: dict) -> list[tuple]:
        table = streams.stream_order_lines_upsert(
            spark, append_parquet_file(inbox, "raw_order_lines", lines), output
        )
        return sorted(collect_rows(table, "row_id", "sales"))

    assert (
        upsert()
        == upsert(raw_line(None), raw_line(None), raw_line(0, order_id=" "))
        == []
    )
    lines = [raw_line(-1, sales=None), raw_line(0, ship_mode=None), raw_line(2**62)]
    assert upsert(*lines, *lines) == [(-1, None), (0, 10), (2**62, 10)]
    assert upsert(raw_line(-1, sales=5), raw_line(0, sales=20)) == [
        (-1, 5),
        (0, 20),
        (2**62, 10),
    ]
    assert upsert(raw_line(-1, sales=4), *lines) == [(-1, 4), (0, 20), (2**62, 10)]
    assert spark.read.parquet(f"{output}/quarantine").count() == 3


def test_change_log_tiered_compaction_handles_replayed_batch(spark, output):
    def get_latest_records(df):
        return df.groupBy("id").max("batch").toDF("id", "batch")

    log = ChangeLog(spark, output, "id long", get_latest_records, fan_in=2)
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 6):
        log.append(spark.range(2), batch_id)
    assert log.runs() == [range(4), range(4, 6), range(6, 7)]
    assert log.runs(before=3) == [range(2), range(2, 3)]
    assert sorted(collect_rows(log.read())) == [
        (key, batch) for key in (0, 1) for batch in (3, 5, 6)
    ]


@pytest.mark.parametrize(
    "job", [streams.stream_order_lines_upsert, streams.stream_customer_activity]
)
def test_compaction_preserves_results(
    spark, awkward_tables, inbox, output, monkeypatch, job
):
    for module in (order_lines, monitors):
        monkeypatch.setattr(module, "ChangeLog", partial(ChangeLog, fan_in=2))
    for rows in _split_into_batches(awkward_tables, "raw_order_lines", 6):
        result = job(spark, append_parquet_file(inbox, "raw_order_lines", rows), output)
    assert {Path(file).parent.name for file in result.inputFiles()} == {
        "batches-0-3",
        "batches-4-5",
    }
    assert_matches_sql(
        result, getattr(streams_sql, job.__name__.upper()), awkward_tables
    )


def test_lines_are_scored_exactly_once_by_same_model_after_restart(
    spark, awkward_tables, inbox, output
):
    first_batch, second_batch = _split_into_batches(
        awkward_tables, "raw_order_lines", 2
    )
    streams.stream_delay_scoring(
        spark, append_parquet_file(inbox, "raw_order_lines", first_batch), output
    )
    _delete_last_commit(output)
    append_parquet_file(inbox, "fact_orders", [fact(-n, days=9) for n in range(1, 200)])
    scored = streams.stream_delay_scoring(
        spark, append_parquet_file(inbox, "raw_order_lines", second_batch), output
    )

    features = "ship_mode, region, category, month(order_date)"
    expected_sql = f"WITH {TYPED_CTES} SELECT row_id, order_id, {features} FROM typed WHERE order_date IS NOT NULL"
    rows = collect_rows(scored)
    assert_same_rows(
        [row[:-1] for row in rows], connect(awkward_tables).sql(expected_sql).fetchall()
    )
    assert all(0 <= row[-1] <= 1 for row in rows)
    assert len({row[2:] for row in rows}) == len({row[2:-1] for row in rows})


def test_streamed_probabilities_match_delay_rate_per_ship_mode(spark, sample_tables):
    scored = streams.stream_delay_scoring(spark, sample_tables)
    mean_probabilities = dict(
        collect_rows(scored.groupBy("ship_mode").avg("delay_probability"))
    )
    delay_rates = connect(sample_tables).sql(
        f"SELECT ship_mode, avg({IS_DELAYED_EXPR}) FROM fact_orders GROUP BY ship_mode"
    )
    assert all(
        mean_probabilities[mode] == pytest.approx(rate, abs=0.03)
        for mode, rate in delay_rates.fetchall()
    )

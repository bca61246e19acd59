import csv
from decimal import Decimal
from itertools import product
from pathlib import Path

import pytest

from orderlens.errors import DataQualityError
from orderlens.plans import explore, ingest, refresh
from orderlens.schema import EXPORT_COLUMNS
from orderlens.session import create_local_table
from orderlens.sources import csv_files
from orderlens.sources.releases import read_published
from orderlens.sources.tables import MULTI_LINE_SETTING, read_export
from tests.support import (
    assert_same_rows,
    csv_file,
    csv_record,
    append_parquet_file,
    export,
    raw_line,
    collect_rows,
)


def _write_csv_file(
    folder: Path, name: str, lines: list[str], line_ending: str = "\n", start: str = ""
) -> str:
    folder.mkdir(exist_ok=True)
    text = start + "".join(
        line["line_text"] + line_ending for line in csv_file(name, lines)
    )
    (folder / name).write_text(text, encoding="utf-8", newline="")
    return str(folder)


def _generate_strings(alphabet: str) -> list[str]:
    return [
        "".join(chars)
        for length in range(4)
        for chars in product(alphabet, repeat=length)
    ]


def test_parses_fields_written_by_stdlib_csv_writer(spark, tmp_path):
    texts = _generate_strings('a", \\é\uffff')
    with open(tmp_path / "all.csv", "w", newline="") as file:
        records = (
            [(raw_line(i, city=text))[name] for name in EXPORT_COLUMNS]
            for i, text in enumerate(texts)
        )
        csv.writer(file).writerows([EXPORT_COLUMNS, *records])
    parsed = ingest.csv_scan_typed(spark, str(tmp_path / "all.csv"), strict=True)
    assert dict(collect_rows(parsed, "row_id", "city")) == {
        i: text or None for i, text in enumerate(texts)
    }


def test_malformed_lines_are_quarantined_with_reason(spark, tmp_path):
    # Synthetic, intentionally malformed lines.
    reasons = {
        "": "empty line",
        csv_record(city='"open'): "stray or unclosed quote",
        "1,2": "wrong number of fields",
        csv_record(row_id="R1"): "unreadable row_id",
        csv_record(sales='"1,204.50"'): "unreadable sales",
    }
    source = append_parquet_file(
        tmp_path / "in", "order_csv_lines", csv_file("a.csv", [csv_record(), *reasons])
    )
    assert collect_rows(
        ingest.csv_scan_typed(spark, source, str(tmp_path / "out")), "line_no"
    ) == [(2,)]
    assert (
        dict(
            collect_rows(
                spark.read.parquet(f"{tmp_path}/out/quarantine"), "line_text", "reason"
            )
        )
        == reasons
    )


def test_strict_parsing_reports_first_malformed_line(spark, tmp_path):
    source = append_parquet_file(
        tmp_path, "order_csv_lines", csv_file("a.csv", [csv_record(), "1,2", ""])
    )
    with pytest.raises(DataQualityError, match="a.csv, line 3: wrong number of fields"):
        ingest.csv_scan_typed(spark, source, strict=True)


def test_export_round_trips_arbitrary_strings(spark, tmp_path):
    edge_cases = [
        "05401",
        "\U0001f600",
        "#note",
        "null",
        "\N{BYTE ORDER MARK}",
        "x" * 50_000,
        None,
    ]
    texts = [*_generate_strings('a",\\ \t\n\r'), *edge_cases]
    df = create_local_table(
        spark,
        "first string, id int, last string",
        [(text, i, text) for i, text in enumerate(texts)],
    )
    path = csv_files.csv_sink(df, str(tmp_path), "texts")
    expected = [(text or None, i, text or None) for i, text in enumerate(texts)]
    assert_same_rows(
        collect_rows(csv_files.read_csv_export(spark, path, df.schema)), expected
    )

    stdlib_rows = []
    for part_file in Path(path).glob("*.csv"):
        with open(part_file, newline="", encoding="utf-8") as file:
            _, *records = csv.reader(file)
        stdlib_rows += [
            (first or None, int(row_id), last or None)
            for first, row_id, last in records
        ]
    assert_same_rows(stdlib_rows, expected)


def test_large_partition_is_exported_as_multiple_files_for_parallel_reads(
    spark, tmp_path, configure
):
    df = spark.range(250_000, numPartitions=1).selectExpr(
        "id", "concat('two\\nlines, ', id) AS text"
    )
    path = csv_files.csv_sink(df, str(tmp_path), "large")
    record_counts = []
    for part_file in Path(path).glob("*.csv"):
        with open(part_file, newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file)
        assert header == ["id", "text"]
        record_counts.append(len(records))
    assert sorted(record_counts) == [50_000, 100_000, 100_000]

    configure("spark.sql.files.maxPartitionBytes", "1m")
    reloaded = csv_files.read_csv_export(spark, path, df.schema)
    assert reloaded.rdd.getNumPartitions() == 3
    assert df.exceptAll(reloaded).isEmpty()


def test_export_overwrites_previous_output(spark, tmp_path):
    output = str(tmp_path / "out")
    ingest.csv_export_round_trip(
        spark,
        append_parquet_file(tmp_path / "old", "raw_order_lines", [raw_line(1)]),
        output,
    )
    result = ingest.csv_export_round_trip(
        spark,
        append_parquet_file(tmp_path / "new", "raw_order_lines", [raw_line(2)]),
        output,
    )
    assert collect_rows(result, "row_id") == [(2,)]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_read_export_supports_csv_files(spark, tmp_path, configure, ending):
    configure(MULTI_LINE_SETTING, "true")
    record = csv_record(
        product_name='"Tape, 1"" x 2""\nclear"', city=" padded ", sales="1.5"
    )
    raw = read_export(
        spark,
        _write_csv_file(
            tmp_path, "a.csv", [record], ending, start="\N{BYTE ORDER MARK}"
        ),
    )
    assert collect_rows(raw, "product_name", "city", "postal_code", "sales") == [
        ('Tape, 1" x 2"\nclear', " padded ", "05401", Decimal("1.5"))
    ]


def test_large_export_is_read_as_multiple_partitions_by_default(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "2000")
    raw = read_export(
        spark,
        _write_csv_file(
            tmp_path, "a.csv", [csv_record(row_id=row_id) for row_id in range(100)]
        ),
    )
    assert raw.rdd.getNumPartitions() > 1
    assert sorted(collect_rows(raw, "row_id")) == list(zip(range(100)))


@pytest.mark.parametrize("multi_line", [False, True])
@pytest.mark.parametrize(
    ("fault", "reason"),
    [
        ({"product_name": '"Tape'}, "stray or unclosed quote"),
        ({"sales": '"12,50"'}, "unreadable sales"),
        ({"sales": "1e3"}, "unreadable sales"),
        ({"row_id": "R1"}, "unreadable row_id"),
    ],
)
def test_typed_read_fails_on_malformed_row(spark, tmp_path, fault, reason, multi_line):
    # A synthetic, intentionally malformed line precedes one whose quotes could terminate its unclosed quote.
    lines = [
        csv_record(),
        csv_record(**fault),
        csv_record(),
        csv_record(product_name='"Tape, clear"'),
        csv_record(),
    ]
    with pytest.raises(DataQualityError, match=f"a.csv, line 3: {reason}"):
        csv_files.read_typed_csv(
            spark, _write_csv_file(tmp_path, "a.csv", lines), multi_line=multi_line
        )


@pytest.mark.parametrize("job", [refresh.daily_etl_refresh, explore.eda_report])
def test_job_fails_on_multiline_value_by_default(spark, tmp_path, job):
    with pytest.raises(DataQualityError, match="line 2: stray or unclosed quote"):
        job(
            spark, _write_csv_file(tmp_path, "a.csv", [csv_record(city='"two\nlines"')])
        )


def test_multiline_values_round_trip_across_splits(spark, tmp_path, configure):
    texts = [*filter(None, _generate_strings('a",\n\r')), "long\n" * 2000]
    raw = export(
        spark, *(raw_line(row_id, city=text) for row_id, text in enumerate(texts))
    )
    path = csv_files.csv_sink(raw.coalesce(2), str(tmp_path), "export")
    configure("spark.sql.files.maxPartitionBytes", "3000")
    assert_same_rows(
        collect_rows(csv_files.read_typed_csv(spark, path, multi_line=True)),
        collect_rows(raw),
    )


def test_refresh_accepts_file_names_with_glob_characters(spark, tmp_path):
    source = _write_csv_file(tmp_path / "in", "orders[1].csv", [csv_record()])
    assert collect_rows(refresh.daily_etl_refresh(spark, source), "row_id") == [(1,)]


def test_strict_import_rejects_entire_files_and_tracks_row_lineage(spark, tmp_path):
    _write_csv_file(tmp_path / "in", "bad.csv", [csv_record(sales=1), "", "1,2"])
    source = _write_csv_file(
        tmp_path / "in",
        "good.csv",
        [csv_record(order_id=" "), csv_record(), csv_record()],
    )
    lines = refresh.daily_etl_strict_import(
        spark, source, output := str(tmp_path / "out")
    )

    def get_lineage(df, *columns: str) -> list[tuple]:
        return [
            (Path(name).name, *rest)
            for name, *rest in collect_rows(df, "file_name", "line_no", *columns)
        ]

    assert get_lineage(lines, "sales") == [("good.csv", 3, 10)]
    assert get_lineage(read_published(spark, output, "refused_files"), "reason") == [
        ("bad.csv", 3, "empty line")
    ]
    assert get_lineage(read_published(spark, output, "quarantine"), "reason") == [
        ("good.csv", 2, "missing order_id")
    ]
    assert collect_rows(
        read_published(spark, output, "kpi_category"), "total_sales"
    ) == [(10,)]


def test_read_inferred_csv_infers_column_names_and_types(spark, tmp_path):
    df = csv_files.read_inferred_csv(
        spark, _write_csv_file(tmp_path, "a.csv", [csv_record(sales="1.5")])
    )
    assert tuple(df.columns) == EXPORT_COLUMNS
    assert collect_rows(df, "postal_code", "sales", "order_date") == [
        (5401, 1.5, "01/03/2017")
    ]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "700")
    _write_csv_file(tmp_path, "short.csv", ["2", "", "4"])
    lines = csv_files.read_numbered_lines(
        spark, _write_csv_file(tmp_path, "long.csv", [str(n) for n in range(2, 1001)])
    )
    actual = [
        (Path(name).name, line_no, text)
        for name, line_no, _, text in collect_rows(lines)
        if line_no > 1
    ]
    expected = [("long.csv", n, str(n)) for n in range(2, 1001)]
    assert sorted(actual) == [
        *expected,
        ("short.csv", 2, "2"),
        ("short.csv", 3, ""),
        ("short.csv", 4, "4"),
    ]

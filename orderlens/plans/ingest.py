"""Reading, auditing and exporting CSV files."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import csv_lines
from orderlens.sources.csv_files import csv_sink, read_csv_export, raise_on_errors
from orderlens.sources.tables import (
    resolve_output_folder,
    read_csv_lines,
    read_export,
    replace_table,
)


def csv_scan_typed(
    spark: SparkSession, source: str, output: str | None = None, *, strict: bool = False
) -> DataFrame:
    """Parse incoming CSV files with the export schema into ``staged_lines``; write malformed lines to ``quarantine``.

    With ``strict``, any malformed line fails the job before anything is staged.
    """
    output = resolve_output_folder(spark, source, output)
    lines = read_csv_lines(spark, source)
    quarantine = replace_table(csv_lines.malformed_lines(lines), output, "quarantine")
    if strict:
        raise_on_errors(quarantine)
    return replace_table(
        csv_lines.parse_order_lines(lines), output, "staged_lines"
    ).drop("received_on")


def csv_scan_inferred(spark: SparkSession, source: str) -> DataFrame:
    """Infer the column names and types of each incoming file to expose schema drift."""
    return csv_lines.infer_column_types(read_csv_lines(spark, source))


def csv_file_audit(spark: SparkSession, source: str) -> DataFrame:
    """Validate each incoming file, marking the whole file as rejected if any line is malformed."""
    return csv_lines.audit_files(read_csv_lines(spark, source))


def csv_export_round_trip(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export the raw lines as CSV files in ``order_lines_csv``, then read them back and return the result."""
    raw = read_export(spark, source)
    return read_csv_export(
        spark,
        csv_sink(raw, resolve_output_folder(spark, source, output), "order_lines_csv"),
        raw.schema,
    )

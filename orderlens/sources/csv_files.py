"""Read and write UTF-8 CSV files with a header and RFC 4180 quoting."""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    regexp_replace,
    sort_array,
    struct,
    to_date,
    when,
)
from pyspark.sql.types import StructType

from orderlens.errors import DataQualityError
from orderlens.functions import csv_text
from orderlens.operators.ranking import with_running_totals
from orderlens.schema import EXPORT_SCHEMA
from orderlens.session import materialize

# By default Spark escapes quotes with a backslash and trims whitespace on write; both would change values.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# A record larger than this indicates an unclosed quote.
_MAX_RECORD_BYTES = 64 << 20
# About 20 MB of order lines.
RECORDS_PER_FILE = 100_000


def read_typed_csv(
    spark: SparkSession, path: str, *, multi_line: bool = False
) -> DataFrame:
    """Validate export files and parse them by column position. Any malformed line raises ``DataQualityError``.

    Large files are split across tasks. A value with a line break is malformed unless ``multi_line`` is set, which
    requires extra passes to reassemble records.
    """
    text = col("line_text")
    records = (
        _read_multi_line_records(spark, path)
        if multi_line
        else _read_single_line_records(spark, path)
    )
    parsed = csv_text.parse_record(text, EXPORT_SCHEMA).alias("record")
    return (
        records.filter(csv_text.is_order_record(text)).select(parsed).select("record.*")
    )


def raise_on_errors(errors: DataFrame) -> None:
    """Raise ``DataQualityError`` for the first row of ``errors`` (``file_name, line_no, reason``), if any."""
    if first_error := errors.orderBy("file_name", "line_no").first():
        raise DataQualityError(
            f"{first_error.file_name}, line {first_error.line_no}: {first_error.reason}"
        )


def _validate_lines(lines: DataFrame) -> None:
    """Raise unless every line is a valid order record or a correctly quoted header on line 1."""
    text = col("line_text")
    is_header = (
        (col("line_no") == 1) & csv_text.is_csv_record(text) & ~text.contains("\n")
    )
    malformed = lines.filter(~csv_text.is_order_record(text) & ~is_header)
    raise_on_errors(
        malformed.select(
            "file_name", "line_no", csv_text.order_record_error(text).alias("reason")
        )
    )


def _read_single_line_records(spark: SparkSession, path: str) -> DataFrame:
    """Read and validate single-line records. Line numbers are computed only if a non-header line is invalid."""
    lines = _read_physical_lines(spark, path)
    invalid_line_id = when(~csv_text.is_order_record(col("line_text")), col("serial"))
    split_stats = lines.groupBy("file_name", "split").agg(
        *_split_aggregates(),
        F.min(invalid_line_id).alias("first_suspect"),
        count(invalid_line_id).alias("suspects"),
    )
    first_line_id = col("last_serial") - col("length") + 1
    has_header = (col("split") == 0) & col("first_suspect").eqNullSafe(first_line_id)
    if split_stats.filter(col("suspects") > has_header.cast("int")).count():
        _validate_lines(read_numbered_lines(spark, path))
    return lines


def _read_multi_line_records(spark: SparkSession, path: str) -> DataFrame:
    """Read and validate multi-line records. A line starts a record if an even number of quotes precedes it."""
    order_cols = ["file_name", "line_no"]
    text = col("line_text")
    lines = read_numbered_lines(spark, path, "\n").withColumn(
        "quotes", regexp_count(text, lit('"'))
    )
    is_record_start = (col("line_no") == 1) | (
        (col("running_quotes") - col("quotes")) % 2 == 0
    )
    lines = with_running_totals(lines, order_cols, ["quotes"]).select(
        *order_cols, text, is_record_start.cast("int").alias("starts")
    )
    lines_by_record = with_running_totals(lines, order_cols, ["starts"]).groupBy(
        "file_name", "running_starts"
    )

    line_no = F.min("line_no").alias("line_no")
    record_sizes = lines_by_record.agg(
        line_no, F.sum(octet_length(text) + 1).alias("size")
    )
    raise_on_errors(
        record_sizes.filter(col("size") > _MAX_RECORD_BYTES).withColumn(
            "reason", lit("unclosed quote")
        )
    )
    record_text = array_join(
        sort_array(collect_list(struct("line_no", text)))["line_text"], "\n"
    )
    records = materialize(
        lines_by_record.agg(
            line_no, regexp_replace(record_text, r"\r\z", "").alias("line_text")
        )
    )
    _validate_lines(records)
    return records


def read_inferred_csv(
    spark: SparkSession, path: str, *, multi_line: bool = True
) -> DataFrame:
    """Read CSV files with an inferred schema and convert the header names to snake_case.

    Schema inference takes a second pass and drops leading zeros from postal codes, so jobs use an explicit schema.
    """
    df = spark.read.options(**_CSV_OPTIONS).csv(
        path, inferSchema=True, multiLine=multi_line
    )
    return df.toDF(
        *(re.sub("[^a-z0-9]+", "_", name.lower()).strip("_") for name in df.columns)
    )


def _read_physical_lines(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read lines with their file and split metadata. ``serial`` is consecutive within each split."""
    return spark.read.text(path, lineSep=line_sep).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split"),
        to_date("_metadata.file_modification_time").alias("received_on"),
        col("value").alias("line_text"),
        monotonically_increasing_id().alias("serial"),
    )


def _split_aggregates() -> tuple[Column, Column]:
    return count("*").alias("length"), F.max("serial").alias("last_serial")


def read_numbered_lines(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read the physical lines of text files as ``file_name, line_no, received_on, line_text``.

    Lines are numbered within each file split and offset by the line counts of the preceding splits,
    so large files are still read in parallel. ``received_on`` is the file's modification date.
    ``line_sep`` defaults to any of LF, CR and CRLF.
    """
    lines = materialize(_read_physical_lines(spark, path, line_sep))
    cumulative_line_count = F.sum("length").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    split_offsets = (
        lines.groupBy("file_name", "split")
        .agg(*_split_aggregates())
        .select(
            "file_name",
            "split",
            (cumulative_line_count - col("last_serial")).alias("shift"),
        )
    )
    line_no = (col("serial") + col("shift")).alias("line_no")
    return lines.join(split_offsets, ["file_name", "split"]).select(
        "file_name", line_no, "received_on", "line_text"
    )


def csv_sink(rows: DataFrame, folder: str, name: str) -> str:
    """Write ``rows`` as CSV files to ``folder/name``, overwriting any previous export, and return the path.

    Values may contain line breaks, so the files are not splittable. Each file has its own header and is capped
    at ``RECORDS_PER_FILE`` rows, or at ``spark.sql.files.maxRecordsPerFile`` if that is set.
    """
    path = f"{folder}/{name}"
    max_records = (
        int(rows.sparkSession.conf.get("spark.sql.files.maxRecordsPerFile"))
        or RECORDS_PER_FILE
    )
    rows.write.options(**_CSV_OPTIONS, maxRecordsPerFile=max_records).csv(
        path, mode="overwrite", emptyValue="", lineSep="\n"
    )
    return path


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export written by ``csv_sink``. The explicit line separator preserves carriage returns in values."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(path, mode="FAILFAST", multiLine=True, lineSep="\n")

"""Parse and audit incoming CSV files represented as numbered lines.

The input columns are ``file_name, line_no, received_on, line_text``. Line 1 of each file is its header.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    ltrim,
    posexplode_outer,
    size,
    struct,
    substring_index,
    when,
)

from orderlens.functions import csv_text
from orderlens.functions.numbers import total
from orderlens.functions.text import to_snake_case
from orderlens.operators.cleansing import dedup_rows, standardized_lines
from orderlens.schema import DATE_COLUMNS, EXPORT_SCHEMA, MONEY, NOT_NULL_COLUMNS

LINE_KEY = ("file_name", "line_no")
_LINEAGE_COLUMNS = (*LINE_KEY, "received_on")
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def _is_data_line() -> Column:
    return col("line_no") != 1


def _is_well_formed() -> Column:
    return csv_text.is_order_record(col("line_text"))


def parse_order_lines(lines: DataFrame) -> DataFrame:
    """Parse well-formed lines into raw export rows with their file name, line number and arrival date.

    Values are not trimmed, and empty fields become null.
    """
    record = csv_text.parse_record(col("line_text"), EXPORT_SCHEMA)
    return (
        lines.filter(_is_data_line() & _is_well_formed())
        .withColumn("record", record)
        .select(*_LINEAGE_COLUMNS, "record.*")
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the data lines that ``parse_order_lines`` filters out, each with its raw text and a ``reason``."""
    reason = csv_text.order_record_error(col("line_text"))
    return lines.filter(_is_data_line() & ~_is_well_formed()).select(
        *_LINEAGE_COLUMNS, "line_text", reason.alias("reason")
    )


def refused_files(lines: DataFrame) -> DataFrame:
    """Return the first malformed line of each file that has one, with ``status`` set to ``failed``."""
    errors = malformed_lines(lines).select(*LINE_KEY, "reason", "line_text")
    return dedup_rows(errors, "file_name").withColumn("status", lit("failed"))


def stage_order_lines(lines: DataFrame) -> DataFrame:
    """Parse and standardize all data lines in one pass for a warehouse load.

    Lines that are malformed or missing a required value get a ``reason`` and keep their ``line_text``.
    """
    line_text = col("line_text")
    raw = (
        lines.filter(_is_data_line())
        .withColumn(
            "fault", when(~_is_well_formed(), csv_text.order_record_error(line_text))
        )
        .withColumn("record_text", when(isnull("fault"), line_text))
        .withColumn("record", csv_text.parse_record(col("record_text"), EXPORT_SCHEMA))
        # Nest the file name and line text in a struct so that standardization does not trim them.
        .select(
            struct(*_LINEAGE_COLUMNS, "line_text").alias("origin"), "fault", "record.*"
        )
    )
    reason = when(isnotnull("fault"), col("fault"))
    for name in NOT_NULL_COLUMNS:
        reason = reason.when(
            isnull(name),
            f"no readable {name}" if name in DATE_COLUMNS else f"missing {name}",
        )
    staged = standardized_lines(raw).select(
        "origin.*", *EXPORT_SCHEMA.names, reason.alias("reason")
    )
    return staged.withColumn("line_text", when(isnotnull("reason"), line_text))


def audit_files(lines: DataFrame) -> DataFrame:
    """Summarize data lines, malformed lines and sales per file. Only files with no malformed lines are accepted."""
    validated = lines.withColumn(
        "well_formed", when(_is_data_line(), _is_well_formed())
    )
    sales = btrim(substring_index("line_text", ",", -1), lit('"')).try_cast(MONEY)
    is_malformed = ~col("well_formed")
    return (
        validated.groupBy("file_name")
        .agg(
            F.min("received_on").alias("received_on"),
            count("well_formed").alias("data_lines"),
            count_if(is_malformed).alias("malformed_lines"),
            F.min(when(is_malformed, col("line_no"))).alias("first_bad_line"),
            total(when(col("well_formed"), sales)).cast("double").alias("total_sales"),
        )
        .withColumn("accepted", col("malformed_lines") == 0)
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer each file's schema: the snake_case name, narrowest type, and value and null counts of each column.

    Values are aggregated by file, field count and position, keeping only groups whose field count matches
    the header. This avoids joining headers to data lines and lets large files be aggregated map-side.
    """
    line_text = when(_is_data_line(), col("line_text")).otherwise(
        ltrim("line_text", lit(_BYTE_ORDER_MARK))
    )
    cells = (
        lines.filter(csv_text.is_csv_record(line_text))
        .withColumn("fields", csv_text.split_record(line_text))
        .select(
            *LINE_KEY,
            size("fields").alias("width"),
            posexplode_outer("fields").alias("index", "field"),
        )
        .withColumn("value", csv_text.unquote_field(col("field")))
    )
    value = col("value")
    has_value = _is_data_line() & (value != "")
    types = ["bigint", "double", "string"]
    type_index = (
        when(value.rlike(r"\A-?\d{1,18}\z"), 0)
        .when(value.rlike(r"\A-?\d++(?:\.\d++)?\z"), 1)
        .otherwise(2)
    )
    return (
        cells.groupBy(
            "file_name",
            "width",
            "index",
            when(~_is_data_line(), to_snake_case(value)).alias("heading"),
        )
        .agg(
            F.max(when(has_value, type_index)).alias("type_index"),
            count_if(has_value).alias("value_count"),
            count_if(_is_data_line() & ~has_value).alias("null_count"),
        )
        .groupBy("file_name", "width", (col("index") + 1).alias("position"))
        .agg(
            F.max("heading").alias("column_name"),
            coalesce(get(lit(types), F.max("type_index")), lit("string")).alias(
                "inferred_type"
            ),
            F.sum("value_count").alias("value_count"),
            F.sum("null_count").alias("null_count"),
        )
        .filter(isnotnull("column_name"))
        .drop("width")
    )

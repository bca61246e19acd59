"""Strict RFC 4180 validation of single CSV lines.

Spark's CSV parser tolerates stray and unclosed quotes and accepts ``1,204.50`` as a number, so it cannot
be used to detect malformed lines. All regex quantifiers are possessive: matching never backtracks and
cannot overflow the stack, regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_csv,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    substring,
    when,
)
from pyspark.sql.types import StructType

from orderlens.schema import EXPORT_COLUMNS

_QUOTED_TEXT = '[^"]*+(?:""[^"]*+)*+'
_BARE_TEXT = '[^",]*+'
_FIELD = f'(?:"{_QUOTED_TEXT}"|{_BARE_TEXT})'
_ROW_ID = r"\d{0,18}+"
_AMOUNT = r"(?:-?\d{1,8}+(?:\.\d{1,4}+)?+)?+"
_TEXT_FIELDS = rf"(?:,{_FIELD}){{{len(EXPORT_COLUMNS) - 2}}}+"


def _full_match(line: Column, pattern: str) -> Column:
    return line.rlike(rf"\A{pattern}\z")


def _optionally_quoted(pattern: str) -> str:
    return f'(?:"{pattern}"|{pattern})'


def is_csv_record(line: Column) -> Column:
    """Check whether the line is a correctly quoted CSV record with any number of fields."""
    return _full_match(line, f"{_FIELD}(?:,{_FIELD})*+")


def is_order_record(line: Column) -> Column:
    """Check whether the line matches the export schema. The row id and amount must be plain numbers or empty."""
    return _full_match(
        line,
        f"{_optionally_quoted(_ROW_ID)}{_TEXT_FIELDS},{_optionally_quoted(_AMOUNT)}",
    )


def order_record_error(line: Column) -> Column:
    """Return the validation error for a line that fails ``is_order_record``."""
    return (
        when(line == "", "empty line")
        .when(~is_csv_record(line), "stray or unclosed quote")
        .when(
            ~_full_match(line, f"{_FIELD}{_TEXT_FIELDS},{_FIELD}"),
            "wrong number of fields",
        )
        .when(~line.rlike(rf"\A{_optionally_quoted(_ROW_ID)},"), "unreadable row_id")
        .otherwise("unreadable sales")
    )


def split_record(line: Column) -> Column:
    """Split a record into an array of fields, preserving their original quoting."""
    return regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"), 1)


def unquote_field(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def parse_record(line: Column, schema: StructType) -> Column:
    """Parse a well-formed record into a struct. Fields are not trimmed, and empty fields become null."""
    # Spark's parser treats an unquoted U+FFFF as a line ending and carries the remainder into the next row.
    all_quoted = regexp_replace(
        concat(lit(","), line), f',(?:"({_QUOTED_TEXT})"|({_BARE_TEXT}))', ',"$1$2"'
    )
    safe_line = when(line.contains("\uffff"), substr(all_quoted, lit(2))).otherwise(
        line
    )
    return from_csv(safe_line, schema.toDDL(), {"escape": '"'})

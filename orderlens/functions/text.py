"""Column expressions for text cleaning."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    collate,
    isnull,
    lit,
    lower,
    nullif,
    regexp_replace,
)

ASCII_WHITE_SPACE = " \t\n\v\f\r"


def trimmed(text: Column | str) -> Column:
    """Trim leading and trailing ASCII whitespace. Non-breaking spaces are treated as data and preserved."""
    return btrim(text, lit(ASCII_WHITE_SPACE))


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def is_blank(col_name: str) -> Column:
    """Check whether a string column is null, empty or whitespace-only."""
    # Blank strings sort before "!", so the comparison skips the trim for nearly every value.
    return isnull(col_name) | ((col(col_name) < "!") & (trimmed(col_name) == ""))


def collate_case_insensitive(text: Column | str) -> Column:
    """Apply a case- and accent-insensitive collation for grouping, joins and comparisons."""
    return collate(text, "UNICODE_CI_AI")


def to_snake_case(text: Column | str) -> Column:
    """Convert a header to a snake_case column name: ``Sub-Category`` becomes ``sub_category``."""
    return btrim(regexp_replace(lower(text), "[^a-z0-9]+", "_"), lit("_"))

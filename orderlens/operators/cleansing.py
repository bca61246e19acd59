"""Transform the raw export into typed, cleaned and enriched order lines."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    col,
    explode,
    initcap,
    isnotnull,
    isnull,
    month,
    row_number,
    when,
    year,
)
from pyspark.sql.types import StringType

from orderlens.functions import rules
from orderlens.functions.dates import parse_day_first_date, quarter_label
from orderlens.functions.text import is_blank, null_if_empty, trimmed
from orderlens.operators.joins import ids_fit_broadcast
from orderlens.schema import DATE_COLUMNS, KEY_COLUMNS, NOT_NULL_COLUMNS
from orderlens.session import bounded_files, materialize


def text_columns(rows: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]


def _optimizer_barrier(value: Column) -> Column:
    """Wrap an expensive expression so the optimizer cannot inline it into filters. The value is unchanged."""
    return explode(array(value))


def trim_strings(rows: DataFrame) -> DataFrame:
    """Trim leading and trailing ASCII whitespace from every string column."""
    return rows.withColumns({name: trimmed(name) for name in text_columns(rows)})


def blank_to_null(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace empty strings with null in ``columns`` (all string columns by default)."""
    return rows.withColumns(
        {name: null_if_empty(name) for name in columns or text_columns(rows)}
    )


def fill_postal_code(
    rows: DataFrame, default: str = rules.UNKNOWN_POSTAL_CODE
) -> DataFrame:
    """Fill null postal codes with a placeholder."""
    return rows.fillna({"postal_code": default})


def normalize_segment(rows: DataFrame) -> DataFrame:
    """Convert ``segment`` to title case: ``hOME oFFICE`` becomes ``Home Office``."""
    return rows.withColumn("segment", initcap("segment"))


def parse_dates(rows: DataFrame, columns: Sequence[str] = DATE_COLUMNS) -> DataFrame:
    """Parse trimmed day/month/year strings as dates. Invalid dates become null."""
    for name in columns:
        rows = rows.withColumn(name, _optimizer_barrier(parse_day_first_date(name)))
    return rows


def dedup_rows(rows: DataFrame, key: str = "row_id") -> DataFrame:
    """Deduplicate by ``key``, keeping the first row sorted by the other columns (left to right, ascending, nulls last).

    The result does not depend on input order. Spark applies the one-row-per-key limit in each map task
    before the shuffle, so even a heavily skewed key contributes only one row per task.
    """
    key_window = Window.partitionBy(key).orderBy(
        *(asc_nulls_last(name) for name in rows.columns if name != key)
    )
    return (
        rows.withColumn("_version", row_number().over(key_window))
        .filter("_version = 1")
        .drop("_version")
    )


def delivery_days(lines: DataFrame) -> DataFrame:
    """Add ``delivery_days``, the ship date minus the order date."""
    return lines.withColumn("delivery_days", rules.days_to_ship())


def delay_flag(lines: DataFrame, threshold: int = rules.ON_TIME_DAYS) -> DataFrame:
    """Add ``is_delayed``: 1 if the line shipped more than ``threshold`` days after the order, else 0."""
    return lines.withColumn("is_delayed", rules.is_late(threshold).cast("int"))


def with_delivery(lines: DataFrame) -> DataFrame:
    """Add both ``delivery_days`` and ``is_delayed``."""
    return delay_flag(delivery_days(lines))


def calendar_parts(lines: DataFrame) -> DataFrame:
    """Add ``order_year``, ``order_month`` and ``order_quarter`` (``Q1`` to ``Q4``)."""
    return lines.withColumns(
        {
            "order_year": year("order_date"),
            "order_month": month("order_date"),
            "order_quarter": quarter_label("order_date"),
        }
    )


def revenue_band(
    lines: DataFrame, medium: int = rules.MEDIUM_REVENUE, high: int = rules.HIGH_REVENUE
) -> DataFrame:
    """Add ``revenue_band``, which bins sales into low, medium and high."""
    return lines.withColumn(
        "revenue_band", rules.revenue_label(col("sales"), medium, high)
    )


def typed_lines(raw: DataFrame, *columns: str) -> DataFrame:
    """Trim strings, replace empty strings with null and parse dates, selecting only ``columns`` if given."""
    rows = raw.select(*columns) if columns else raw
    return parse_dates(
        blank_to_null(trim_strings(rows)), _select_date_columns(rows.columns)
    )


def dated_lines(raw: DataFrame, *columns: str) -> DataFrame:
    """Return ``order_date`` and ``columns`` for rows with a valid order date."""
    return typed_lines(raw, "order_date", *columns).dropna(subset=["order_date"])


def shipped_lines(raw: DataFrame, *columns: str) -> DataFrame:
    """Return both dates, ``columns`` and delivery metrics for rows with valid order and ship dates."""
    return with_delivery(
        typed_lines(raw, *DATE_COLUMNS, *columns).dropna(subset=DATE_COLUMNS)
    )


def standardized_lines(raw: DataFrame) -> DataFrame:
    """Apply ``typed_lines``, fill missing postal codes and convert the segment to title case."""
    return normalize_segment(fill_postal_code(typed_lines(raw)))


def _missing_conditions(raw: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    string_columns = text_columns(raw)
    return {
        name: is_blank(name) if name in string_columns else isnull(name)
        for name in columns
    }


def _select_date_columns(columns: Sequence[str]) -> list[str]:
    return [name for name in DATE_COLUMNS if name in columns]


def accepted_lines(raw: DataFrame, required: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Return standardized rows with a value in every ``required`` column. Duplicates are preserved."""
    # Filtering on raw values avoids trimming columns that the caller later drops. Use a separate predicate
    # per column: planning time doubles with each column that a single predicate references.
    complete_rows = raw.filter(
        reduce(
            and_,
            (~is_missing for is_missing in _missing_conditions(raw, required).values()),
        )
    )
    return standardized_lines(complete_rows).dropna(
        subset=_select_date_columns(required)
    )


def loadable_lines(raw: DataFrame) -> DataFrame:
    """Return standardized rows that are valid for a warehouse load. Only the postal code may be missing."""
    return accepted_lines(raw, NOT_NULL_COLUMNS)


def reject_reason(raw: DataFrame, required: Sequence[str]) -> Column:
    """Why a row of ``raw`` lacks a ``required`` column, such as ``missing order_id``; null if it lacks none."""
    checks = [
        (condition, f"missing {name}")
        for name, condition in _missing_conditions(raw, required).items()
    ]
    checks += [
        (isnull(parse_day_first_date(trimmed(name))), f"unreadable {name}")
        for name in _select_date_columns(required)
    ]
    return reduce(
        lambda reason, check: reason.when(*check), checks[1:], when(*checks[0])
    )


def rejected_lines(raw: DataFrame, required: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Return the unmodified raw rows that ``accepted_lines`` filters out, each with a rejection ``reason``."""
    return raw.withColumn(
        "reason", _optimizer_barrier(reject_reason(raw, required))
    ).filter(isnotnull("reason"))


def _find_duplicate_ids(raw: DataFrame) -> DataFrame:
    return materialize(
        raw.groupBy("row_id").count().filter("count > 1").select("row_id").dropna()
    )


def clean_lines(raw: DataFrame, *, find_repeats_first: bool = False) -> DataFrame:
    """Clean the raw export and deduplicate it by ``row_id``.

    With ``find_repeats_first``, duplicate IDs are computed eagerly and only their rows are shuffled, unless there
    are too many IDs to broadcast. This costs two extra scans of ``raw``. The remaining rows keep their input order,
    which usually colocates an order's lines and so also shrinks downstream aggregations.
    """
    if find_repeats_first:
        duplicate_ids = _find_duplicate_ids(raw)
        if ids_fit_broadcast(duplicate_ids):
            unique_rows, duplicate_rows = (
                raw.join(broadcast(duplicate_ids), "row_id", how)
                for how in ("left_anti", "left_semi")
            )
            return (
                accepted_lines(unique_rows)
                .unionByName(clean_lines(duplicate_rows))
                .select(*raw.columns)
            )
    return dedup_rows(accepted_lines(raw))


def clean_and_rejected_lines(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return both ``clean_lines`` and ``rejected_lines`` for an export, finding duplicate IDs first.

    One eager scan materializes the rejected and duplicate rows, and only the duplicates are shuffled.
    Falls back to a full shuffle if there are too many duplicate IDs to broadcast.
    """
    duplicate_ids = _find_duplicate_ids(raw).toDF("_repeated")
    if not ids_fit_broadcast(duplicate_ids):
        return clean_lines(raw), rejected_lines(raw)
    join_condition = col("row_id") == col("_repeated")
    unique_rows, flagged_rows = (
        raw.join(broadcast(duplicate_ids), join_condition, how)
        for how in ("left_anti", "left")
    )
    duplicate_or_rejected = flagged_rows.filter(
        isnotnull("_repeated") | isnotnull(reject_reason(raw, KEY_COLUMNS))
    )
    with bounded_files(raw.sparkSession):
        materialized = materialize(duplicate_or_rejected.drop("_repeated"))
    return accepted_lines(unique_rows).unionByName(
        clean_lines(materialized)
    ), rejected_lines(materialized)


def enrich_lines(lines: DataFrame) -> DataFrame:
    """Add the six business fields: delivery days, delay flag, year, month, quarter and revenue band."""
    return (
        lines.transform(with_delivery).transform(calendar_parts).transform(revenue_band)
    )

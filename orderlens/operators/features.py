"""Feature engineering for the delay models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, coalesce, col, count, lit, month

from orderlens.operators.joins import join_lookup_tables
from orderlens.operators.ranking import with_row_number
from orderlens.session import materialize

LABEL = "is_delayed"
TEXT_FEATURES = ("category", "sub_category", "segment", "ship_mode", "region")
# These columns fully determine a line's features.
FEATURE_INPUT_COLUMNS = (*TEXT_FEATURES, "order_month")
# Maps each feature's display name in reports to its numeric column.
FEATURES = {
    **{name: f"{name}_code" for name in TEXT_FEATURES},
    "month": "order_month",
    "quarter": "order_quarter",
}

NULL_CATEGORY = "nan"
UNSEEN_CODE = -1


def with_order_month(lines: DataFrame) -> DataFrame:
    """Add an ``order_month`` column (1 to 12)."""
    return lines.withColumn("order_month", month("order_date"))


def label_codes(df: DataFrame, columns: Sequence[str] = TEXT_FEATURES) -> DataFrame:
    """Build the ``feature, value, code`` lookup table for label encoding.

    Each column's distinct values are indexed from 0 in code-point order.
    """
    combinations = df.select(*columns).fillna(NULL_CATEGORY).distinct()
    feature_values = combinations.unpivot(
        [], list(columns), "feature", "value"
    ).distinct()
    ranked = with_row_number(feature_values, ["value"], by=["feature"])
    return materialize(
        ranked.select(
            "feature", "value", (col("position") - 1).cast("int").alias("code")
        )
    )


def label_encode(
    df: DataFrame, codes: DataFrame, columns: Sequence[str] = TEXT_FEATURES
) -> DataFrame:
    """Add ``<column>_code`` columns from ``label_codes``. Unseen values are encoded as ``UNSEEN_CODE``."""
    join_keys = {f"_{name}_value": name for name in columns}
    keyed = df.withColumns(
        {key: coalesce(name, lit(NULL_CATEGORY)) for key, name in join_keys.items()}
    )
    lookup_tables = {
        key: codes.filter(col("feature") == name)
        .select("value", "code")
        .toDF(key, f"{name}_code")
        for key, name in join_keys.items()
    }
    encoded = join_lookup_tables(keyed, lookup_tables, "left")
    code_columns = [f"{name}_code" for name in columns]
    return encoded.select(*df.columns, *code_columns).fillna(UNSEEN_CODE, code_columns)


def with_features(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Add the numeric ``FEATURES`` columns to a DataFrame that contains ``FEATURE_INPUT_COLUMNS``."""
    return label_encode(df, codes).withColumn(
        "order_quarter", ceil(col("order_month") / 3).cast("int")
    )


def delay_features(lines: DataFrame) -> DataFrame:
    """Return the row id, seven numeric features and label for each shipped line."""
    return with_features(with_order_month(lines), label_codes(lines)).select(
        "row_id", *FEATURES.values(), LABEL
    )


def line_counts(
    lines: DataFrame, columns: Sequence[str] = FEATURE_INPUT_COLUMNS
) -> DataFrame:
    """Count ``lines`` grouped by ``columns`` and the label.

    The counts are sufficient statistics for training, and the result grows with feature cardinality rather
    than input size. Models use them as sample weights, so training iterations never rescan the lines.
    """
    return lines.groupBy(*columns, LABEL).agg(count("*").alias("lines"))

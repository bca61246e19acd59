"""Exact stratified splits and folds, and class weights, without sorting or shuffling the rows.

Splits and folds divide each class at exact positions in a sort order. A quantile sketch first narrows each
boundary to a small band of sort keys. Rows outside the bands are only counted; only those inside are ranked.
``label_col`` is a non-null, low-cardinality class column, and the broadcast tables have one row per class.
"""

from collections.abc import Callable, Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from orderlens.operators.ranking import with_running_totals

TEST_SIZE = 0.2
FOLDS = 5
SEED = 42

_SKETCH_ACCURACY = 5_000
# Half-width of a band, as a fraction of the class: four times the sketch's maximum rank error.
_QUANTILE_MARGIN = 4 / _SKETCH_ACCURACY


class _SplitBoundaries(NamedTuple):
    """Split points within a class: approximate ``fractions`` and exact offsets from ``rows_before(class_size)``."""

    fractions: Sequence[float]
    rows_before: Callable[[Column], list[Column]]


def _train_test_boundaries(test_size: float) -> _SplitBoundaries:
    return _SplitBoundaries(
        [test_size],
        lambda size: [F.round(size * lit(Decimal(str(test_size)))).cast("long")],
    )


def _fold_boundaries(k: int) -> _SplitBoundaries:
    return _SplitBoundaries(
        [fold / k for fold in range(1, k)],
        lambda size: [
            ceil(size.cast("decimal(19,0)") * fold / k).cast("long")
            for fold in range(1, k)
        ],
    )


def _seeded_hash(columns: Sequence[str], seed: int) -> Column:
    return xxhash64(lit(seed), *columns)


def _nulls_last(key: str) -> Column:
    return coalesce(key, lit(2**63 - 1))


def _split_name() -> Column:
    return when(col("_part") == 1, "test").otherwise("train")


def stratified_split(
    df: DataFrame,
    label_col: str,
    key: str = "row_id",
    test_size: float = TEST_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``: ``test`` for exactly ``test_size`` of each class, to the nearest row, else ``train``.

    Rows are sampled by a seeded hash of their unique integer ``key``, so the result is independent of input order.
    """
    assigned = _assign_splits(
        df, label_col, _seeded_hash([key], seed), _train_test_boundaries(test_size)
    )
    return assigned.withColumn("split", _split_name()).drop("_part")


def stratified_folds(
    df: DataFrame, label_col: str, key: str = "row_id", k: int = FOLDS
) -> DataFrame:
    """Add ``fold``, 1 to ``k``, dividing each class into equal contiguous folds ordered by the unique ``key``."""
    return _assign_splits(
        df, label_col, _nulls_last(key), _fold_boundaries(k)
    ).withColumnRenamed("_part", "fold")


def split_counts(
    df: DataFrame,
    label_col: str,
    columns: Sequence[str],
    draw_by: Sequence[str],
    test_size: float = TEST_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Count ``lines`` per ``columns``, label and ``split`` for a stratified train/test split.

    ``draw_by`` need not be unique. Rows with equal values go to the same split, so duplicates do not leak
    from the training set into the test set, unless the split boundary falls among them.
    """
    counts = _count_by_split(
        df,
        label_col,
        _seeded_hash(draw_by, seed),
        _train_test_boundaries(test_size),
        columns,
    )
    return counts.withColumn("split", _split_name()).drop("_part")


def fold_counts(
    df: DataFrame,
    label_col: str,
    columns: Sequence[str],
    key: str = "row_id",
    k: int = FOLDS,
) -> DataFrame:
    """Count ``lines`` per ``columns``, label and stratified ``fold``. Keys may be duplicated or null."""
    return _count_by_split(
        df, label_col, _nulls_last(key), _fold_boundaries(k), columns
    ).withColumnRenamed("_part", "fold")


def with_class_weights(
    df: DataFrame, label_col: str, count_col: str | None = None
) -> DataFrame:
    """Add a balanced ``weight`` that gives every class the same total and preserves the overall total.

    For pre-aggregated input, ``count_col`` names the column holding the number of records each row represents.
    """
    row_count = col(count_col) if count_col else lit(1)
    mean_class_size = avg("size").over(Window.partitionBy())
    class_sizes = df.groupBy(label_col).agg(F.sum(row_count).alias("size"))
    factors = class_sizes.select(
        label_col, (mean_class_size / col("size")).alias("_factor")
    )
    return df.join(broadcast(factors), label_col).select(
        *df.columns, (row_count * col("_factor")).alias("weight")
    )


def _runs(
    df: DataFrame,
    label_col: str,
    sort_key: Column,
    boundaries: _SplitBoundaries,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Count ``lines`` in consecutive runs per class. A boundary falls inside a run only if its sort keys are tied."""
    quantiles = [
        min(max(fraction + margin, 0.0), 1.0)
        for margin in (-_QUANTILE_MARGIN, _QUANTILE_MARGIN)
        for fraction in boundaries.fractions
    ]
    approx_key = sort_key.cast("double")
    bands = df.groupBy(label_col).agg(
        percentile_approx(approx_key, quantiles, _SKETCH_ACCURACY).alias("_edges")
    )
    num_bands = len(boundaries.fractions)
    num_entered = sum(
        (approx_key >= get("_edges", band)).cast("int") for band in range(num_bands)
    )
    num_exited = sum(
        (approx_key > get("_edges", num_bands + band)).cast("int")
        for band in range(num_bands)
    )
    runs = (
        df.join(broadcast(bands), label_col)
        .groupBy(
            label_col,
            (num_entered + num_exited).alias("_zone"),
            when(num_entered > num_exited, sort_key).alias("_exact"),
            *columns,
        )
        .agg(count("*").alias("lines"), F.max(sort_key).alias("_last"))
    )
    return with_running_totals(
        runs, ["_zone", "_exact", *columns], ["lines"], [label_col]
    )


def _assign_splits(
    df: DataFrame, label_col: str, sort_key: Column, boundaries: _SplitBoundaries
) -> DataFrame:
    cutoff_aggs = {
        f"_cut_{index}": F.max(when(col("running_lines") <= offset, col("_last")))
        for index, offset in enumerate(boundaries.rows_before(col("total_lines")))
    }
    cutoffs = (
        _runs(df, label_col, sort_key, boundaries)
        .groupBy(label_col)
        .agg(*(v.alias(k) for k, v in cutoff_aggs.items()))
    )
    split_id = sum(
        (when(sort_key <= col(name), 0).otherwise(1) for name in cutoff_aggs), lit(1)
    )
    return df.join(broadcast(cutoffs), label_col).select(
        *df.columns, split_id.alias("_part")
    )


def _count_by_split(
    df: DataFrame,
    label_col: str,
    sort_key: Column,
    boundaries: _SplitBoundaries,
    columns: Sequence[str],
) -> DataFrame:
    class_size = col("total_lines")
    end = col("running_lines")
    offsets = array(lit(0), *boundaries.rows_before(class_size), class_size)
    split_id = col("_part")
    overlap = least(end, get(offsets, split_id)) - greatest(
        end - col("lines"), get(offsets, split_id - 1)
    )
    return (
        _runs(df, label_col, sort_key, boundaries, columns)
        .withColumn(
            "_part", explode(sequence(lit(1), lit(len(boundaries.fractions) + 1)))
        )
        .filter(overlap > 0)
        .groupBy(*columns, label_col, "_part")
        .agg(F.sum(overlap).alias("lines"))
    )

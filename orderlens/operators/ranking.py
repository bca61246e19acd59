"""Exact row numbers, running totals and quantile scores without a single-task sort.

A window over a whole table, or over one of a few large groups, runs in one task. Here rows are instead
range-partitioned and sorted, and each partition is numbered independently, then offset by the totals of the
preceding partitions. ``by`` lists non-null, low-cardinality columns, such as class or model, whose groups are
ranked separately; the broadcast offset table has at most one row per partition plus one per group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    isnotnull,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from orderlens.session import checkpointed


def _sort_and_checkpoint(
    df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str]
) -> DataFrame:
    # Range boundaries are resampled on each evaluation. Checkpointing pins them, so the partition
    # totals stay consistent with the rows, even after an executor is lost.
    id_cols = {"_block": spark_partition_id(), "_serial": monotonically_increasing_id()}
    return checkpointed(df.orderBy(*by, *order_by).withColumns(id_cols))


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, a 1-based row number, and ``group_size``. ``order_by`` must be unique within each group."""
    sorted_df = _sort_and_checkpoint(df, order_by, by)
    window = Window.partitionBy(*by)
    offsets = (
        sorted_df.groupBy(*by, "_block")
        .agg(F.count("*").alias("length"), F.max("_serial").alias("last_serial"))
        .select(
            *by,
            "_block",
            (F.sum("length").over(window.orderBy("_block")) - col("last_serial")).alias(
                "_offset"
            ),
            F.sum("length").over(window).alias("group_size"),
        )
    )
    position = (col("_serial") + col("_offset")).alias("position")
    return sorted_df.join(broadcast(offsets), [*by, "_block"]).select(
        *df.columns, position, "group_size"
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    sum_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<name>``, including the current row, and the group's ``total_<name>`` for each of ``sum_cols``."""
    sorted_df = _sort_and_checkpoint(df, order_by, by)
    window = Window.partitionBy(*by)
    offsets = (
        sorted_df.groupBy(*by, "_block")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(
            *by,
            "_block",
            *(
                (F.sum(name).over(window.orderBy("_block")) - col(name)).alias(
                    f"_before_{name}"
                )
                for name in sum_cols
            ),
            *(F.sum(name).over(window).alias(f"total_{name}") for name in sum_cols),
        )
    )
    local_window = (
        Window.partitionBy(*by, "_block")
        .orderBy("_serial")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sorted_df.join(broadcast(offsets), [*by, "_block"]).select(
        *df.columns,
        *(
            (col(f"_before_{name}") + F.sum(name).over(local_window)).alias(
                f"running_{name}"
            )
            for name in sum_cols
        ),
        *(f"total_{name}" for name in sum_cols),
    )


def rank_top_n(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``, ranked from 1. Each task emits only its local top ``n``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))
    )


def quantile_score(
    df: DataFrame, column: str, bins: int = 5, reverse: bool = False
) -> Column:
    """Return an expression that scores ``column`` from 1 to ``bins`` by its exact quantiles in ``df``.

    The score is 1 plus the number of linearly interpolated inner quantiles strictly below the value, so
    equal values share a score and some scores can go unused. ``reverse`` gives low values high scores.
    """
    value_counts = with_running_totals(
        df.dropna(subset=[column]).groupBy(column).count(), [column], ["count"]
    )
    score = _quantile_bin(
        value_counts,
        [column],
        bins,
        col("count"),
        col("running_count"),
        col("total_count"),
    )
    return when(isnotnull(column), bins + 1 - score if reverse else score)


def rank_quantile_score(
    df: DataFrame, column: str, tiebreak_cols: Sequence[str], bins: int = 5
) -> Column:
    """Like ``quantile_score``, but score each row's rank by ``column`` and then the unique ``tiebreak_cols``.

    Bins are nearly equal in size regardless of ties, and equal values can score differently.
    """
    order_by = [column, *tiebreak_cols]
    ranked = with_row_number(df.select(*order_by), order_by)
    return _quantile_bin(
        ranked, order_by, bins, lit(1), col("position"), col("group_size")
    )


def _quantile_bin(
    key_counts: DataFrame,
    order_by: Sequence[str],
    bins: int,
    count: Column,
    running_count: Column,
    total_count: Column,
) -> Column:
    """Return 1 plus the number of inner quantiles below a row's sort key, given cumulative counts per key.

    An interpolated quantile lies between two adjacent keys, so a key in the data exceeds it if and only if
    it exceeds the lower one. Only those ``bins - 1`` boundary keys are collected to the driver.
    """
    boundary_index = floor(
        (col("_quantile") * (total_count - 1)).cast("decimal(20,0)") / bins
    )
    sort_key = struct(*order_by)
    boundaries = (
        key_counts.withColumn("_quantile", explode(lit(list(range(1, bins)))))
        .filter(
            (running_count - count <= boundary_index) & (boundary_index < running_count)
        )
        .select(*order_by)
    )
    above_boundary = (
        sort_key > struct(*map(lit, row)).cast(boundaries.schema)
        for row in boundaries.collect()
    )
    return sum((flag.cast("int") for flag in above_boundary), lit(1))

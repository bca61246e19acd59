"""Join helpers that handle skewed keys and dimensions too large to broadcast."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
)

from orderlens.session import checkpointed, get_shuffle_partitions

_SAMPLE_FRACTION = 0.01
# Hot keys are split into salt buckets this many times smaller than an average shuffle partition.
_PIECES_PER_PARTITION = 4
# 16 MB of 64-bit ids.
MAX_BROADCAST_IDS = 2_000_000


def join_lookup_tables(
    df: DataFrame, tables: Mapping[str, DataFrame], how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to ``tables``, a mapping from join key to a lookup table that is unique on that key.

    Tables within ``spark.sql.autoBroadcastJoinThreshold`` are broadcast. Larger ones use a shuffle join
    with hot keys salted. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    joined = df
    for key, table in tables.items():
        if fits_broadcast(table):
            joined = joined.join(broadcast(table), key, how)
        else:
            joined = _salted_join(joined, table, key, how, _find_hot_keys(df, key))
    return joined


def join_salted_lookup(
    df: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a lookup table that grows with ``df`` using a salted sort-merge join, never a broadcast."""
    return _salted_join(df, table, key, how, _find_hot_keys(df, key), "merge")


def filter_by_ids(df: DataFrame, column: str, ids: DataFrame, how: str) -> DataFrame:
    """Filter a wide DataFrame with a ``left_semi`` or ``left_anti`` join against ``ids``.

    ``ids`` is a materialized single-column table of 64-bit ids. To avoid shuffling ``df``, it is broadcast
    when it has at most ``MAX_BROADCAST_IDS`` rows, unless broadcast joins are disabled.
    """
    if ids_fit_broadcast(ids):
        ids = broadcast(ids)
    return df.join(ids, df[column] == ids[0], how)


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Inner-join ``df`` to a summary that is unique on ``keys``, or has at most one row if ``keys`` is empty."""
    if keys:
        return df.join(summary, list(keys))
    joined = df.withColumn(
        "_summary", summary.select(struct(*summary.columns)).scalar()
    )
    return joined.filter(isnotnull("_summary")).select(*df.columns, "_summary.*")


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the optimizer's size estimate for ``table`` is within the session's broadcast threshold."""
    estimated_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= _broadcast_threshold(table)


def ids_fit_broadcast(ids: DataFrame) -> bool:
    """Return whether broadcast joins are enabled and ``ids`` has at most ``MAX_BROADCAST_IDS`` rows.

    ``ids`` should be a materialized table of 64-bit ids.
    """
    return _broadcast_threshold(ids) >= 0 and ids.count() <= MAX_BROADCAST_IDS


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _find_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the keys that need more than one salt bucket, with the bucket count for each.

    Each hot key accounts for over ``1 / num_buckets`` of a sample, so there are fewer than ``num_buckets``
    of them regardless of data size. Sampling only affects how rows are partitioned, never the join result.
    """
    num_buckets = _PIECES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    key_counts = df.select(key).sample(_SAMPLE_FRACTION, seed=0).groupBy(key).count()
    key_fraction = col("count") / key_counts.agg(F.sum("count")).scalar()
    salt_counts = key_counts.select(
        col(key).alias("_hot_key"), ceil(key_fraction * num_buckets).alias("_salts")
    )
    return checkpointed(salt_counts.filter(col("_salts") > 1))


def _salted_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    how: str,
    hot_keys: DataFrame,
    join_hint: str | None = None,
) -> DataFrame:
    def with_salt_counts(join_side: DataFrame) -> DataFrame:
        return join_side.join(
            broadcast(hot_keys), col(key).eqNullSafe(col("_hot_key")), "left"
        )

    num_salts = coalesce("_salts", lit(1))
    # Salt by input partition id. Unlike a row hash, this also distributes exact duplicates, and
    # unlike a random salt, it is deterministic across task retries.
    row_salt = pmod(spark_partition_id(), num_salts)
    exploded_salt = explode(sequence(lit(0), num_salts - 1))
    salted = with_salt_counts(df).select(*df.columns, row_salt.alias("_salt"))
    replicated = with_salt_counts(table).select(
        *table.columns, exploded_salt.alias("_salt")
    )
    return salted.join(
        replicated.hint(join_hint) if join_hint else replicated, [key, "_salt"], how
    ).drop("_salt")

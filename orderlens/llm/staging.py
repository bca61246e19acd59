"""Materialize intermediate tables in the shared folder to truncate lineage and survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from orderlens.session import get_shared_folder
from orderlens.sources import storage

Stage = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``rows`` to a new Parquet table and read it back, cleaning up the query's shuffle files."""
    spark = rows.sparkSession
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(
            path, partitionBy=list(partition_by) or None, compression="zstd"
        )
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return spark.read.schema(rows.schema).parquet(path)


def staged(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in a temporary table that is kept until the application ends."""
    spark = rows.sparkSession
    return write_table(
        rows, f"{storage.create_temp_folder(spark, get_shared_folder(spark))}/rows"
    )


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like ``staged`` whose tables are deleted when the context exits."""
    with storage.scratch_folder(spark, get_shared_folder(spark)) as folder:
        yield lambda rows: write_table(rows, f"{folder}/{uuid.uuid4().hex}")

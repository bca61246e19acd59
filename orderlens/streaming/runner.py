"""Helpers for reading a table as a stream and running a streaming query over the available data."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from orderlens.schema import TABLE_SCHEMAS
from orderlens.session import STATE_STORE_SETTINGS
from orderlens.sources.tables import table_path

MAX_BATCH_BYTES = 16 * 2**30


def read_table_stream(
    spark: SparkSession,
    input_dir: str,
    name: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream an input table's Parquet files. A backlog is processed in micro-batches of bounded size."""
    parent, _, table = table_path(spark, input_dir, name).rpartition("/")
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    # By default the file source skips files a week older than the newest one, which would drop late-arriving data.
    reader = reader.option("maxBytesPerTrigger", max_batch_bytes).option(
        "maxFileAge", "36500d"
    )
    # The file source requires a directory or a glob. Using a glob also supports single-file tables.
    return reader.parquet(f"{parent}/{{{table}}}")


def checkpointed_writer(
    stream: DataFrame, output: str, mode: str = "append"
) -> DataStreamWriter:
    """Create a writer that checkpoints progress and state under ``output``, so the query resumes after a restart."""
    return stream.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{output}/checkpoint"
    )


@contextmanager
def _state_store_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any state store settings that are not already set on the session."""
    unset_keys = [
        key for key in STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_until_caught_up(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop. Raises if a batch fails."""
    with _state_store_conf(spark):
        query = writer.trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

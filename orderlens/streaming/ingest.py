"""Streaming ingestion of incoming CSV lines into a typed staging table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnull
from pyspark.sql.streaming import DataStreamWriter

from orderlens.functions.numbers import total
from orderlens.operators.csv_lines import malformed_lines, parse_order_lines
from orderlens.sources.tables import read_if_present
from orderlens.streaming.runner import checkpointed_writer
from orderlens.streaming.sinks import append_batch


def csv_ingest_writer(lines: DataFrame, output: str) -> DataStreamWriter:
    """Return a writer that appends valid lines to ``staged_lines`` and malformed ones to ``quarantine`` exactly once."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(parse_order_lines(batch_df), batch_id, f"{output}/staged_lines")
        append_batch(malformed_lines(batch_df), batch_id, f"{output}/quarantine")

    return checkpointed_writer(lines, output).foreachBatch(process_batch)


def read_ingest_summary(spark: SparkSession, output: str) -> DataFrame:
    """Return staged and quarantined line counts and total staged sales for each arrival date."""
    staged = read_if_present(
        spark, f"{output}/staged_lines", "received_on date, sales decimal(12,4)"
    )
    quarantined = read_if_present(
        spark, f"{output}/quarantine", "received_on date, reason string"
    )
    return (
        staged.unionByName(quarantined, allowMissingColumns=True)
        .groupBy("received_on")
        .agg(
            count_if(isnull("reason")).alias("staged_lines"),
            count("reason").alias("quarantined_lines"),
            total("sales").cast("double").alias("staged_sales"),
        )
    )

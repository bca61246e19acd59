"""Readers and helpers for the input tables of the text jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, make_valid_utf8

from orderlens.sources.tables import table_path


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table (``doc_id, text, lang, source, n_chars``), one row per document."""
    return spark.read.parquet(table_path(spark, folder, "documents"))


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the pages table (``page_id, url, html``), one row per crawled page."""
    return spark.read.parquet(table_path(spark, folder, "pages"))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return documents.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )


def select_texts_with_id(documents: DataFrame) -> DataFrame:
    """Apply ``select_id_and_text`` and drop null ids, as those rows cannot be referenced or ordered as duplicates."""
    return select_id_and_text(documents).filter(isnotnull("doc_id"))


def replace_invalid_utf8(df: DataFrame) -> DataFrame:
    """Replace invalid UTF-8 in ``text`` with U+FFFD. Spark accepts invalid bytes, but decoders fail on them."""
    return df.withColumn("text", make_valid_utf8("text"))

"""Small synthetic corpora for testing the text operators."""

import random
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from orderlens.session import create_local_table

# Column names that the operators use internally.
CLASHING_COLUMNS = """
    accepted address anchors block bucket class_id content copies digest document host identity keep_id kept_rows
    key language path position rule seed set_id size spans start target term threshold total_weight verdict weight
""".split()


def random_text(seed: int, num_words: int, vocab_size: int = 50_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_COLUMNS))


def make_corpus(
    spark: SparkSession, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    """Build a partitioned corpus from ``(doc_id, text[, lang[, source]])`` tuples, adding ``CLASHING_COLUMNS``."""
    rows_with_defaults = [
        (*row, *("en", "web")[len(row) - 2 :], len(row[1] or "")) for row in rows
    ]
    df = create_local_table(
        spark,
        "doc_id long, text string, lang string, source string, n_chars long",
        rows_with_defaults,
    )
    return with_clashing_columns(df.repartition(partitions))


def run_sql(statement: str, data_dir: str) -> list[tuple]:
    connection = duckdb.connect()
    for name in ("documents", "pages"):
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{Path(data_dir, name)}.parquet')"
        )
    return connection.sql(statement).fetchall()


def reference_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using label propagation."""
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels

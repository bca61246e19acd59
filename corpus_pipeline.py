"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and uses only ``docs``. All stages except the last preserve the input
columns, including any extra ones. Empty input produces empty output.
"""

import sys
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderlens import cli
from orderlens.llm import exact_dedup, jaccard_join, language_id, mixing, packing
from orderlens.llm.staging import scratch_tables, write_table
from orderlens.llm.tables import read_documents
from orderlens.llm.text_likelihood import fit_trigram_model
from orderlens.session import create_local_table
from orderlens.sources.releases import (
    get_current_release,
    open_release,
    publish_release,
)
from orderlens.sources.tables import input_fingerprint, resolve_output_folder
from orderlens.sources.versions import Versions


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the labelled languages, and set ``lang`` on the rest.

    Texts that are null, empty or contain no letters are dropped. A null label or source only reduces the available
    evidence, and ids are ignored. If no document is labelled, there is no training data and all rows are kept.
    """
    return language_id.filter_by_language(docs, fit_trigram_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the lowest id. Null texts are treated as empty; rows with a null id are kept."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, using a 5-gram Jaccard similarity threshold of 0.8.

    Null and blank texts form one cluster. Repeats of the retained row and rows with a null id are also kept.
    """
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times, so that word counts per source follow cyclic weights of 1, 2 and 3.

    Upsampled rows keep their id. A null source sorts last, and a null text has zero words. Within a source, rows
    with the same id, including null, are sampled the same number of times.
    """
    sizes = mixing.document_sizes(docs)
    return mixing.apply_mix(docs, mixing.plan_mix(sizes, mixing.cyclic_weights(sizes)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 2,048-token sequences. A null text yields only the end token."""
    return packing.pack_documents(docs)


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materialising each result as Parquet."""
    docs = read_documents(spark, sf_dir)
    *intermediate_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as materialize:
        for _, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        # Packing materialises its own result, so it stays readable after the scratch tables are deleted.
        return final_stage(spark, docs, sf_dir)


def publish(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Run all stages, publish a release under ``output``, and return each stage's input and output row counts.

    If the input is unchanged, an interrupted run resumes after its last completed stage. The release becomes
    visible to readers only once all stages have completed.
    """
    release = open_release(
        spark,
        resolve_output_folder(spark, source, output),
        input_fingerprint(spark, source, "documents"),
    )
    docs = read_documents(spark, source)
    row_counts = []
    rows_in = docs.count()
    for name, stage in STAGES:
        attempts = Versions(spark, f"{release}/{name}")
        if attempts.current() is None:
            attempts.publish(partial(write_table, stage(spark, docs, source)))
        docs = _read_current_attempt(attempts)
        rows_out = docs.count()
        row_counts.append((name, rows_in, rows_out))
        rows_in = rows_out
    publish_release(spark, release)
    return create_local_table(
        spark, "stage string, rows_in long, rows_out long", row_counts
    )


def read_stage(spark: SparkSession, output: str, name: str = "packing") -> DataFrame:
    """Read a stage's output from the latest release completed by ``publish``."""
    return _read_current_attempt(
        Versions(spark, f"{get_current_release(spark, output)}/{name}")
    )


def _read_current_attempt(attempts: Versions) -> DataFrame:
    return attempts.spark.read.parquet(attempts.path(attempts.current()))


if __name__ == "__main__":
    sys.exit(cli.main(jobs={"publish": publish}, program="corpus_pipeline"))

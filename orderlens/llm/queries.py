"""Reports that run each text operator over a full table in a folder, with one row per document, page or piece."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    col,
    concat_ws,
    crc32,
    octet_length,
    sha2,
    size,
    transform,
)

from orderlens.llm import (
    exact_dedup,
    jaccard_join,
    language_id,
    mixing,
    packing,
    secret_scan,
    url_filter,
)
from orderlens.llm.fingerprints import fingerprint_documents
from orderlens.llm.minhash import JaccardSettings
from orderlens.llm.sentence_dedup import remove_repeated_sentences
from orderlens.llm.suffix_dedup import remove_repeated_substrings
from orderlens.llm.tables import read_documents, read_pages
from orderlens.llm.text_likelihood import fit_trigram_model

URL_RULES = {
    "com/": url_filter.ALLOW,
    "example.com/en/": url_filter.BLOCK,
    "www.example.com/en/": url_filter.ALLOW,
    "net/es/": url_filter.BLOCK,
    "net/fr/": url_filter.BLOCK,
}


def source_mix(
    spark: SparkSession, source: str, *, budget: float = 1.0, weights: str | None = None
) -> DataFrame:
    """Report how many words each document contributes to a mix of ``budget`` times the corpus size.

    ``weights`` is the path to a ``source, weight`` table. By default, weights 1, 2 and 3 are assigned round-robin.
    """
    sizes = mixing.document_sizes(read_documents(spark, source))
    weight_table = (
        spark.read.parquet(weights) if weights else mixing.cyclic_weights(sizes)
    )
    mixed = mixing.with_copies(
        sizes, mixing.plan_mix(sizes, weight_table, [budget]), budget
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def near_duplicates(
    spark: SparkSession, source: str, *, threshold: float = JaccardSettings.threshold
) -> DataFrame:
    """Report each document's near-duplicate cluster and the number of documents it is linked to."""
    return jaccard_join.near_duplicate_classes(
        read_documents(spark, source), JaccardSettings(threshold=threshold)
    )


def repeated_substrings(spark: SparkSession, source: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; report removal counts and a digest of the rest."""
    return remove_repeated_substrings(read_documents(spark, source)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_sentences(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's text after deduplicating runs of sentences, along with the removed spans."""
    return remove_repeated_sentences(read_documents(spark, source))


def url_verdicts(
    spark: SparkSession,
    source: str,
    *,
    rules: str | None = None,
    redirects: str | None = None,
) -> DataFrame:
    """Report whether each page is allowed or blocked, either directly by a rule or through an alias.

    ``rules`` is the path to a ``host, path, verdict`` table that replaces ``URL_RULES``. ``redirects`` is the
    path to a ``url, target`` table.
    """
    rule_table = (
        spark.read.parquet(rules)
        if rules
        else url_filter.create_rule_table(spark, URL_RULES)
    )
    redirect_table = spark.read.parquet(redirects) if redirects else None
    return url_filter.classify_pages(
        read_pages(spark, source), rule_table, redirect_table
    )


def document_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's fingerprint. Fingerprint similarity approximates the texts' weighted word overlap."""
    return fingerprint_documents(read_documents(spark, source))


def secrets(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, with counts and a digest of fixed-pattern findings."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return array_join(
            transform(
                findings, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    return secret_scan.scan_secrets(read_documents(spark, source)).select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERN_KINDS
        ),
        sha2(format_findings(filter_findings(*secret_scan.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_findings(col("findings")).alias("spans"),
        array_min("findings.log_guesses").alias("least_log_guesses"),
    )


def exact_duplicates(
    spark: SparkSession, source: str, *, index: str | None = None
) -> DataFrame:
    """Report each document's exact-duplicate group and whether the document is retained.

    If an ``index`` folder is given, documents are also deduplicated against earlier runs and added to the index.
    """
    find_duplicates = (
        exact_dedup.TextIndex(spark, index).insert
        if index
        else exact_dedup.find_exact_duplicates
    )
    return find_duplicates(read_documents(spark, source))


def languages(spark: SparkSession, source: str) -> DataFrame:
    """Detect the language of each document (``doc_id``) and page (``page_id``) with a model fit on document labels."""
    documents = read_documents(spark, source)
    signals = language_id.extract_document_signals(documents, "doc_id").unionByName(
        language_id.extract_page_signals(read_pages(spark, source), "page_id"),
        allowMissingColumns=True,
    )
    return language_id.identify_languages(
        signals, fit_trigram_model(documents), ["doc_id", "page_id"]
    )


def packed_pieces(
    spark: SparkSession, source: str, *, tokenizer: str | None = None
) -> DataFrame:
    """Report each document piece's position in the 2,048-token sequences, with a checksum of its token ids."""
    pieces = packing.pack_documents(
        read_documents(spark, source), packing.PackingSettings(tokenizer=tokenizer)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )

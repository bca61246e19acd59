"""Bayesian language identification from document text and source metadata.

    P(language | all) ~ P(text | language) * P(declared | language) * P(suffix | language) * P(language | host)

The host prior is estimated from the corpus. Text-only posteriors are summed per host, per domain and globally,
and each level is smoothed towards its parent. Counts are leave-one-out to avoid double counting: a row is
excluded from its host's counts, and its host from its domain's. The text likelihood dominates for long texts,
while metadata resolves short or ambiguous ones.
"""

import math
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    create_map,
    element_at,
    exp,
    greatest,
    lit,
    ln,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from orderlens.llm import urls
from orderlens.llm.staging import Stage, scratch_tables, staged
from orderlens.llm.text_likelihood import TrigramModel, with_text_likelihoods
from orderlens.operators.joins import join_lookup_tables

# Country-code top-level domains, grouped by predominant language.
LANGUAGE_SUFFIXES = {
    "de": ("at", "de", "li"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr", "mc"),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}
# The registered domain: the last two labels of a host, or three for suffixes such as co.uk.
_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]++\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]++))\z"
)
# Correct for overcounting: each byte appears in three trigrams, which naive Bayes treats as independent.
_TEXT_WEIGHT = 1 / 3


@dataclass(frozen=True)
class LanguageSettings:
    """Signal weights and acceptance thresholds for language identification.

    The odds are the likelihood ratios in favour of the declared language and the language implied by the suffix.
    ``prior_strength`` is the pseudocount, in documents, given to the parent level in a host or domain prior. A
    row is accepted if its language is in ``languages`` (any by default) and it meets both minimum thresholds.
    """

    declared_odds: float = 20.0
    suffix_odds: float = 5.0
    prior_strength: float = 10.0
    min_confidence: float = 0.5
    min_familiarity: float = 0.5
    languages: Collection[str] | None = None


def extract_document_signals(documents: DataFrame, *keys: Column | str) -> DataFrame:
    """Build ``identify_languages`` input from plain documents, with ``source`` as host and no declared language."""
    host = col("source").cast("string")
    declared = lit(None).cast("string")
    return documents.select(
        *keys,
        col("text").cast("string"),
        host.alias("host"),
        declared.alias("declared")
    )


def extract_page_signals(pages: DataFrame, *keys: Column | str) -> DataFrame:
    """Build ``identify_languages`` input from web pages (``url, html``)."""
    html = col("html").cast("string")
    host = regexp_replace(urls.host(col("url").cast("string")), r"^.*@|:\d*\z", "")
    return pages.select(
        *keys,
        urls.extract_main_text(html).alias("text"),
        host.alias("host"),
        urls.declared_language(html).alias("declared")
    )


def identify_languages(
    signals: DataFrame,
    model: TrigramModel,
    keys: Sequence[str] = ("doc_id",),
    settings: LanguageSettings = LanguageSettings(),
) -> DataFrame:
    """Predict the language of each row of ``signals`` (keys, ``text, host, declared``).

    Returns the keys plus ``language, confidence, familiarity, accepted``. Confidence is the posterior
    probability of the predicted language, and ties are broken alphabetically. Rows with null text or no known
    letter trigram get a null language and are rejected. A null host falls back to the corpus prior; a null or
    unknown declared language or suffix is ignored. Null and duplicate keys are preserved, and empty input
    returns an empty result.
    """
    df = signals.select(
        struct(*keys).alias("keys"),
        nullif("host", lit("")).alias("host"),
        "declared",
        "text",
    )
    with scratch_tables(signals.sparkSession) as stage:
        scored = stage(with_text_likelihoods(df, model))
        language, confidence = lit(None).cast("string"), lit(0.0)
        if model.languages:
            scored = _with_posteriors(scored, model.languages, settings, stage)
            best_position = array_position("posterior", array_max("posterior")).cast(
                "int"
            )
            language = when(
                col("familiarity") > 0,
                element_at(lit(list(model.languages)), best_position),
            )
            confidence = when(col("familiarity") > 0, array_max("posterior")).otherwise(
                0.0
            )
        prediction_columns = language.alias("language"), confidence.alias("confidence")
        predictions = staged(scored.select("keys", *prediction_columns, "familiarity"))

    is_allowed = col("language").isin(
        list(model.languages if settings.languages is None else settings.languages)
    )
    meets_thresholds = (col("confidence") >= settings.min_confidence) & (
        col("familiarity") >= settings.min_familiarity
    )
    is_accepted = coalesce(is_allowed & meets_thresholds, lit(False))
    return predictions.select(
        "keys.*", "language", "confidence", "familiarity", is_accepted.alias("accepted")
    )


def filter_by_language(
    documents: DataFrame,
    model: TrigramModel,
    settings: LanguageSettings = LanguageSettings(),
) -> DataFrame:
    """Return the accepted rows with ``lang`` set to the predicted language. No-op if the model has no languages.

    The join key is a content hash, so null and duplicate ids need no special handling. Only predictions that
    reject or relabel a row are joined back.
    """
    row_hash = xxhash64(
        "doc_id", xxhash64("text"), xxhash64("source"), xxhash64("lang")
    )
    if not model.languages:
        return documents
    signals = extract_document_signals(
        documents, row_hash.alias("identity"), col("lang").cast("string")
    )
    predictions = identify_languages(signals, model, ["identity", "lang"], settings)
    rejected_or_relabelled = predictions.filter(
        "NOT accepted OR language IS DISTINCT FROM lang"
    )
    changes = staged(
        rejected_or_relabelled.select(
            "identity", "language", "accepted"
        ).dropDuplicates(["identity"])
    )

    keyed_documents = documents.select(
        row_hash.alias("identity"), struct("*").alias("document")
    )
    accepted_documents = keyed_documents.join(changes, "identity", "left").filter(
        "accepted IS NOT FALSE"
    )
    relabelled = col("document").withField(
        "lang", coalesce("language", "document.lang")
    )
    return accepted_documents.select(relabelled.alias("document")).select("document.*")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)`` as a let-binding, so ``value`` appears once in the plan and is evaluated once."""
    return transform(array(value), body)[0]


def _normalize_weights(weights: Column) -> Column:
    """Normalize an array column to sum to 1."""

    def normalize(values: Column) -> Column:
        sum_expr = aggregate(values, lit(0.0), lambda acc, value: acc + value)
        return _let(
            sum_expr, lambda total: transform(values, lambda value: value / total)
        )

    return _let(weights, normalize)


def _softmax(scores: Column) -> Column:
    """Convert an array of log scores to probabilities using a numerically stable softmax."""

    def exponentiate(values: Column) -> Column:
        return _let(
            array_max(values),
            lambda max_score: transform(values, lambda value: exp(value - max_score)),
        )

    return _normalize_weights(_let(scores, exponentiate))


def _smooth_distribution(
    counts_col: str, excluded_col: str, parent_prior: Column | str, strength: float
) -> Column:
    """Subtract ``excluded_col`` from ``counts_col``, smooth towards ``parent_prior`` and normalize."""
    remaining = zip_with(
        counts_col,
        excluded_col,
        lambda count, excluded: greatest(count - excluded, lit(0.0)),
    )
    return _normalize_weights(
        zip_with(remaining, parent_prior, lambda count, prior: count + strength * prior)
    )


def _boost_language_score(
    scores: Column, languages: Sequence[str], target_language: Column, odds: float
) -> Column:
    """Add ``log(odds)`` to the log score of ``target_language``. A null or unknown language has no effect."""
    names = lit(list(languages))
    log_odds = math.log(odds)
    mask = _let(
        target_language,
        lambda target: transform(names, lambda name: name.eqNullSafe(target)),
    )
    return zip_with(
        scores,
        mask,
        lambda score, is_target: score + is_target.cast("double") * log_odds,
    )


def _with_posteriors(
    df: DataFrame, languages: Sequence[str], settings: LanguageSettings, stage: Stage
) -> DataFrame:
    text_scores = transform("log_likelihoods", lambda value: value * _TEXT_WEIGHT)
    vote = when(col("familiarity") > 0, _softmax(text_scores)).otherwise(
        array_repeat(lit(0.0), len(languages))
    )
    df = _with_host_priors(
        df.withColumn("vote", vote), len(languages), settings.prior_strength, stage
    )

    map_args = (
        lit(arg)
        for lang, suffixes in LANGUAGE_SUFFIXES.items()
        for suffix in suffixes
        for arg in (suffix, lang)
    )
    suffix_language = create_map(*map_args)[regexp_extract("host", r"\.([^.]++)\z", 1)]
    scores = zip_with(text_scores, "prior", lambda score, prior: score + ln(prior))
    scores = _boost_language_score(
        scores, languages, col("declared"), settings.declared_odds
    )
    scores = _boost_language_score(
        scores, languages, suffix_language, settings.suffix_odds
    )
    return df.withColumn("posterior", _softmax(scores))


def _with_host_priors(
    df: DataFrame, language_count: int, strength: float, stage: Stage
) -> DataFrame:
    """Add a ``prior`` column from the ``vote`` of the host's other rows, smoothed with domain and corpus votes."""

    def sum_elementwise(name: str) -> Column:
        return array(
            *(
                coalesce(F.sum(col(name)[index]), lit(0.0))
                for index in range(language_count)
            )
        )

    domain = coalesce(
        nullif(regexp_extract("host", _DOMAIN_PATTERN, 1), lit("")), "host"
    )
    hosts = stage(
        df.groupBy("host")
        .agg(sum_elementwise("vote").alias("host_votes"))
        .withColumn("domain", domain)
    )
    domains = hosts.groupBy("domain").agg(
        sum_elementwise("host_votes").alias("domain_votes")
    )
    corpus_votes = domains.agg(sum_elementwise("domain_votes")).first()[0]
    corpus_prior = lit(
        [(count + 1) / (sum(corpus_votes) + language_count) for count in corpus_votes]
    )

    domain_prior = _smooth_distribution(
        "domain_votes", "host_votes", corpus_prior, strength
    ).alias("domain_prior")
    hosts = stage(
        join_lookup_tables(hosts, {"domain": domains}).select(
            "host", "host_votes", domain_prior
        )
    )
    prior = coalesce(
        _smooth_distribution("host_votes", "vote", "domain_prior", strength),
        corpus_prior,
    )
    return join_lookup_tables(df, {"host": hosts}, "left").withColumn("prior", prior)

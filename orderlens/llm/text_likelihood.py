"""A naive Bayes language model over byte trigrams. Invalid UTF-8 is read as U+FFFD."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    get,
    isnotnull,
    lit,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from orderlens.llm.tables import replace_invalid_utf8
from orderlens.llm.tasks import Batches, map_batches, slice_text_batches
from orderlens.llm.text_arrays import Texts

MAX_LANGUAGES = 256

_FEATURE_BITS = 16
_SLICE_BYTES = 1 << 19
_SMOOTHING = 0.01
# A large sample contains nearly every trigram, in names, codes and quotations. The rarest trigrams, which together
# make up this fraction of a language's counts, are therefore treated as noise rather than as common.
_NOISE_SHARE = 0.01
# A trigram with at least this relative frequency is always common, so a very repetitive text cannot displace it.
_COMMON_SHARE = 1e-4
# If a larger fraction of trigrams occurs only once, the sample is too small to identify its own language.
_MAX_UNIQUE_SHARE = 0.1
# Trigrams that are not centred on a letter all map to this feature, which carries no language signal.
_IGNORED_FEATURE = 0
# Non-ASCII bytes count as letters. Any other byte outside a-z is a word separator.
_WORD_SEPARATOR = ord(" ")
_LETTERS = np.array(
    [
        byte if byte >= 0x80 or chr(byte).isalpha() else _WORD_SEPARATOR
        for byte in range(256)
    ],
    np.uint32,
)

# Each row counts the occurrences of either a feature or a text.
_COUNT_SCHEMA = pa.schema(
    {
        "language": pa.int64(),
        "feature": pa.int64(),
        "text_hash": pa.int64(),
        "count": pa.int64(),
    }
)


@dataclass(frozen=True)
class TrigramModel:
    """Hashed trigram counts, with one row of ``counts`` per entry in ``languages``.

    ``fitted_texts`` maps the hash of each training text to its number of occurrences per language index.
    """

    languages: tuple[str, ...]
    counts: np.ndarray
    fitted_texts: dict[int, dict[int, int]] = field(default_factory=dict)

    def log_probabilities(self) -> np.ndarray:
        """Return each language's trigram log-probabilities, smoothed with the uniform distribution."""
        log_probs = _smoothed_log(
            self.counts / np.maximum(self.counts.sum(axis=1, keepdims=True), 1)
        )
        log_probs[:, _IGNORED_FEATURE] = 0
        return log_probs.astype(np.float32)


def fit_trigram_model(
    labelled_df: DataFrame, rows_per_language: int = 5000
) -> TrigramModel:
    """Fit trigram counts on the full texts of a stratified sample of ``labelled_df`` (``doc_id, text, lang``).

    A hash of id and text samples about ``rows_per_language`` rows per language, or all rows if there are fewer.
    Unlabelled rows are skipped; with no labels at all, the model has no languages. To bound the model's size,
    more than ``MAX_LANGUAGES`` distinct labels raise ``ValueError``.
    """
    labelled_df = labelled_df.select(
        "doc_id", "text", col("lang").cast("string")
    ).where("lang != ''")
    row_counts = dict(
        labelled_df.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(row_counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    counts = np.zeros((len(row_counts), 1 << _FEATURE_BITS), np.float32)
    fitted_texts = {}
    if row_counts:
        language = (array_position(lit(list(row_counts)), col("lang")) - 1).cast("int")
        fraction = get(
            lit([rows_per_language / count for count in row_counts.values()]), language
        )
        sample_hash = shiftrightunsigned(xxhash64("doc_id", "text"), 11)
        sample = labelled_df.where(isnotnull("text") & (sample_hash < fraction * 2**53))
        sample = sample.select(
            language.alias("language"), xxhash64("text").alias("text_hash"), "text"
        )
        partial_counts = map_batches(
            replace_invalid_utf8(sample),
            partial(_count_trigrams, len(row_counts)),
            _COUNT_SCHEMA,
        )
        totals = (
            partial_counts.groupBy("language", "feature", "text_hash")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        trigrams = totals.filter(totals["feature"].is_valid())
        counts[trigrams["language"].to_numpy(), trigrams["feature"].to_numpy()] = (
            trigrams["count"].to_numpy()
        )
        for row in totals.filter(totals["feature"].is_null()).to_pylist():
            fitted_texts.setdefault(row["text_hash"], {})[row["language"]] = row[
                "count"
            ]
    return TrigramModel(tuple(row_counts), counts, fitted_texts)


def with_text_likelihoods(df: DataFrame, model: TrigramModel) -> DataFrame:
    """Replace ``text`` with its per-language ``log_likelihoods`` and its ``familiarity``.

    ``familiarity`` is the fraction of the text's letter trigrams that are common in its most likely language, or 0
    if it has no letters. The threshold for common trigrams uses relative frequencies, so a larger training sample
    does not inflate the familiarity of out-of-distribution texts.

    Training texts are scored leave-one-out, excluding their own counts and those of their duplicates, unless too
    little data would remain for their language.
    """
    passthrough_df = df.drop("text")
    score_fields = [
        pa.field("log_likelihoods", pa.list_(pa.float64())),
        pa.field("familiarity", pa.float64()),
    ]
    schema = pa.schema([*to_arrow_schema(passthrough_df.schema), *score_fields])
    text = coalesce("text", lit(""))
    texts = df.select(
        *passthrough_df.columns, xxhash64(text).alias("text_hash"), text.alias("text")
    )
    return map_batches(
        replace_invalid_utf8(texts), partial(_score_batches, model, schema), schema
    )


def _extract_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed trigram centred on each byte, and the text offsets. An ignored feature precedes each text."""
    data, offsets = Texts.of(pc.utf8_lower(column))
    letters = _LETTERS[np.insert(data, [0, *offsets], _WORD_SEPARATOR)]
    trigrams = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    features = trigrams * np.uint32(0x9E3779B1) >> 32 - _FEATURE_BITS
    features[letters[1:-1] == _WORD_SEPARATOR] = _IGNORED_FEATURE
    return features.astype(np.intp), offsets + np.arange(len(offsets))


def _count_trigrams(language_count: int, batches: Batches) -> Batches:
    counts = np.zeros(language_count << _FEATURE_BITS, np.int64)
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        features, offsets = _extract_features(batch["text"])
        bins = (
            np.repeat(
                batch["language"].to_numpy().astype(np.intp) << _FEATURE_BITS,
                np.diff(offsets),
            )
            + features
        )
        np.add.at(counts, bins[features != _IGNORED_FEATURE], 1)
        text_counts = np.ones(len(batch), np.int64)
        yield pa.record_batch(
            [batch["language"], pa.nulls(len(batch)), batch["text_hash"], text_counts],
            _COUNT_SCHEMA,
        )
    bins = np.flatnonzero(counts)
    yield pa.record_batch(
        [*np.divmod(bins, 1 << _FEATURE_BITS), pa.nulls(len(bins)), counts[bins]],
        _COUNT_SCHEMA,
    )


def _smoothed_log(probabilities: np.ndarray) -> np.ndarray:
    return np.log((1 - _SMOOTHING) * probabilities + _SMOOTHING / (1 << _FEATURE_BITS))


def _common_count_threshold(counts: np.ndarray) -> float:
    """Return the minimum count for a trigram to be common, given one language's ``counts``."""
    sorted_counts = np.sort(counts[counts > 0]).astype(np.float64)
    if not len(sorted_counts):
        return np.inf
    cumsum = np.cumsum(sorted_counts)
    return min(
        sorted_counts[np.searchsorted(cumsum, _NOISE_SHARE * cumsum[-1], "right")],
        _COMMON_SHARE * cumsum[-1],
    )


def _held_out_scores(
    model: TrigramModel, text_hash: int, features: np.ndarray
) -> Iterator[tuple[int, float, int]]:
    """Yield leave-one-out (language, log-likelihood, common trigram count) for the languages fitted on a text."""
    features, own_counts = np.unique(
        features[features != _IGNORED_FEATURE], return_counts=True
    )
    for language, num_copies in model.fitted_texts[text_hash].items():
        remaining = model.counts[language].copy()
        remaining[features] -= (num_copies * own_counts).astype(remaining.dtype)
        total = remaining.sum()
        if np.count_nonzero(remaining == 1) < _MAX_UNIQUE_SHARE * total:
            is_common = remaining[features] >= _common_count_threshold(remaining)
            yield language, own_counts @ _smoothed_log(
                remaining[features] / total
            ), own_counts @ is_common


def _score_batches(model: TrigramModel, schema: pa.Schema, batches: Batches) -> Batches:
    log_probs = model.log_probabilities()
    held_out = {}
    is_common = np.array(
        [counts >= _common_count_threshold(counts) for counts in model.counts]
    ).ravel()
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        features, offsets = _extract_features(batch["text"])
        starts = offsets[:-1]
        scores = np.empty((len(batch), len(log_probs)))
        familiarity = np.zeros(len(batch))
        for language, language_log_probs in enumerate(log_probs):
            scores[:, language] = np.add.reduceat(language_log_probs[features], starts)

        held_out_common = np.full(scores.shape, -1)
        for row, text_hash in enumerate(batch["text_hash"].to_pylist()):
            if text_hash in model.fitted_texts and text_hash not in held_out:
                held_out[text_hash] = list(
                    _held_out_scores(
                        model, text_hash, features[starts[row] : offsets[row + 1]]
                    )
                )
            for language, score, num_common in held_out.get(text_hash, ()):
                scores[row, language], held_out_common[row, language] = (
                    score,
                    num_common,
                )

        if len(log_probs):
            best_language = scores.argmax(axis=1)
            bins = (
                np.repeat(best_language << _FEATURE_BITS, np.diff(offsets)) + features
            )
            num_common = held_out_common[np.arange(len(batch)), best_language]
            num_common = np.where(
                num_common < 0,
                np.add.reduceat(is_common[bins], starts, dtype=np.int64),
                num_common,
            )
            familiarity = num_common / np.maximum(
                np.add.reduceat(features != _IGNORED_FEATURE, starts, dtype=np.int64), 1
            )
        score_lists = pa.ListArray.from_arrays(
            np.arange(len(batch) + 1, dtype=np.int32) * len(log_probs), scores.ravel()
        )
        yield pa.record_batch([*batch.columns[:-2], score_lists, familiarity], schema)

"""Deduplicate passages using a sliding window of sentences.

Each short run of consecutive sentences is hashed, as is each sentence with its surrounding words. An aggregation
finds the first document for each hash, the result is joined back to all occurrences, and the sentences of every
occurrence but the first are removed. Finding duplicates shuffles only hashes and offsets, and the join is salted
to handle skew from spans that many documents share.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, octet_length, struct

from orderlens.llm.spans import remove_spans
from orderlens.llm.staging import Stage, scratch_tables, staged
from orderlens.llm.tables import select_texts_with_id
from orderlens.llm.tasks import Batches, map_batches, slice_text_batches
from orderlens.llm.text_arrays import (
    MIX_MULTIPLIERS,
    Texts,
    Words,
    phrase_hashes,
    split_words,
)
from orderlens.operators.joins import join_lookup_tables

_SLICE_BYTES = 1 << 20
# Span data is larger than the source text, so it is hash-partitioned and staged one partition at a time.
_PASSES = 2
_TERMINATORS = np.frombuffer(b".!?", np.uint8)
_CLOSING_PUNCTUATION = np.frombuffer(b"\"')]", np.uint8)

_SPAN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
        "digest": pa.binary(),
        "echo": pa.bool_(),
    }
)


@dataclass(frozen=True)
class SpanSettings:
    """Settings that define which spans are compared during deduplication.

    A span is a run of ``sentences`` sentences with at least ``min_words`` words, since shorter runs repeat by
    chance. A run with too few words is extended by whole sentences until it has enough, once forwards and once
    backwards, so that a passage of short sentences is covered at both ends.

    A run of fewer sentences is also a span if it has at least ``passage_words`` words. A sentence with fewer words
    is padded to that length with context: the preceding words, the following words, and half of each. The context
    must also match, but only the sentence is removed. As a result, every complete sentence is removed from a
    duplicate passage of 1.5 times ``passage_words`` words, wherever the passage starts and ends. A partially
    duplicated sentence is kept.
    """

    sentences: int = 3
    min_words: int = 8
    passage_words: int = 30


def remove_repeated_sentences(
    documents: DataFrame, settings: SpanSettings = SpanSettings()
) -> DataFrame:
    """Remove the sentences of any span seen earlier in the same document or in a document with a smaller id.

    A sentence ends at a line break, or at a word ending in ``.``, ``!`` or ``?``, optionally followed by one
    closing quote or bracket. Trailing whitespace is removed with the sentence. Spans are compared by a 128-bit
    hash of their words.

    Returns one row per input row: ``doc_id``, the remaining ``text``, the original ``n_bytes``, the ``n_removed``
    byte count and the ``removed`` byte spans. Null text becomes an empty string. Rows with a null id are excluded
    from matching and have nothing removed. Duplicate rows get the same result. Empty input produces no rows.
    """
    with scratch_tables(documents.sparkSession) as stage:
        span_dfs = [
            _find_repeated_spans(documents, settings, part, stage)
            for part in range(_PASSES)
        ]
        duplicates_by_doc = reduce(DataFrame.unionByName, span_dfs).groupBy("doc_id")
        spans_to_remove = staged(
            duplicates_by_doc.agg(collect_list(struct("start", "end")).alias("spans"))
        )
    return remove_spans(documents, spans_to_remove).select(
        "doc_id",
        col("kept").cast("string").alias("text"),
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        "removed",
    )


def _find_repeated_spans(
    documents: DataFrame, settings: SpanSettings, part: int, stage_result: Stage
) -> DataFrame:
    """Return ``doc_id, start, end`` for the spans in hash partition ``part`` that duplicate an earlier span."""
    with scratch_tables(documents.sparkSession) as stage:
        spans = stage(
            map_batches(
                select_texts_with_id(documents),
                partial(_hash_spans, settings, part),
                _SPAN_SCHEMA,
            )
        )
        doc_id_ranges = spans.groupBy("digest").agg(
            F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
        )
        shared_digests = stage(
            doc_id_ranges.filter("first_id < last_id").drop("last_id")
        )
        duplicates = (
            join_lookup_tables(spans, {"digest": shared_digests})
            .filter("doc_id > first_id")
            .drop("first_id")
        )
        return stage_result(
            duplicates.unionByName(spans.filter("echo")).select(
                "doc_id", "start", "end"
            )
        )


def _sentence_bounds(texts: Texts, words: Words) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    last_byte = words.ends - 1
    last_byte -= np.isin(texts.data[last_byte], _CLOSING_PUNCTUATION) & (
        last_byte > words.starts
    )
    is_boundary = np.concatenate([[True], np.isin(texts.data[last_byte], _TERMINATORS)])
    is_boundary[
        np.searchsorted(words.starts, np.flatnonzero(texts.data == ord("\n")))
    ] = True
    is_boundary[words.offsets] = True
    return np.flatnonzero(is_boundary)


def _sentence_runs(
    settings: SpanSettings, bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield start and end word indices of sentence runs that are long enough. Runs may cross document boundaries."""
    for count in range(1, settings.sentences):
        start, end = bounds[:-count], bounds[count:]
        is_long = end - start >= settings.passage_words
        yield start[is_long], end[is_long]

    start = bounds[: -settings.sentences]
    end = bounds[settings.sentences :]
    is_short = end - start < settings.min_words
    yield start[~is_short], end[~is_short]
    start = start[is_short & (start + settings.min_words <= bounds[-1])]
    yield start, bounds[np.searchsorted(bounds, start + settings.min_words)]
    end = end[is_short & (end >= settings.min_words)]
    yield bounds[np.searchsorted(bounds, end - settings.min_words, "right") - 1], end


def _iter_spans(
    settings: SpanSettings, bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield start and end word indices of each range to compare, followed by those of the sentences to remove."""
    start, end = map(np.concatenate, zip(*_sentence_runs(settings, bounds)))
    # Deduplicate, since forward and backward extension can produce the same run.
    start, end = np.divmod(np.unique(start << 32 | end), 1 << 32)
    yield start, end, start, end

    is_short = np.diff(bounds) < settings.passage_words
    start = bounds[:-1][is_short]
    end = bounds[1:][is_short]
    context_words = settings.passage_words - (end - start)
    for words_before in (0, context_words // 2, context_words):
        yield start - words_before, end + context_words - words_before, start, end


def _hash_spans(settings: SpanSettings, part: int, batches: Batches) -> Batches:
    """Yield byte offsets and digests of the spans in one hash partition. ``echo`` flags repeats within a document."""
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        texts = Texts.of(batch["text"])
        words = split_words(texts)
        spans = np.hstack(list(_iter_spans(settings, _sentence_bounds(texts, words))))
        rows = np.searchsorted(words.offsets, spans[2], "right") - 1
        within_document = (spans[0] >= words.offsets[rows]) & (
            spans[1] <= words.offsets[rows + 1]
        )
        spans = np.vstack([spans, rows])[:, within_document]

        hashes = np.column_stack(
            [phrase_hashes(words, *spans[:2], base) for base in MIX_MULTIPLIERS]
        )
        in_partition = hashes[:, 0] % _PASSES == part
        hashes, (position, _, start, end, rows) = (
            hashes[in_partition],
            spans[:, in_partition],
        )
        is_repeat = _flag_repeats_within_row(hashes, rows, position)

        next_word = np.append(words.starts, len(texts.data))[end]
        byte_bounds = (
            np.array(
                [words.starts[start], np.minimum(next_word, texts.offsets[rows + 1])]
            )
            - texts.offsets[rows]
        )
        digests = Texts(
            hashes.ravel().view(np.uint8), 16 * np.arange(len(hashes) + 1)
        ).to_arrow()
        yield pa.record_batch(
            [
                batch["doc_id"].take(rows),
                *byte_bounds.astype(np.int32),
                digests,
                is_repeat,
            ],
            _SPAN_SCHEMA,
        )


def _flag_repeats_within_row(
    hashes: np.ndarray, rows: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Flag hashes seen at an earlier position in the same row. Spans of different sentences may share a position."""
    order = np.lexsort((positions, *hashes.T))
    hashes = hashes[order]
    rows = rows[order]
    positions = positions[order]
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = (hashes[1:] != hashes[:-1]).any(axis=1) | (
        rows[1:] != rows[:-1]
    )
    is_repeat = np.empty(len(order), bool)
    is_repeat[order] = (
        positions > positions[is_group_start][np.cumsum(is_group_start) - 1]
    )
    return is_repeat

"""Exact substring deduplication across documents, using a partitioned suffix array.

A *window* is the first ``min_bytes`` of a suffix. Its *anchor* is a minimizer: the minimum hash of its substrings
of about half that length. Equal windows have the same anchor, so the suffix array can be partitioned by anchor
into shards that are sorted independently. Adjacent windows usually share an anchor and are shuffled as one
*fragment*.

1. Shuffle only the anchors. An anchor unique to one document cannot be in a duplicate, which filters out most text.
2. Shuffle the fragments of the remaining anchors to their shards, sort their suffixes, and find the minimum
   ``doc_id`` in each run of equal windows.
3. Remove those windows from all later documents.

Anchors and fragments are deduplicated map-side, keeping only one document's copy, so a passage shared by most
documents reaches its shard once per batch. To limit skew, the windows of a very frequent anchor are partitioned
by their own hash instead.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, isnotnull, octet_length

from orderlens.llm.spans import SPAN_LIST_TYPE, merge_spans, remove_spans, span_lists
from orderlens.llm.staging import scratch_tables, staged
from orderlens.llm.suffix_sort import MAX_DEPTH, sort_suffixes
from orderlens.llm.tables import select_texts_with_id
from orderlens.llm.tasks import Batches, map_batches, map_groups, slice_text_batches
from orderlens.llm.text_arrays import (
    GOLDEN_GAMMA,
    MIX_MULTIPLIERS,
    Texts,
    sliding_uint64,
    find_runs,
    expand_counts,
    counts_to_offsets,
    mix64,
    slice_hashes,
)
from orderlens.session import get_shuffle_partitions

# Bounds on the text size of a shard. Within them, aim for two shards per shuffle partition.
_MIN_SHARD_BYTES = 1 << 19
_MAX_SHARD_BYTES = 16 << 20
_COMBINE_BYTES = 4 << 20
_HASH_BYTES = 1 << 17
_SORT_BYTES = 1 << 20
_MAX_FRAGMENT_WINDOWS = 256
_SINGLE_WINDOWS_AT_ONCE = 1 << 17
_MAX_FREQUENT_ANCHORS = 1 << 20

# An anchor's high 32 bits are its shard id, so records store only the low 32 bits, the tag. The weight counts the
# record itself plus the occurrences in later documents of its batch. Those are known to be shared and get weight 0.
_ANCHOR_RECORD = np.dtype([("tag", "<u4"), ("weight", "<u4"), ("doc_id", "<i8")])
# ``settled`` marks a span already identified as a duplicate map-side. Such a record has no content bytes.
_FRAGMENT_RECORD = np.dtype(
    [
        ("tag", "<u4"),
        ("start", "<i4"),
        ("length", "<i4"),
        ("settled", "?"),
        ("doc_id", "<i8"),
    ]
)
_SPAN_RECORD = np.dtype([("start", "<i4"), ("end", "<i4"), ("doc_id", "<i8")])

_PARCELS = pa.schema(
    {"shard": pa.int64(), "records": pa.binary(), "content": pa.binary()}
)
_CENSUS = pa.schema(
    {"doc_id": pa.int64(), "anchors": pa.list_(pa.int64()), "frequency": pa.int64()}
)
_SPANS = pa.schema({"doc_id": pa.int64(), "spans": SPAN_LIST_TYPE})


@dataclass(frozen=True)
class _ShardLayout:
    window: int
    shards: int
    singles_at_once: int

    def anchors(self, hashes: np.ndarray) -> np.ndarray:
        mixed = mix64(hashes)
        return ((mixed >> 32) % self.shards << 32 | mixed & 0xFFFFFFFF).view(np.int64)


class _Fragments(NamedTuple):
    """Runs of windows that share an anchor: batch row index, byte offset in the text, window count and anchor."""

    rows: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray

    @classmethod
    def joined(cls, parts: list["_Fragments"]) -> "_Fragments":
        return cls(*map(np.concatenate, zip(*parts)))

    def select(self, indexer: np.ndarray) -> "_Fragments":
        return _Fragments(*(column[indexer] for column in self))

    def cut(self, max_windows: int) -> "_Fragments":
        fragment_idx, chunk_idx = expand_counts(-(-self.windows // max_windows))
        rows, starts, windows, anchors = self.select(fragment_idx)
        offsets = chunk_idx * max_windows
        return _Fragments(
            rows, starts + offsets, np.minimum(windows - offsets, max_windows), anchors
        )


def remove_repeated_substrings(
    documents: DataFrame, min_bytes: int = 50, frequent: int = 20_000
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that also occurs in a document with a smaller id.

    Texts are compared as UTF-8 bytes, before any removal. Duplicates within a single document are kept. The result
    is exact: ``frequent``, the occurrence threshold for spreading an anchor across shards, only affects performance.

    Returns ``doc_id, n_bytes, kept, removed`` for every row, as ``remove_spans`` does; a removed span can split a
    multi-byte character. Nothing is removed from null or short texts, or from rows without an id, which are excluded
    from matching. Duplicate rows get the same result. Empty input returns no rows.
    """
    if not 16 <= min_bytes <= MAX_DEPTH:
        raise ValueError(f"min_bytes must be between 16 and {MAX_DEPTH}")
    spark = documents.sparkSession
    texts = select_texts_with_id(documents)
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    shard_bytes = min(
        max(total_bytes // (2 * get_shuffle_partitions(spark)) + 1, _MIN_SHARD_BYTES),
        _MAX_SHARD_BYTES,
    )
    layout = _ShardLayout(
        min_bytes, total_bytes // shard_bytes + 1, _SINGLE_WINDOWS_AT_ONCE
    )

    with scratch_tables(spark) as stage:
        anchors = map_batches(texts, partial(_emit_anchors, layout), _PARCELS)
        shared_anchors = map_groups(
            anchors, "shard", partial(_count_anchors, layout, frequent), _PARCELS
        )
        anchor_stats = stage(
            map_groups(shared_anchors, "shard", _aggregate_anchors, _CENSUS)
        )
        candidates = texts.join(anchor_stats.drop("frequency"), "doc_id")
        fragments = map_batches(
            candidates,
            partial(_emit_fragments, layout, _frequent_anchors(anchor_stats)),
            _PARCELS,
        )
        duplicates = map_groups(
            fragments, "shard", partial(_find_repeats, layout), _PARCELS
        )
        spans = staged(map_groups(duplicates, "shard", _aggregate_spans, _SPANS))
    return remove_spans(documents, spans)


def _frequent_anchors(anchor_stats: DataFrame) -> np.ndarray:
    """Collect the top frequent anchors. Any past the limit has under a millionth of all occurrences, so no skew."""
    top = (
        anchor_stats.filter(isnotnull("frequency"))
        .orderBy(desc("frequency"))
        .limit(_MAX_FREQUENT_ANCHORS)
    )
    return np.array([row.anchors[0] for row in top.collect()], np.int64)


def _window_min_hashes(data: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum hash of the fixed-length n-grams in each window of ``data``."""
    ngram_size = window_size // 16 * 8
    blocks = sliding_uint64(data) * GOLDEN_GAMMA
    blocks ^= blocks >> 32
    minima = np.zeros(len(data) - ngram_size + 1, np.uint64)
    for offset in range(0, ngram_size, 8):
        minima += blocks[offset : offset + len(minima)]
        minima *= MIX_MULTIPLIERS[0]
    covered = 1
    ngrams_per_window = window_size - ngram_size + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return minima


def _split_fragments(batch: pa.RecordBatch, layout: _ShardLayout) -> _Fragments:
    """Split the batch's texts into fragments that cover every window exactly once."""
    parts = [_Fragments(*np.empty((4, 0), np.int64))]
    first_row = 0
    for chunk in slice_text_batches([batch], _HASH_BYTES):
        data, offsets = Texts.of(chunk["text"])
        if len(data) >= layout.window:
            minima = _window_min_hashes(data, layout.window)
            is_start = np.zeros(len(minima) + 1, bool)
            is_start[1:-1] = minima[1:] != minima[:-1]
            is_start[
                np.clip([offsets, offsets - layout.window + 1], 0, len(minima))
            ] = True
            bounds = np.flatnonzero(is_start)
            starts = bounds[:-1]
            rows = np.searchsorted(offsets, starts, "right") - 1
            runs = _Fragments(
                first_row + rows,
                starts - offsets[rows],
                np.diff(bounds),
                layout.anchors(minima[starts]),
            )
            parts.append(runs.select(starts + layout.window <= offsets[rows + 1]))
        first_row += len(chunk)
    return _Fragments.joined(parts)


def _build_records(kind: np.dtype, **fields: np.ndarray | bool) -> np.ndarray:
    records = np.zeros(len(fields["doc_id"]), kind)
    for name, values in fields.items():
        records[name] = values
    return records


def _pack_by_shard(
    shard_ids: np.ndarray, records: np.ndarray, content: pa.Array | None = None
) -> pa.RecordBatch:
    """Pack records and content into one row (parcel) per shard, which shuffles far faster than a row per record."""
    order = np.argsort(shard_ids, kind="stable")
    run_starts, counts = find_runs(shard_ids[order])
    bounds = counts_to_offsets(counts)
    packed = Texts(records.take(order).view(np.uint8), bounds * records.itemsize)
    if content is None:
        payload = Texts(np.empty(0, np.uint8), np.zeros_like(bounds))
    else:
        data, offsets = Texts.of(content.take(order))
        payload = Texts(data, offsets[bounds])
    return pa.record_batch(
        [shard_ids[order[run_starts]], packed.to_arrow(), payload.to_arrow()], _PARCELS
    )


def _route_to_documents(layout: _ShardLayout, records: np.ndarray) -> pa.RecordBatch:
    """Hash-partition records by ``doc_id``, so that all records of a document are in the same shard."""
    return _pack_by_shard(
        layout.anchors(records["doc_id"].astype(np.uint64)) >> 32, records
    )


def _emit_anchors(layout: _ShardLayout, batches: Batches) -> Batches:
    for batch in slice_text_batches(batches, _COMBINE_BYTES):
        fragments = _split_fragments(batch, layout)
        order = np.argsort(fragments.anchors)
        anchors = fragments.anchors[order]
        doc_ids = batch["doc_id"].to_numpy()[fragments.rows[order]]
        run_starts, counts = find_runs(anchors)
        min_doc_ids = np.minimum.reduceat(doc_ids, run_starts)
        is_dup = doc_ids != np.repeat(min_doc_ids, counts)
        weights = 1 + np.add.reduceat(is_dup, run_starts, dtype=np.int64)
        partial_counts = _build_records(
            _ANCHOR_RECORD, tag=anchors[run_starts], weight=weights, doc_id=min_doc_ids
        )
        yield _pack_by_shard(anchors[run_starts] >> 32, partial_counts)
        yield _route_to_documents(
            layout,
            _build_records(_ANCHOR_RECORD, tag=anchors[is_dup], doc_id=doc_ids[is_dup]),
        )


def _count_anchors(layout: _ShardLayout, frequent: int, parcels: pa.Table) -> pa.Table:
    """Return shared anchor records partitioned by document, plus one row of frequent anchors and their counts."""
    records = Texts.of(parcels["records"]).data.view(_ANCHOR_RECORD)
    records = records.take(np.argsort(records["tag"]))
    run_starts, counts = find_runs(records["tag"])
    totals = np.add.reduceat(records["weight"], run_starts, dtype=np.int64)
    shared = records[(records["weight"] == 0) | np.repeat(totals > 1, counts)]

    shard = parcels["shard"][0].as_py()
    is_hot = totals >= frequent
    hot_counts = np.column_stack(
        [
            records["tag"][run_starts[is_hot]].astype(np.int64) | shard << 32,
            totals[is_hot],
        ]
    )
    counts_batch = pa.record_batch([[shard], [b""], [hot_counts.tobytes()]], _PARCELS)
    return pa.Table.from_batches([_route_to_documents(layout, shared), counts_batch])


def _aggregate_anchors(parcels: pa.Table) -> pa.Table:
    """Return one row per document with its shared anchor tags, and one row per frequent anchor with its count."""
    shared = Texts.of(parcels["records"]).data.view(_ANCHOR_RECORD)
    shared = shared.take(np.argsort(shared["doc_id"]))
    run_starts, counts = find_runs(shared["doc_id"])
    tags = pa.ListArray.from_arrays(
        counts_to_offsets(counts).astype(np.int32), shared["tag"].astype(np.int64)
    )
    documents = pa.record_batch(
        [shared["doc_id"][run_starts], tags, pa.nulls(len(tags), pa.int64())], _CENSUS
    )

    freqs = Texts.of(parcels["content"]).data.view(np.int64).reshape(-1, 2)
    anchors = pa.record_batch(
        [pa.nulls(len(freqs), pa.int64()), freqs[:, :1].tolist(), freqs[:, 1]], _CENSUS
    )
    return pa.Table.from_batches([documents, anchors])


def _deduplicate_fragments(
    content: pa.Array, doc_ids: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct fragments, the minimum ``doc_id`` of each, and each input fragment's dictionary code."""
    encoded = content.dictionary_encode()
    codes = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return encoded.dictionary, min_doc_ids, codes


def _emit_fragments(
    layout: _ShardLayout, frequent_anchors: np.ndarray, batches: Batches
) -> Batches:
    for batch in slice_text_batches(batches, _COMBINE_BYTES):
        texts = Texts.of(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()
        fragments = _split_fragments(batch, layout)
        fragments = fragments.select(
            _is_in(
                fragments.anchors & 0xFFFFFFFF, batch["anchors"].flatten().to_numpy()
            )
        )
        fragments, content, dup_spans = _deduplicate_within_batch(
            layout, texts, doc_ids, fragments.cut(_MAX_FRAGMENT_WINDOWS)
        )
        is_hot = _is_in(fragments.anchors, frequent_anchors)
        yield from (
            dup_spans,
            _route_to_shards(
                layout, doc_ids, fragments.select(~is_hot), content.filter(~is_hot)
            ),
        )
        for windows in _explode_windows(layout, texts, fragments.select(is_hot)):
            windows, content, dup_spans = _deduplicate_within_batch(
                layout, texts, doc_ids, windows
            )
            yield from (dup_spans, _route_to_shards(layout, doc_ids, windows, content))


def _deduplicate_within_batch(
    layout: _ShardLayout, texts: Texts, doc_ids: np.ndarray, fragments: _Fragments
) -> tuple[_Fragments, pa.Array, pa.RecordBatch]:
    """Return the fragments found in no earlier document of the batch, their bytes, and the packed duplicate spans."""
    rows, starts, windows, _ = fragments
    lengths = windows + layout.window - 1
    raw = texts.data.tobytes()
    byte_ranges = zip((texts.offsets[rows] + starts).tolist(), lengths.tolist())
    content = pa.array(
        [raw[offset : offset + length] for offset, length in byte_ranges],
        pa.large_binary(),
    )
    _, min_doc_ids, codes = _deduplicate_fragments(content, doc_ids[rows])
    is_first = doc_ids[rows] == min_doc_ids[codes]

    rows, starts, ends = merge_spans(
        rows[~is_first], starts[~is_first], (starts + lengths)[~is_first]
    )
    dup_spans = _build_records(
        _FRAGMENT_RECORD,
        start=starts,
        length=ends - starts,
        settled=True,
        doc_id=doc_ids[rows],
    )
    return (
        fragments.select(is_first),
        content.filter(is_first),
        _route_to_documents(layout, dup_spans),
    )


def _route_to_shards(
    layout: _ShardLayout, doc_ids: np.ndarray, fragments: _Fragments, content: pa.Array
) -> pa.RecordBatch:
    rows, starts, windows, anchors = fragments
    lengths = windows + layout.window - 1
    records = _build_records(
        _FRAGMENT_RECORD,
        tag=anchors,
        start=starts,
        length=lengths,
        doc_id=doc_ids[rows],
    )
    return _pack_by_shard(anchors >> 32, records, content)


def _explode_windows(
    layout: _ShardLayout, texts: Texts, fragments: _Fragments
) -> Iterator[_Fragments]:
    """Explode fragments into single windows, each anchored by its own hash. Yields chunks to bound memory use."""
    fragments = fragments.select(np.argsort(fragments.anchors))
    chunk_starts, _ = find_runs(
        counts_to_offsets(fragments.windows)[:-1] // layout.singles_at_once
    )
    for start, end in pairwise([*chunk_starts, len(fragments.rows)]):
        windows = fragments.select(np.arange(start, end)).cut(1)
        byte_offsets = texts.offsets[windows.rows] + windows.starts
        hashes = slice_hashes(
            texts.data, byte_offsets, np.full(len(byte_offsets), layout.window)
        )
        yield windows._replace(anchors=layout.anchors(hashes))


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _find_repeats(layout: _ShardLayout, parcels: pa.Table) -> pa.Table:
    """Find the spans in one shard that also occur in an earlier document, and partition them by document."""
    records = Texts.of(parcels["records"]).data.view(_FRAGMENT_RECORD)
    known_dups = records[records["settled"]]
    records = records[~records["settled"]]
    content = Texts(
        Texts.of(parcels["content"]).data, counts_to_offsets(records["length"])
    ).to_arrow()
    spans = [_to_span_records(known_dups, 0, known_dups["length"])]

    order = np.argsort(records["tag"])
    run_starts, _ = find_runs(records["tag"][order])
    chunk_starts, _ = find_runs(
        counts_to_offsets(records["length"][order])[run_starts] // _SORT_BYTES
    )
    for start, end in pairwise([*run_starts[chunk_starts], len(order)]):
        spans.append(
            _find_repeated_windows(
                records.take(order[start:end]),
                content.take(order[start:end]),
                layout.window,
            )
        )
    return pa.table(_route_to_documents(layout, np.concatenate(spans)))


def _to_span_records(
    fragments: np.ndarray, start: np.ndarray | int, end: np.ndarray
) -> np.ndarray:
    """Convert the fragment-relative byte ranges ``[start, end)`` to document-relative span records."""
    offsets = fragments["start"]
    return _build_records(
        _SPAN_RECORD,
        start=offsets + start,
        end=offsets + end,
        doc_id=fragments["doc_id"],
    )


def _aggregate_spans(parcels: pa.Table) -> pa.Table:
    spans = Texts.of(parcels["records"]).data.view(_SPAN_RECORD)
    doc_ids, rows = np.unique(spans["doc_id"], return_inverse=True)
    return pa.table(
        [
            doc_ids,
            span_lists(len(doc_ids), *merge_spans(rows, spans["start"], spans["end"])),
        ],
        _SPANS,
    )


def _find_repeated_windows(
    records: np.ndarray, content: pa.Array, window_size: int
) -> np.ndarray:
    """Return span records for the runs of windows that also occur in a document with a smaller id."""
    doc_ids = np.ascontiguousarray(records["doc_id"])
    distinct, min_doc_ids, codes = _deduplicate_fragments(content, doc_ids)
    data, offsets = Texts.of(distinct)
    window_counts = np.diff(offsets) - window_size + 1
    fragment_idx, window_idx = expand_counts(window_counts)
    positions = offsets[fragment_idx] + window_idx
    tags = np.empty(len(distinct), np.int64)
    tags[codes] = records["tag"]

    order, repeats = sort_suffixes(
        data, positions, tags[fragment_idx] << 8 | data[positions], window_size
    )
    window_min_ids = np.empty(len(positions), np.int64)
    window_min_ids[order] = np.minimum.reduceat(
        min_doc_ids[fragment_idx[order]], np.flatnonzero(~repeats)
    )[np.cumsum(~repeats) - 1]

    record_idx, window_idx = expand_counts(window_counts[codes])
    is_dup = (
        window_min_ids[counts_to_offsets(window_counts)[codes][record_idx] + window_idx]
        < doc_ids[record_idx]
    )
    extends_run = np.zeros(len(is_dup) + 1, bool)
    extends_run[1:-1] = is_dup[1:] & is_dup[:-1] & (window_idx[1:] > 0)
    first = np.flatnonzero(is_dup & ~extends_run[:-1])
    last = np.flatnonzero(is_dup & ~extends_run[1:])
    return _to_span_records(
        records.take(record_idx[first]),
        window_idx[first],
        window_idx[last] + window_size,
    )

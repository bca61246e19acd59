"""Remove byte ranges from text."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderlens.llm.tables import select_id_and_text
from orderlens.llm.tasks import Batches, map_batches, slice_text_batches
from orderlens.llm.text_arrays import Texts, counts_to_offsets

SPAN_LIST_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

_SPAN_REMOVAL_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "kept": pa.binary(),
        "removed": SPAN_LIST_TYPE,
    }
)


def merge_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each row and return them sorted. Row indices must fit in int32."""
    row_prefix = rows.astype(np.int64) << 32
    starts = np.sort(row_prefix + starts)
    ends = np.sort(row_prefix + ends)
    has_gap = np.ones(len(starts) + 1, bool)
    has_gap[1:-1] = starts[1:] > ends[:-1]
    starts = starts[has_gap[:-1]]
    ends = ends[has_gap[1:]]
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def span_lists(
    row_count: int, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Group spans into one Arrow list per row. The spans must already be sorted by row."""
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(row_count + 1)).astype(np.int32), spans
    )


def remove_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove ``spans`` (``doc_id, spans``; at most one row per document) from the documents' UTF-8 bytes.

    Returns one row per input row: ``doc_id``, the original ``n_bytes``, the ``kept`` bytes, and the merged,
    sorted ``removed`` spans, each with a ``start`` and an exclusive ``end``.
    """
    return map_batches(
        select_id_and_text(documents).join(spans, "doc_id", "left"),
        _remove_batch_spans,
        _SPAN_REMOVAL_SCHEMA,
    )


def _remove_batch_spans(batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        data, offsets = Texts.of(batch["text"])
        sizes = np.diff(offsets)
        rows = np.repeat(
            np.arange(len(batch)),
            batch["spans"].value_lengths().fill_null(0).to_numpy(),
        )
        starts, ends = (
            np.minimum(bound.to_numpy(), sizes[rows])
            for bound in batch["spans"].flatten().flatten()
        )
        rows, starts, ends = merge_spans(rows, starts, ends)

        byte_bounds = np.column_stack([starts, ends]) + offsets[rows, None]
        run_lengths = np.diff(byte_bounds.ravel(), prepend=0, append=len(data))
        keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        removed_sizes = np.bincount(rows, ends - starts, len(batch)).astype(np.int64)
        kept_texts = Texts(
            data[keep_mask], counts_to_offsets(sizes - removed_sizes)
        ).to_arrow()
        yield pa.record_batch(
            [
                batch["doc_id"],
                sizes,
                kept_texts,
                span_lists(len(batch), rows, starts, ends),
            ],
            _SPAN_REMOVAL_SCHEMA,
        )

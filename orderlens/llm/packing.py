"""Pack tokenized documents into training sequences using online, bounded-space best-fit bin packing.

Each task tokenizes its partition and keeps a fixed number of sequences open. A document is added to the sequence
it fits most tightly; if it fits none, the fullest sequence is emitted to make room. Only the sequences still open
at the end are shuffled, and these are merged across small groups of partitions with the same algorithm.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, floor, shiftright, sort_array, struct

from orderlens.llm.staging import staged
from orderlens.llm.tables import select_id_and_text, replace_invalid_utf8
from orderlens.llm.tasks import (
    Batches,
    rows_to_batches,
    map_batches,
    slice_text_batches,
)
from orderlens.llm.tokenizing import read_tokenizer, worker_encoder

ID_TYPE = np.dtype("<u4")

_PARTITIONS_PER_MERGE = 8
# Sequence id layout, from high to low bits: merge-pass flag, partition id, per-task counter.
_COUNT_BITS = 32
_MERGED_FLAG = 1 << 62

_PIECE_SCHEMA = pa.schema(
    dict.fromkeys(
        ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"], pa.int64()
    )
    | {"is_open": pa.bool_(), "ids": pa.binary()}
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "piece_lengths": pa.list_(pa.int64()),
        "ids": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class PackingSettings:
    """Settings for sequence packing.

    A sequence holds up to ``max_tokens`` tokens, and each task keeps up to ``open_sequences`` sequences open.
    ``end_id`` is appended to every document. A document that fits in one sequence is split only to fill a
    sequence that would otherwise be emitted with more than ``max_padding`` unused slots. ``tokenizer`` is the
    path passed to ``read_tokenizer``.
    """

    max_tokens: int = 2048
    open_sequences: int = 64
    max_padding: int = 16
    end_id: int = 1
    tokenizer: str | None = None

    def __post_init__(self) -> None:
        if self.max_tokens < 1 or self.open_sequences < 1:
            raise ValueError("max_tokens and open_sequences must be positive")


class Piece(NamedTuple):
    """A contiguous slice of token ``ids`` at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split the piece into its first ``length`` tokens and the remainder."""
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


@dataclass
class _OpenSequence:
    free: int
    pieces: list[Piece] = field(default_factory=list)


class BestFitPacker:
    """Best-fit bin packer that keeps one task's open sequences sorted from fullest to emptiest."""

    def __init__(self, settings: PackingSettings) -> None:
        self.settings = settings
        self.limit = settings.open_sequences
        self.windows: list[_OpenSequence] = []

    def place(self, piece: Piece) -> Iterator[list[Piece]]:
        """Add a piece and yield any sequences that are completed or evicted as a result."""
        while len(piece.ids) > self.settings.max_tokens:
            head, piece = piece.cut(self.settings.max_tokens)
            yield [head]
        while (
            best_index := bisect_left(
                self.windows, len(piece.ids), key=attrgetter("free")
            )
        ) == len(self.windows):
            if (
                len(self.windows) < self.limit
                or len(piece.ids) == self.settings.max_tokens
            ):
                self.windows.append(_OpenSequence(self.settings.max_tokens))
                continue
            fullest = self.windows.pop(0)
            if fullest.free > self.settings.max_padding:
                head, piece = piece.cut(fullest.free)
                fullest.pieces.append(head)
            yield fullest.pieces

        sequence = self.windows.pop(best_index)
        sequence.pieces.append(piece)
        sequence.free -= len(piece.ids)
        if sequence.free:
            insort(self.windows, sequence, key=attrgetter("free"))
        else:
            yield sequence.pieces

    def drain(self) -> Iterator[list[Piece]]:
        """Flush all open sequences, repacking the emptiest into the others until only one remains."""
        while len(self.windows) > 1:
            emptiest = self.windows.pop()
            self.limit = len(self.windows)
            for piece in emptiest.pieces:
                yield from self.place(piece)
        if self.windows:
            yield self.windows.pop().pieces


def pack_documents(
    documents: DataFrame, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Tokenize and pack every row, assigning each token to exactly one piece.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``
    tokens, its ``sequence_id`` and ``offset`` in that sequence, and its token ``ids`` as little-endian uint32.
    Pieces are contiguous within a sequence. Sequence ids are unique but not consecutive. The result is
    materialized, so it is stable across reads.

    A null or empty text produces only the end id. Rows with null or duplicate ids are packed independently, which
    preserves the upsampling in a mix. Invalid UTF-8 is replaced with U+FFFD. Empty input produces no rows.
    """
    pack = partial(_pack_partition, read_tokenizer(settings.tokenizer), settings)
    packed = staged(
        map_batches(
            replace_invalid_utf8(select_id_and_text(documents)), pack, _PIECE_SCHEMA
        )
    )
    merge_group = floor(shiftright("sequence_id", _COUNT_BITS) / _PARTITIONS_PER_MERGE)
    leftovers = (
        packed.filter("is_open")
        .repartition(merge_group)
        .sortWithinPartitions("sequence_id", "offset")
    )
    merged = staged(
        map_batches(leftovers, partial(_merge_leftovers, settings), _PIECE_SCHEMA)
    )
    return packed.filter("NOT is_open").union(merged).drop("is_open")


def assemble_sequences(
    pieces: DataFrame, max_tokens: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return ``sequence_id, piece_lengths, ids`` per sequence, padded unless its length is a power of two."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces["ids"].alias("pieces"))
    return map_batches(
        sequences, partial(_pad_sequences, max_tokens, pad_id), _SEQUENCE_SCHEMA
    )


def _pack_partition(
    tokenizer: str, settings: PackingSettings, batches: Batches
) -> Batches:
    def iter_sequences() -> Iterator[tuple[list[Piece], bool]]:
        packer = BestFitPacker(settings)
        for batch in slice_text_batches(batches):
            ids, offsets = worker_encoder(tokenizer).encode(batch["text"])
            ids = np.insert(
                ids.astype(ID_TYPE, copy=False), offsets[1:], settings.end_id
            )
            bounds = pairwise((offsets + np.arange(len(offsets))).tolist())
            for doc_id, (start, end) in zip(batch["doc_id"].to_pylist(), bounds):
                # Copy the slice so that an open sequence does not keep the whole batch in memory.
                document = Piece(doc_id, 0, end - start, ids[start:end].copy())
                yield from ((pieces, False) for pieces in packer.place(document))
        yield from ((sequence.pieces, True) for sequence in packer.windows)

    return _to_piece_batches(iter_sequences(), 0)


def _merge_leftovers(settings: PackingSettings, batches: Batches) -> Batches:
    def iter_sequences() -> Iterator[list[Piece]]:
        packer = BestFitPacker(settings)
        for batch in batches:
            for *metadata, ids in zip(
                *(batch[name].to_pylist() for name in Piece._fields)
            ):
                yield from packer.place(Piece(*metadata, np.frombuffer(ids, ID_TYPE)))
        yield from packer.drain()

    return _to_piece_batches(
        ((pieces, False) for pieces in iter_sequences()), _MERGED_FLAG
    )


def _to_piece_batches(
    sequences: Iterable[tuple[list[Piece], bool]], merge_flag: int
) -> Batches:
    """Assign sequence ids to a task's ``(pieces, is_open)`` pairs and emit one row per piece."""

    def iter_rows() -> Iterator[tuple]:
        first_id = merge_flag | TaskContext.get().partitionId() << _COUNT_BITS
        for sequence_id, (pieces, is_open) in enumerate(sequences, first_id):
            offset = 0
            for doc_id, start, doc_tokens, ids in pieces:
                yield doc_id, start, len(
                    ids
                ), doc_tokens, sequence_id, offset, is_open, ids.tobytes()
                offset += len(ids)

    return rows_to_batches(iter_rows(), _PIECE_SCHEMA, lambda row: len(row[-1]))


def _pad_sequences(max_tokens: int, pad_id: int, batches: Batches) -> Batches:
    def iter_rows() -> Iterator[tuple]:
        for batch in batches:
            for sequence_id, pieces in zip(
                batch["sequence_id"].to_pylist(), batch["pieces"].to_pylist()
            ):
                ids = np.frombuffer(b"".join(pieces), ID_TYPE).astype(np.int64)
                padding = 0 if len(ids).bit_count() == 1 else max_tokens - len(ids)
                lengths = [len(piece) // ID_TYPE.itemsize for piece in pieces]
                yield sequence_id, lengths, np.pad(
                    ids, (0, padding), constant_values=pad_id
                )

    return rows_to_batches(iter_rows(), _SEQUENCE_SCHEMA, lambda row: row[-1].nbytes)

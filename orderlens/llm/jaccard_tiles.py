"""Executor-side logic for ``jaccard_join``: verify candidate pairs against their full n-gram sets."""

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from orderlens.llm.minhash import SLICE_BYTES, JaccardSettings, ngram_sets
from orderlens.llm.tasks import Batches, rows_to_batches, slice_text_batches
from orderlens.llm.text_arrays import find_runs, expand_counts, counts_to_offsets

PAIR_SCHEMA = pa.schema(
    {"left_id": pa.int64(), "right_id": pa.int64(), "similarity": pa.float64()}
)
LINK_COUNT_SCHEMA = pa.schema(
    {"set_id": pa.int64(), "linked_id": pa.int64(), "links": pa.int64()}
)
CORE_MEMBER_SCHEMA = pa.schema(
    {"set_id": pa.int64(), "copies": pa.int64(), "core": pa.int64()}
)

_COLUMNS_PER_PRODUCT = 2048


class _TileMember(NamedTuple):
    tile: list[int]
    block: int
    set_id: int
    copies: int
    core: int | None
    bands: list[int]
    leaders: list[int]
    ngrams: np.ndarray


TILE_COLUMNS = (*_TileMember._fields[:-1], "text")


class _VerifiedPairs(NamedTuple):
    """The verified pairs of one tile. ``left`` and ``right`` index its members, which are sorted by id."""

    ids: np.ndarray
    copies: np.ndarray
    left: np.ndarray
    right: np.ndarray
    similarity: np.ndarray


def _iter_members(ngram: int, batches: Batches) -> Iterator[_TileMember]:
    for batch in slice_text_batches(batches, SLICE_BYTES):
        columns = (batch[name].to_pylist() for name in _TileMember._fields[:-1])
        yield from map(_TileMember, *columns, ngram_sets(batch["text"], ngram))


def _verify_tiles(
    settings: JaccardSettings, batches: Batches
) -> Iterator[_VerifiedPairs]:
    band_count = settings.banding.bands
    for _, rows in groupby(_iter_members(settings.ngram, batches), attrgetter("tile")):
        members = list({member.set_id: member for member in rows}.values())
        left, right = _tile_candidate_pairs(members, band_count)
        if not len(left):
            continue
        ids, copies, sizes = np.array(
            [(member.set_id, member.copies, len(member.ngrams)) for member in members]
        ).T
        intersection_sizes = _count_common_ngrams(
            [member.ngrams for member in members], left, right
        )
        similarity = intersection_sizes / (
            sizes[left] + sizes[right] - intersection_sizes
        )
        is_match = similarity >= settings.threshold
        if is_match.any():
            yield _VerifiedPairs(
                ids, copies, left[is_match], right[is_match], similarity[is_match]
            )


def _tile_candidate_pairs(
    members: list[_TileMember], band_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs across the tile's two blocks that share a bucket in its cell.

    Pairs that belong to the same core, or also share a bucket in a cell with a lower id, are excluded.
    """
    cell, *blocks = members[0].tile
    leaders = np.empty((len(members), band_count), np.int64)
    for row, member in zip(leaders, members):
        row[:] = member.set_id
        row[member.bands] = member.leaders
    left, right = (
        np.flatnonzero([member.block == block for member in members])
        for block in blocks
    )
    left_leaders = leaders[left, None, :]
    same_bucket = left_leaders == leaders[None, right, :]
    is_candidate = (same_bucket & (left_leaders == cell)).any(axis=2) & ~(
        same_bucket & (left_leaders < cell)
    ).any(axis=2)
    if any(member.core is not None for member in members):
        in_core, cores = np.array(
            [(member.core is not None, member.core or 0) for member in members]
        ).T
        is_candidate &= (
            in_core[left, None]
            & in_core[None, right]
            & (cores[left, None] == cores[None, right])
        ) == 0
    rows, columns = np.nonzero(
        np.triu(is_candidate, 1) if blocks[0] == blocks[1] else is_candidate
    )
    return left[rows], right[columns]


def _count_common_ngrams(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute each pair's intersection size by multiplying indicator matrices of n-grams found in multiple sets."""
    ngrams = np.concatenate(sets)
    order = np.argsort(ngrams)
    _, doc_freqs = find_runs(ngrams[order])
    set_indices = np.repeat(np.arange(len(sets)), list(map(len, sets)))[
        order[np.repeat(doc_freqs > 1, doc_freqs)]
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    columns, _ = expand_counts(doc_freqs)

    left_sets, left = np.unique(left, return_inverse=True)
    right_sets, right = np.unique(right, return_inverse=True)
    intersection_sizes = np.zeros((len(left_sets), len(right_sets)))
    for start, end in pairwise(
        [*counts_to_offsets(doc_freqs)[:-1:_COLUMNS_PER_PRODUCT], len(set_indices)]
    ):
        indicators = np.zeros(
            (len(sets), columns[end - 1] - columns[start] + 1), np.float32
        )
        indicators[set_indices[start:end], columns[start:end] - columns[start]] = 1
        intersection_sizes += indicators[left_sets] @ indicators[right_sets].T
    return intersection_sizes[left, right]


def list_pairs(settings: JaccardSettings, batches: Batches) -> Batches:
    """Return the verified pairs from all tiles in a partition."""

    def iter_rows() -> Iterator[tuple]:
        for ids, _, left, right, similarity in _verify_tiles(settings, batches):
            yield from zip(
                ids[np.minimum(left, right)], ids[np.maximum(left, right)], similarity
            )

    return rows_to_batches(iter_rows(), PAIR_SCHEMA)


def tally_links(settings: JaccardSettings, batches: Batches) -> Batches:
    """For each tile and matched set, return its connected component's minimum id and its matching document count."""

    def iter_rows() -> Iterator[tuple]:
        for ids, copies, left, right, _ in _verify_tiles(settings, batches):
            src = np.concatenate([left, right])
            dst = np.concatenate([right, left])
            labels = np.arange(len(ids))
            while (labels[src] != labels[dst]).any():
                np.minimum.at(labels, src, labels[dst])
                labels = labels[labels]
            link_counts = np.bincount(src, copies[dst], len(ids)).astype(np.int64)
            yield from np.column_stack([ids, ids[labels], link_counts])[
                link_counts > 0
            ].tolist()

    return rows_to_batches(iter_rows(), LINK_COUNT_SCHEMA)


def keep_close_to_centre(ngram: int, similarity: float, batches: Batches) -> Batches:
    """Keep rows where the Jaccard similarity of ``text`` and ``centre_text`` is at least ``similarity``."""
    centre_id = centre_ngrams = None
    for batch in slice_text_batches(batches, SLICE_BYTES):
        is_match = []
        for core, centre_text, ngrams in zip(
            batch["core"], batch["centre_text"], ngram_sets(batch["text"], ngram)
        ):
            if core.as_py() != centre_id:
                centre_id, (centre_ngrams,) = core.as_py(), ngram_sets(
                    pa.array([centre_text]), ngram
                )
            intersection_size = len(
                np.intersect1d(ngrams, centre_ngrams, assume_unique=True)
            )
            is_match.append(
                intersection_size
                / (len(ngrams) + len(centre_ngrams) - intersection_size)
                >= similarity
            )
        yield batch.select(CORE_MEMBER_SCHEMA.names).filter(is_match)

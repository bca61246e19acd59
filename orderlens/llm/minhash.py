"""Word n-gram sets, MinHash band hashes, and LSH parameter selection for a target recall."""

import hashlib
import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderlens.llm.tasks import Batches, slice_text_batches
from orderlens.llm.text_arrays import (
    GOLDEN_GAMMA,
    Texts,
    expand_counts,
    counts_to_offsets,
    phrase_hashes,
    mix64,
    split_words,
)

# Sized so that a text slice's n-grams stay in the CPU cache while its MinHash signatures are computed.
SLICE_BYTES = 1 << 19

SKETCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "digest": pa.binary(),
        "size": pa.int64(),
        "bands": pa.list_(pa.int64()),
    }
)


class Banding(NamedTuple):
    """LSH parameters. Two sets are a candidate pair if all ``rows`` MinHash values match in any of the ``bands``."""

    bands: int
    rows: int

    def recall(self, similarity: float | np.ndarray) -> float | np.ndarray:
        """Return the probability that two sets with this Jaccard similarity become a candidate pair."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def choose_banding(threshold: float, recall: float, max_hashes: int) -> Banding:
    """Return the banding with the lowest false positive rate that achieves ``recall`` at ``threshold``."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
    options = []
    for rows in range(1, max_hashes + 1):
        bands = (
            1
            if threshold == 1
            else math.ceil(math.log1p(-recall) / math.log1p(-(threshold**rows)))
        )
        if bands * rows > max_hashes:
            break
        options.append(Banding(bands, rows))
    if not options:
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )
    similarity_grid = np.linspace(0, threshold, 100)
    return min(options, key=lambda banding: banding.recall(similarity_grid).mean())


@dataclass(frozen=True)
class JaccardSettings:
    """Settings for near-duplicate detection.

    Documents match if their sets of ``ngram``-word shingles have a Jaccard similarity of at least ``threshold``.
    A pair at the threshold is found with probability ``recall`` (higher for more similar pairs), using up to
    ``max_hashes`` hash functions. ``block_ngrams`` limits memory per task and does not affect results.
    """

    ngram: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    block_ngrams: int = 500_000

    @property
    def banding(self) -> Banding:
        return choose_banding(self.threshold, self.recall, self.max_hashes)


def ngram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return each text's distinct lowercased word n-grams as sorted 64-bit hashes.

    A text with fewer than ``n`` words, including an empty one, produces a single n-gram of all its words.
    """
    words = split_words(Texts.of(pc.utf8_lower(texts)))
    counts = np.maximum(np.diff(words.offsets) - n + 1, 1)
    text_indices, positions = expand_counts(counts)
    starts = words.offsets[text_indices] + positions
    hashes = phrase_hashes(
        words, starts, np.minimum(starts + n, words.offsets[text_indices + 1])
    )
    offsets = counts_to_offsets(counts)
    for start, end in pairwise(offsets):
        hashes[start:end].sort()
    is_first_occurrence = np.ones(len(hashes), bool)
    is_first_occurrence[1:] = hashes[1:] != hashes[:-1]
    is_first_occurrence[offsets[:-1]] = True
    return [
        hashes[start:end][is_first_occurrence[start:end]]
        for start, end in pairwise(offsets)
    ]


def band_hashes(sets: list[np.ndarray], banding: Banding) -> np.ndarray:
    """Return one row per set with a signed 64-bit hash of each band. Each band uses different seeds."""
    seeds = mix64(
        np.arange(1, banding.bands * banding.rows + 1, dtype=np.uint64) * GOLDEN_GAMMA
    )
    ngram_hashes = np.concatenate(sets).astype(np.uint32)
    starts = counts_to_offsets(np.fromiter(map(len, sets), np.int64))[:-1]
    permuted = np.empty_like(ngram_hashes)
    signatures = np.empty((len(seeds), len(sets)), np.uint64)
    # The n-gram hashes are already pseudorandom, so multiplying by an odd number is a sufficient permutation.
    for index, multiplier in enumerate(seeds.astype(np.uint32) | 1):
        signatures[index] = np.minimum.reduceat(
            np.multiply(ngram_hashes, multiplier, out=permuted), starts
        )
    mixed_hashes = mix64(signatures + seeds[:, None]).reshape(
        banding.bands, banding.rows, len(sets)
    )
    return mixed_hashes.sum(axis=1).T.view(np.int64)


def sketch(ngram: int, banding: Banding, batches: Batches) -> Batches:
    """Compute the 128-bit digest, size and band hashes of each document's n-gram set."""
    for batch in slice_text_batches(batches, SLICE_BYTES):
        sets = ngram_sets(batch["text"], ngram)
        digests = [
            hashlib.blake2b(ngram_hashes, digest_size=16).digest()
            for ngram_hashes in sets
        ]
        offsets = np.arange(len(sets) + 1, dtype=np.int32) * banding.bands
        bands = pa.ListArray.from_arrays(offsets, band_hashes(sets, banding).ravel())
        yield pa.record_batch(
            [batch["doc_id"], digests, list(map(len, sets)), bands], SKETCH_SCHEMA
        )

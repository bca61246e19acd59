"""Flat NumPy representations of text batches, and the hash functions used by the deduplication operators."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Odd 64-bit constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Texts(NamedTuple):
    """Concatenated byte strings, where string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build from an Arrow string or binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int64)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(pa.binary())


class Words(NamedTuple):
    """Word boundaries and hashes for a batch of texts. Text ``i`` has the words ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, with the total size as the last element."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and its position within that group."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return group_idx, np.arange(len(group_idx)) - counts_to_offsets(counts)[group_idx]


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every input bit affects all output bits."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def powers(base: int, count: int) -> np.ndarray:
    """Return the first ``count`` powers of ``base`` modulo 2**64, starting with ``base**0``."""
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, out=factors)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def slice_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each slice of ``data``. Slices must be non-empty."""
    block_counts = (lengths + 7) >> 3
    slice_idx, block_idx = expand_counts(block_counts)
    remaining_bytes = lengths[slice_idx] - 8 * block_idx
    blocks = (
        sliding_uint64(data)[starts[slice_idx] + 8 * block_idx]
        & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    terms = mix64(blocks + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA)
    return np.add.reduceat(terms, counts_to_offsets(block_counts)[:-1])


def split_words(texts: Texts) -> Words:
    """Split every text on ASCII whitespace."""
    data, offsets = texts
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Words(
        starts,
        ends,
        slice_hashes(data, starts, ends - starts),
        np.searchsorted(starts, offsets),
    )


def phrase_hashes(
    words: Words, start: np.ndarray, end: np.ndarray, base: np.uint64 = GOLDEN_GAMMA
) -> np.ndarray:
    """Return a 64-bit hash of each word range ``[start, end)``, ignoring the whitespace between words."""
    count = len(words.hashes)
    prefix_sums = np.zeros(count + 1, np.uint64)
    np.cumsum(words.hashes * powers(base, count), out=prefix_sums[1:])
    return mix64(
        (prefix_sums[end] - prefix_sums[start])
        * powers(pow(int(base), -1, 2**64), count + 1)[start]
    )

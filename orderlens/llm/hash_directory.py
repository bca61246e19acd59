"""The directory of an extendible hash table (Fagin et al., "Extendible Hashing", 1979)."""

from dataclasses import dataclass, field

import numpy as np

from orderlens.llm.text_arrays import counts_to_offsets

# Caps the directory at about a million slots. Beyond that, buckets grow instead of splitting.
MAX_DEPTH = 20


@dataclass
class HashDirectory:
    """Maps a key's slot (its leading ``depth`` bits) to a bucket.

    Each bucket covers the range of keys with a given prefix. Its id is a 1 bit followed by that prefix, so
    bucket 1 covers every key, and bucket ``b`` splits into ``2 * b`` and ``2 * b + 1``.
    """

    slots: np.ndarray = field(default_factory=lambda: np.ones(1, np.int64))

    @property
    def depth(self) -> int:
        """The global depth: the number of key bits used to index the directory."""
        return len(self.slots).bit_length() - 1

    @property
    def buckets(self) -> list[int]:
        """The distinct bucket ids, in ascending order."""
        return np.unique(self.slots).tolist()

    def split(self, bucket: int) -> None:
        """Split a bucket in two, doubling the directory if the bucket had only one slot."""
        if _local_depth(bucket) == self.depth:
            self.slots = np.repeat(self.slots, 2)
        for child in (2 * bucket, 2 * bucket + 1):
            self.slots[slice(*_slot_range(child, self.depth))] = child

    def split_overfull(self, loads: np.ndarray, capacity: float) -> None:
        """Repeatedly split buckets whose load exceeds ``capacity``.

        ``loads`` holds the load of every key prefix of a fixed length. That length also limits the split depth,
        so a single hot key, which cannot be split, does not keep doubling the directory.
        """
        max_depth = len(loads).bit_length() - 1
        cumulative_loads = counts_to_offsets(loads)
        pending = self.buckets
        while pending:
            bucket = pending.pop()
            if _local_depth(bucket) < max_depth:
                start, end = _slot_range(bucket, max_depth)
                if cumulative_loads[end] - cumulative_loads[start] > capacity:
                    self.split(bucket)
                    pending += [2 * bucket, 2 * bucket + 1]


def _local_depth(bucket: int) -> int:
    return bucket.bit_length() - 1


def _slot_range(bucket: int, depth: int) -> tuple[int, int]:
    suffix_bits = depth - _local_depth(bucket)
    start = (bucket << suffix_bits) - (1 << depth)
    return start, start + (1 << suffix_bits)

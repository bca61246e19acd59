"""Exact deduplication with an extendible hash index on shared storage.

The index stores each distinct text once, in the Parquet partition of the bucket that its key maps to. Before an
insert, buckets that would overflow are split, doubling the directory as needed. Each bucket is then processed by
one task, which streams through its key range and resolves collisions by chaining and comparing the text bytes.
Matching hashes are never treated as proof that two texts are equal.

An insert appends a page to each affected bucket, containing the entries for the inserted texts. Existing entries
move only when their bucket splits. Bucket ids are never reused, so a page is live while its bucket is in the directory.

Duplicates are combined within each input batch, and their id lists are not shuffled to the bucket tasks. If a text
appears in so many batches that its duplicates alone would overflow a bucket, they are salted and pre-aggregated. Each
task then receives at most about sqrt(n) of these n duplicates, and no task receives the full list of document ids.
"""

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lower,
    max_by,
    monotonically_increasing_id,
    pmod,
    shiftright,
    size,
    sqrt,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from orderlens.llm.hash_directory import MAX_DEPTH, HashDirectory
from orderlens.llm.staging import Stage, scratch_tables, staged, write_table
from orderlens.llm.tables import select_texts_with_id
from orderlens.llm.tasks import (
    Batches,
    rows_to_batches,
    map_batches,
    slice_text_batches,
)
from orderlens.operators.joins import filter_by_ids, join_lookup_tables
from orderlens.session import (
    get_shared_folder,
    get_shuffle_partitions,
    create_local_table,
)
from orderlens.sources import storage
from orderlens.sources.versions import Versions

_KEY_BITS = 63
_MIN_BUCKET_BYTES = 1 << 20
_ENTRY_OVERHEAD_BYTES = 64
# Extra bits of depth for the load histogram, beyond what uniformly distributed keys would need.
_DEPTH_HEADROOM = 3

_ENTRY_FIELDS = {
    "key": pa.int64(),
    "sha256": pa.binary(),
    "content": pa.binary(),
    "keep_id": pa.int64(),
    "group_size": pa.int64(),
}
_INCOMING_SCHEMA = pa.schema(
    _ENTRY_FIELDS | {"load": pa.int64(), "doc_ids": pa.list_(pa.int64())}
)
_ENTRY_SCHEMA = pa.schema(
    _ENTRY_FIELDS
    | {"load": pa.int64(), "arrivals": pa.list_(pa.int64()), "bucket": pa.int64()}
)


@dataclass(slots=True)
class _Entry:
    """Index entry for a distinct text. ``arrivals`` holds the ids of the combined rows one insert merged into it."""

    key: int
    sha256: bytes
    content: bytes
    keep_id: int
    group_size: int
    load: int
    arrivals: list[int]
    bucket: int


@dataclass(frozen=True)
class TextIndex:
    """Persistent index of distinct texts in a shared ``folder``. Supports one writer at a time.

    Inserts commit only after all pages are written, so an interrupted insert leaves the index unchanged. Buckets
    split above ``bucket_bytes``, or earlier to provide one per shuffle partition. A key is the first ``key_bits`` bits
    of a text's SHA-256. ``key_bits`` affects only collision chain length, but must not change for a given folder.
    """

    spark: SparkSession
    folder: str
    bucket_bytes: int = 128 << 20
    key_bits: int = _KEY_BITS

    @property
    def _directories(self) -> Versions:
        return Versions(self.spark, f"{self.folder}/directories")

    @property
    def _pages(self) -> Versions:
        return Versions(self.spark, f"{self.folder}/pages")

    def directory(self) -> HashDirectory:
        """Load the current hash directory, which has at most ``2 ** MAX_DEPTH`` slots."""
        if (version := self._pages.current()) is None:
            return HashDirectory()
        slots = (
            self._directories.read("slot long, bucket long", version)
            .toArrow()
            .sort_by("slot")
        )
        return HashDirectory(slots["bucket"].to_numpy().copy())

    def entries(self) -> DataFrame | None:
        """Return the latest entry for each distinct text, or None before the first insert."""
        if (pages := self._read_pages()) is None:
            return None
        grouped_by_text = self._live(pages).groupBy(
            "key", "sha256", "content", "keep_id", "load", "bucket"
        )
        return grouped_by_text.agg(
            F.max("group_size").alias("group_size"),
            max_by("arrivals", "group_size").alias("arrivals"),
        )

    def insert(self, documents: DataFrame) -> DataFrame:
        """Insert documents and return their results in the same format as ``find_exact_duplicates``.

        A text that is already indexed retains its ``keep_id``, and ``group_size`` includes previously inserted rows.
        """
        with scratch_tables(self.spark) as stage:
            combined = map_batches(
                select_texts_with_id(documents),
                partial(_combine_batch_duplicates, self.key_bits),
                _INCOMING_SCHEMA,
            )
            incoming = stage(
                combined.withColumn("arrival", monotonically_increasing_id())
            )
            loads = incoming.select("key", "load")
            if (pages := self._read_pages()) is not None:
                loads = loads.union(self._live(pages).select("key", "load"))
            directory, capacity = self._grown_directory(loads)

            records = incoming.select(
                *_ENTRY_FIELDS, "load", array("arrival").alias("arrivals")
            )
            records, merged_ids = _preaggregate_skewed_texts(records, capacity, stage)
            if pages is not None:
                existing = self._affected_entries(
                    pages, incoming.select("key"), directory, stage
                )
                records = records.union(
                    existing.select(*_ENTRY_FIELDS, "load", array().cast("array<long>"))
                )
            new_pages = self._append_pages(records, directory)

            groups = new_pages.select(
                explode("arrivals").alias("arrival"), "keep_id", "group_size"
            )
            if merged_ids is not None:
                expanded_ids = explode(coalesce("arrivals", array("arrival")))
                groups = groups.join(merged_ids, "arrival", "left").select(
                    expanded_ids, "keep_id", "group_size"
                )
            members = incoming.join(
                groups.toDF("arrival", "first_id", "rows"), "arrival"
            )
            return staged(
                members.withColumn("doc_id", explode("doc_ids")).select(
                    "doc_id",
                    col("first_id").alias("keep_id"),
                    col("rows").alias("group_size"),
                    (col("doc_id") == col("first_id")).alias("kept"),
                    lower(F.hex("sha256")).alias("text_sha256"),
                )
            )

    def _read_pages(self) -> DataFrame | None:
        """Read the pages of all committed inserts, including stale pages of buckets that have since split."""
        committed_paths = [
            self._pages.path(version)
            for version in self._pages.numbers()
            if self._pages.is_complete(version)
        ]
        if not committed_paths:
            return None
        reader = self.spark.read.schema(from_arrow_schema(_ENTRY_SCHEMA)).option(
            "basePath", self._pages.folder
        )
        return reader.parquet(*committed_paths).select(*_ENTRY_SCHEMA.names)

    def _live(self, pages: DataFrame) -> DataFrame:
        buckets = create_local_table(
            self.spark, "bucket long", zip(self.directory().buckets)
        )
        return pages.join(broadcast(buckets), "bucket", "left_semi")

    def _grown_directory(self, loads: DataFrame) -> tuple[HashDirectory, float]:
        """Split buckets to fit ``loads`` (``key, load``), and return the new directory and the bucket capacity."""
        total_bytes = loads.agg(F.sum("load")).first()[0] or 0
        capacity = min(
            self.bucket_bytes,
            max(total_bytes / get_shuffle_partitions(self.spark), _MIN_BUCKET_BYTES),
        )
        depth = min(
            math.ceil(total_bytes / capacity).bit_length() + _DEPTH_HEADROOM, MAX_DEPTH
        )
        histogram = (
            loads.groupBy(_directory_slot(depth).alias("slot"))
            .agg(F.sum("load").alias("load"))
            .toArrow()
        )
        slot_loads = np.zeros(1 << depth, np.int64)
        slot_loads[histogram["slot"].to_numpy()] = histogram["load"].to_numpy()
        directory = self.directory()
        directory.split_overfull(slot_loads, capacity)
        return directory, capacity

    def _affected_entries(
        self,
        pages: DataFrame,
        keys: DataFrame,
        new_directory: HashDirectory,
        stage: Stage,
    ) -> DataFrame:
        """Return all existing entries of buckets being split, plus entries of other buckets that match ``keys``."""
        current = self.directory()
        affected_buckets = current.slots[
            keys.select(_directory_slot(current.depth))
            .distinct()
            .toArrow()[0]
            .to_numpy()
        ]
        actions = dict.fromkeys(affected_buckets.tolist(), "search")
        actions |= dict.fromkeys(
            set(current.buckets) - set(new_directory.buckets), "split"
        )
        # Dynamic partition pruning applies to the pages only if the other side of the join is a filtered table.
        bucket_actions = stage(
            create_local_table(
                self.spark, "bucket long, action string", actions.items()
            )
        )
        search_entries, split_entries = (
            pages.join(
                broadcast(bucket_actions.where(col("action") == action)),
                "bucket",
                "left_semi",
            )
            for action in ("search", "split")
        )
        return split_entries.union(
            filter_by_ids(search_entries, "key", keys, "left_semi")
        )

    def _append_pages(self, records: DataFrame, directory: HashDirectory) -> DataFrame:
        """Write the directory, then the bucket pages. Marking the pages complete commits both."""
        version = self._directories.next_number()
        table = pa.table(
            {"slot": np.arange(len(directory.slots)), "bucket": directory.slots}
        )
        slots = write_table(
            self.spark.createDataFrame(table).coalesce(1),
            self._directories.path(version),
        )
        bucketed = records.withColumn("slot", _directory_slot(directory.depth)).join(
            broadcast(slots), "slot"
        )
        partitioned = bucketed.select(*_ENTRY_SCHEMA.names).repartition(
            len(directory.buckets), "bucket"
        )
        # Within a key, sort existing entries first and then by id, because the merge keeps each text's first record.
        sorted_records = partitioned.sortWithinPartitions(
            "key", size("arrivals"), "keep_id"
        )
        new_pages = write_table(
            map_batches(sorted_records, _merge_sorted_records, _ENTRY_SCHEMA),
            self._pages.path(version),
            "bucket",
        )
        self._pages.mark_complete(version)
        return new_pages


def find_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Group texts that are identical after collapsing each run of ASCII whitespace to a single space.

    For every row, returns ``doc_id``, ``keep_id`` (the lowest id in its group), ``group_size``, a ``kept`` flag
    and the ``text_sha256`` of the normalised text. Null and empty texts are equal. Repeated rows are each counted
    and all get the same result. Rows with a null id are excluded, and empty input produces empty output. The
    index is temporary; use ``TextIndex`` to persist it for incremental deduplication.
    """
    spark = documents.sparkSession
    with storage.scratch_folder(spark, get_shared_folder(spark)) as folder:
        return TextIndex(spark, folder).insert(documents)


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Keep one unchanged row per text, with the lowest id, even if that id repeats. Rows with a null id are kept."""
    kept_counts = (
        find_exact_duplicates(documents)
        .groupBy("doc_id")
        .agg(count_if("kept").alias("kept_rows"))
    )
    duplicate_ids = staged(kept_counts.where("kept_rows != 1"))
    unique_docs = filter_by_ids(
        documents, "doc_id", duplicate_ids.select("doc_id"), "left_anti"
    )
    repeated_ids = duplicate_ids.where("kept_rows > 1")
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_docs = filter_by_ids(
        documents, "doc_id", repeated_ids.select("doc_id"), "left_semi"
    )
    return unique_docs.unionByName(repeated_docs.dropDuplicates(["doc_id"]))


def _directory_slot(depth: int) -> Column:
    return shiftright("key", _KEY_BITS - depth)


def _preaggregate_skewed_texts(
    records: DataFrame, capacity: float, stage: Stage
) -> tuple[DataFrame, DataFrame | None]:
    """Salt hot keys whose duplicates exceed ``capacity`` bytes, and pre-aggregate to one record per text and salt.

    Returns the resulting records and a mapping from each merged record's ``arrival`` to its original ``arrivals``,
    or None for the mapping if there are no hot keys.
    """
    duplicate_bytes = F.sum("load") - F.max("load")
    num_salts = floor(sqrt(count("*")))
    key_stats = records.groupBy("key").agg(
        duplicate_bytes.alias("surplus"), num_salts.alias("helpers")
    )
    hot_keys = stage(key_stats.where(col("surplus") > capacity).drop("surplus"))
    if hot_keys.isEmpty():
        return records, None
    salted = join_lookup_tables(records, {"key": hot_keys}).withColumn(
        "bucket", pmod(xxhash64("arrivals"), "helpers")
    )
    sorted_records = (
        salted.select(*_ENTRY_SCHEMA.names)
        .repartition("key", "bucket")
        .sortWithinPartitions("key", "keep_id")
    )
    merged = stage(
        map_batches(sorted_records, _merge_sorted_records, _ENTRY_SCHEMA)
    ).withColumn("arrival", col("arrivals")[0])
    preaggregated = merged.withColumn("arrivals", array("arrival")).select(
        *records.columns
    )
    return preaggregated.unionByName(
        join_lookup_tables(records, {"key": hot_keys}, "left_anti")
    ), merged.select("arrival", "arrivals")


def _normalize_whitespace(text: bytes) -> bytes:
    # The sentinel dots stop split() from stripping leading and trailing whitespace.
    return b" ".join((b"." + text + b".").split())[1:-1]


def _combine_batch_duplicates(key_bits: int, batches: Batches) -> Batches:
    """Aggregate each batch to one row per distinct text, with the list of its document ids."""

    def generate_rows() -> Iterator[tuple]:
        for batch in slice_text_batches(batches):
            ids_by_text = defaultdict(list)
            for doc_id, text in zip(
                batch["doc_id"].to_pylist(),
                batch["text"].cast(pa.large_binary()).to_pylist(),
            ):
                ids_by_text[_normalize_whitespace(text)].append(doc_id)
            for content, doc_ids in ids_by_text.items():
                sha256 = hashlib.sha256(content).digest()
                key = (
                    int.from_bytes(sha256[:8])
                    >> (64 - key_bits)
                    << (_KEY_BITS - key_bits)
                )
                yield key, sha256, content, min(doc_ids), len(doc_ids), len(
                    content
                ) + _ENTRY_OVERHEAD_BYTES, doc_ids

    return rows_to_batches(generate_rows(), _INCOMING_SCHEMA, _content_size)


def _merge_sorted_records(batches: Batches) -> Batches:
    """Merge a partition's records into one entry per distinct text. The input must be sorted by key."""

    def generate_rows() -> Iterator[tuple]:
        records = (
            _Entry(**record) for batch in batches for record in batch.to_pylist()
        )
        for _, key_records in groupby(records, attrgetter("key")):
            collision_chain: list[_Entry] = []
            for record in key_records:
                entry = next(
                    (
                        entry
                        for entry in collision_chain
                        if entry.content == record.content
                    ),
                    None,
                )
                if entry is None:
                    collision_chain.append(record)
                elif record.arrivals:
                    entry.group_size += record.group_size
                    entry.arrivals += record.arrivals
                else:
                    entry.group_size = max(entry.group_size, record.group_size)
            yield from map(attrgetter(*_ENTRY_SCHEMA.names), collision_chain)

    return rows_to_batches(generate_rows(), _ENTRY_SCHEMA, _content_size)


def _content_size(row: tuple) -> int:
    _, _, content, *_ = row
    return len(content)

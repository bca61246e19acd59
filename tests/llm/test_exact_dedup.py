import hashlib
import random
import re
from collections import defaultdict
from pathlib import Path
from unittest import mock

import numpy as np
import pytest

from orderlens.llm import exact_dedup, queries, queries_sql
from orderlens.llm.exact_dedup import TextIndex
from orderlens.llm.hash_directory import HashDirectory
from tests.llm.support import make_corpus, random_text, run_sql
from tests.support import assert_same_rows, collect_rows


def _brute_force(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]+", " ", text or "")].append(doc_id)
    return [
        (
            doc_id,
            min(ids),
            len(ids),
            doc_id == min(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    ]


def _rows() -> list[tuple]:
    long_text = random_text(1, 200_000)
    edge_cases = [
        None,
        "",
        " ",
        "\t\n",
        "a b",
        "a \v\f\r b",
        " a b",
        "a b ",
        "A b",
        "a\u00a0b",
        "a\x1cb",
    ]
    texts = [
        *edge_cases,
        long_text,
        long_text,
        long_text + ".",
        *["a hot text"] * 300,
        *(random_text(seed % 400, 10) for seed in range(600)),
    ]
    rows = list(zip(random.Random(8).sample(range(-100, 2000), len(texts)), texts))
    return [*rows, rows[8]]


@pytest.mark.parametrize("key_bits", [63, 2])
def test_groups_match_brute_force_despite_hash_collisions(spark, tmp_path, key_bits):
    index = TextIndex(spark, str(tmp_path), bucket_bytes=200_000, key_bits=key_bits)
    assert_same_rows(
        collect_rows(index.insert(make_corpus(spark, [*_rows(), (None, "a b")]))),
        _brute_force(_rows()),
    )


def test_persisted_index_grows_and_keeps_first_seen_documents(spark, tmp_path):
    TextIndex(spark, str(tmp_path), 5_000).insert(
        make_corpus(spark, [(900, "old text")])
    )
    index = TextIndex(spark, str(tmp_path), 5_000)
    assert index.directory().depth == 0

    result = index.insert(
        make_corpus(
            spark,
            [
                (1, "old  text"),
                *((seed, random_text(seed, 10)) for seed in range(2, 300)),
            ],
        )
    )
    assert collect_rows(
        result.filter("NOT kept"), "doc_id", "keep_id", "group_size"
    ) == [(1, 900, 2)]
    directory = index.directory()
    entries = collect_rows(index.entries(), "key", "bucket", "load")
    assert len(entries) == 299 and all(
        directory.slots[key >> 63 - directory.depth] == entry_bucket
        for key, entry_bucket, _ in entries
    )
    assert all(
        sum(load for _, entry_bucket, load in entries if entry_bucket == bucket)
        <= 5_000
        for bucket in directory.buckets
    )
    assert len(list(Path(tmp_path).glob("pages/version=1/bucket=*"))) == len(
        directory.buckets
    )


def test_inserts_write_incrementally_and_bucket_splits_preserve_counts(spark, tmp_path):
    index = TextIndex(spark, str(tmp_path), 20_000)
    index.insert(
        make_corpus(spark, [(seed, random_text(seed, 10)) for seed in range(200)])
    )
    for version in (1, 2):
        result = index.insert(
            make_corpus(
                spark,
                [(-version, random_text(7, 10)), (-10 * version, f"new {version}")],
            )
        )
        assert collect_rows(result.filter("NOT kept"), "keep_id", "group_size") == [
            (7, 1 + version)
        ]
        assert spark.read.parquet(f"{tmp_path}/pages/version={version}").count() == 2

    buckets_before_split = index.directory().buckets
    result = index.insert(
        make_corpus(
            spark,
            [
                (-3, random_text(7, 10)),
                *((seed, random_text(seed, 10)) for seed in range(200, 600)),
            ],
        )
    )
    assert set(buckets_before_split).isdisjoint(index.directory().buckets)
    assert collect_rows(result.filter("NOT kept"), "keep_id", "group_size") == [(7, 4)]
    assert sorted(collect_rows(index.entries(), "group_size")) == [(1,)] * 601 + [(4,)]


def test_failed_insert_leaves_index_unchanged(spark, tmp_path, configure):
    index = TextIndex(spark, str(tmp_path), 5_000)
    index.insert(make_corpus(spark, [(9, "old")]))
    configure("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    with mock.patch(
        "orderlens.sources.storage.write_text", side_effect=OSError
    ), pytest.raises(OSError):
        index.insert(
            make_corpus(
                spark,
                [
                    (1, "old"),
                    (2, "lost"),
                    *((seed, random_text(seed, 10)) for seed in range(10, 110)),
                ],
            )
        )
    assert index.directory().depth == 0
    result = index.insert(make_corpus(spark, [(3, "old"), (4, "lost")]))
    assert_same_rows(
        collect_rows(result, "doc_id", "keep_id", "group_size"), [(3, 9, 2), (4, 4, 1)]
    )
    assert index.entries().count() == 2


def test_hot_text_is_preaggregated_before_reaching_its_bucket(
    spark, tmp_path, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (doc_id, random_text(doc_id if doc_id % 3 == 0 else -1, 20))
        for doc_id in range(1200)
    ]
    index = TextIndex(spark, str(tmp_path), bucket_bytes=30_000)
    assert_same_rows(
        collect_rows(index.insert(make_corpus(spark, rows))), _brute_force(rows)
    )
    # The hot text appears in nearly all of the 400 Arrow batches.
    assert (
        1
        < max(
            len(arrivals) for (arrivals,) in collect_rows(index.entries(), "arrivals")
        )
        <= 20
    )


def test_only_overfull_buckets_split_and_hot_key_stops_directory_doubling():
    directory = HashDirectory()
    directory.split_overfull(np.array([1, 1, 1, 1, 1, 1, 0, 99]), capacity=5)
    assert directory.slots.tolist() == [0b10] * 4 + [0b110] * 2 + [0b1110, 0b1111]
    directory.split(0b10)
    assert directory.depth == 3 and directory.slots[:4].tolist() == [
        0b100,
        0b100,
        0b101,
        0b101,
    ]


def test_drop_exact_duplicates_keeps_one_row_per_text(spark):
    documents = make_corpus(
        spark, [(3, "a b"), (2, "a  b"), (2, "a  b"), (4, None), (5, ""), (None, "a b")]
    )
    deduplicated = exact_dedup.drop_exact_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert_same_rows(
        collect_rows(deduplicated, "doc_id", "text"),
        [(2, "a  b"), (4, None), (None, "a b")],
    )


def test_no_documents(spark):
    assert exact_dedup.find_exact_duplicates(make_corpus(spark, [])).count() == 0


def test_report_matches_reference_sql_on_sample_tables(spark, sample_tables):
    expected = run_sql(queries_sql.EXACT_DUPLICATES, sample_tables)
    assert_same_rows(
        collect_rows(queries.exact_duplicates(spark, sample_tables)), expected
    )

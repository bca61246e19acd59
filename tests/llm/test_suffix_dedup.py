import hashlib
import random
import re

import numpy as np
import pytest

from orderlens.llm import queries, suffix_dedup
from orderlens.llm.suffix_dedup import remove_repeated_substrings
from orderlens.llm.suffix_sort import sort_suffixes
from orderlens.llm.text_arrays import GOLDEN_GAMMA
from tests.llm.support import make_corpus, random_text, run_sql
from tests.support import assert_same_rows, collect_rows


def _brute_force(rows: list[tuple], window_size: int) -> dict[int, tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(dict(rows).items()):
        data = (text or "").encode()
        windows = [
            data[start : start + window_size]
            for start in range(len(data) - window_size + 1)
        ]
        duplicate_mask = bytearray(len(data))
        for start, substring in enumerate(windows):
            if substring in seen:
                duplicate_mask[start : start + window_size] = b"\1" * window_size
        seen.update(windows)
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id] = (
            len(data),
            retained_bytes,
            [match.span() for match in re.finditer(b"\1+", duplicate_mask)],
        )
    return results


def _rows() -> list[tuple]:
    rng = random.Random(3)
    source = random_text(1, 400)
    long_text = random_text(2, 60_000)
    excerpts = [
        source[(start := rng.randrange(2000)) : start + rng.randrange(40, 120)]
        for _ in range(80)
    ]
    texts_with_excerpts = [
        f"{random_text(seed, 9)}|{excerpt}|{random_text(-seed, 5)}"
        for seed, excerpt in enumerate(excerpts, 10)
    ]
    boilerplate_texts = [
        f"{random_text(seed, 4, 3)} a line that very many documents have in common {seed % 7}"
        for seed in range(120)
    ]
    binary_texts = ["".join(rng.choices("ab", [9, 1], k=300)) for _ in range(20)]
    boundary_cases = [
        long_text[100:149],
        long_text[200:250],
        long_text[300:330],
        long_text[330:360],
        random_text(7, 20) * 3,
    ]
    edge_cases = [
        None,
        "",
        "a" * 3000,
        "b" + "a" * 700,
        "xy" * 400,
        "yx" * 30,
        "é" * 30 + "è",
        "é" * 30 + "ê",
        long_text,
        long_text[9:],
    ]
    texts = [
        source,
        *texts_with_excerpts,
        *boilerplate_texts,
        *binary_texts,
        *boundary_cases,
        *edge_cases,
    ]
    rows = list(zip(rng.sample(range(-100, 2**40, 2**20), len(texts)), texts))
    return [*rows, rows[3], rows[0]]


@pytest.mark.parametrize(
    ("window", "frequent", "partitions"), [(50, 20_000, 5), (50, 10, 1), (17, 3, 8)]
)
def test_deduplication_matches_brute_force(
    spark, monkeypatch, window, frequent, partitions
):
    monkeypatch.setattr(suffix_dedup, "_MIN_SHARD_BYTES", 1)
    monkeypatch.setattr(suffix_dedup, "_SINGLE_WINDOWS_AT_ONCE", 1000)
    documents = make_corpus(spark, [*_rows(), (None, "a" * 60)], partitions)
    actual = collect_rows(remove_repeated_substrings(documents, window, frequent))
    expected = _brute_force(_rows(), window) | {None: (60, b"a" * 60, [])}
    assert len(actual) == len(_rows()) + 1
    for doc_id, n_bytes, retained_bytes, removed_spans in actual:
        assert (n_bytes, retained_bytes, list(map(tuple, removed_spans))) == expected[
            doc_id
        ]


def _suffixes(depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(depth)
    data = rng.choice(np.array([0, 97, 255], np.uint8), 3000, p=[0.05, 0.9, 0.05])
    positions = rng.permutation(len(data) - depth + 1)
    return data, positions, rng.geometric(0.3, len(positions))


@pytest.mark.parametrize("bases", [(GOLDEN_GAMMA,), (1, GOLDEN_GAMMA)])
@pytest.mark.parametrize("depth", [1, 16, 50])
def test_sorts_suffixes_lexicographically_despite_hash_collisions(depth, bases):
    data, positions, buckets = _suffixes(depth)
    order, is_duplicate = sort_suffixes(data, positions, buckets, depth, bases)
    keys = [
        (buckets[index], data[positions[index] :][:depth].tobytes()) for index in order
    ]
    assert sorted(order) == list(range(len(positions))) and keys == sorted(keys)
    assert is_duplicate.tolist() == [False, *(a == b for a, b in zip(keys, keys[1:]))]


def test_raises_when_hash_collision_breaks_sort_order():
    # With base 1, all permutations of a string collide.
    with pytest.raises(ArithmeticError):
        sort_suffixes(*_suffixes(50), 50, bases=[1])


@pytest.mark.parametrize("rows", [[], [(1, "short")], [(1, random_text(1, 50))]])
def test_preserves_text_without_duplicates(spark, rows):
    assert collect_rows(
        remove_repeated_substrings(make_corpus(spark, rows)), "kept"
    ) == [(text.encode(),) for _, text in rows]


def test_report_matches_brute_force_on_sample_tables(spark, sample_tables):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (size, retained_bytes, spans) in _brute_force(
            run_sql("SELECT doc_id, text FROM documents", sample_tables), 50
        ).items()
    ]
    assert_same_rows(
        collect_rows(queries.repeated_substrings(spark, sample_tables)), expected
    )

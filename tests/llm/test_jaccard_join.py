import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from orderlens.llm import jaccard_join, minhash, queries
from orderlens.llm.minhash import JaccardSettings
from orderlens.llm.staging import staged
from tests.llm.support import make_corpus, reference_components, random_text, run_sql
from tests.support import assert_same_rows, collect_rows


def _ngrams(text: str | None) -> frozenset:
    words = (text or "").lower().encode().split()
    return frozenset(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def _jaccard_similarity(a: frozenset, b: frozenset) -> float:
    intersection_size = len(a & b)
    return intersection_size / (len(a) + len(b) - intersection_size)


def _brute_force(rows: list[tuple]) -> list[tuple]:
    ngram_sets = [_ngrams(text) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if _jaccard_similarity(ngram_sets[a], ngram_sets[b]) >= 0.8
    ]
    classes = reference_components(
        [doc_id for doc_id, _ in rows], [(rows[a][0], rows[b][0]) for a, b in edges]
    )
    degrees = np.bincount(np.ravel(edges), minlength=len(rows)).tolist()
    return [
        (doc_id, classes[doc_id], degree) for (doc_id, _), degree in zip(rows, degrees)
    ]


def _apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def _rows() -> list[tuple]:
    variants = [
        _apply_random_edits(random_text(1, 150), seed, seed % 4) for seed in range(90)
    ]
    words = random_text(2, 200).split()
    sliding_windows = [
        " ".join(words[start : start + 100]) for start in range(0, 40, 8)
    ]
    at_threshold = [
        " ".join(random_text(3, 14).split()[:count]) for count in (11, 12, 14)
    ]
    long_text = random_text(4, 150_000)
    edge_cases = [
        None,
        "",
        " \n",
        "Two words",
        "two \t WORDS",
        "two other",
        "ÉTÉ " * 9,
        "été " * 5,
        long_text,
        long_text + " more",
    ]
    texts = [
        *variants,
        *sliding_windows,
        *at_threshold,
        *edge_cases,
        *(random_text(seed, 40) for seed in range(10, 40)),
    ]
    rows = list(
        zip(random.Random(5).sample(range(-50, 2**40, 2**20), len(texts)), texts)
    )
    return [*rows, rows[1]]


@pytest.mark.parametrize("block_ngrams", [500_000, 6_000])
def test_classes_and_link_counts_match_brute_force_across_block_sizes(
    spark, block_ngrams
):
    documents = make_corpus(spark, [*_rows(), (None, random_text(1, 150))])
    classes = jaccard_join.near_duplicate_classes(
        documents, JaccardSettings(block_ngrams=block_ngrams)
    )
    assert_same_rows(collect_rows(classes), _brute_force(_rows()))


def test_join_returns_each_similar_pair_of_distinct_sets_once(spark, without_broadcast):
    canonical_ids = {
        _ngrams(text): doc_id
        for doc_id, text in sorted(_rows(), key=lambda row: -row[0])
    }
    similarities = (
        (*sorted((canonical_ids[a], canonical_ids[b])), _jaccard_similarity(a, b))
        for a, b in combinations(canonical_ids, 2)
    )
    pairs, membership = jaccard_join.jaccard_join(
        make_corpus(spark, _rows()), JaccardSettings(block_ngrams=10_000)
    )
    assert_same_rows(
        collect_rows(pairs), [pair for pair in similarities if pair[2] >= 0.8]
    )
    assert_same_rows(
        collect_rows(membership),
        [(doc_id, canonical_ids[_ngrams(text)]) for doc_id, text in _rows()],
    )


def test_deduplication_keeps_min_id_and_null_id_rows(spark):
    text = random_text(1, 100)
    documents = make_corpus(
        spark, [(2, text), (1, text + " tail"), (None, text), (3, random_text(2, 100))]
    )
    deduplicated = jaccard_join.drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns and set(
        collect_rows(deduplicated, "doc_id")
    ) == {(1,), (3,), (None,)}


def test_deduplication_with_wide_cores_matches_brute_force_classes(spark):
    deduplicated = jaccard_join.drop_near_duplicates(
        make_corpus(spark, _rows()), JaccardSettings(block_ngrams=6_000)
    )
    expected = [
        (doc_id,) for doc_id, class_id, _ in _brute_force(_rows()) if doc_id == class_id
    ]
    assert_same_rows(collect_rows(deduplicated, "doc_id"), expected)


def test_links_large_near_duplicate_group_without_tiles(spark):
    documents = make_corpus(
        spark,
        [(doc_id, f"{random_text(1, 100)} number{doc_id}") for doc_id in range(5000)],
    )
    assert set(
        collect_rows(
            jaccard_join.near_duplicate_classes(documents), "class_id", "n_links"
        )
    ) == {(0, 4999)}
    tiles = jaccard_join._plan_join(documents, JaccardSettings(), 0.9, staged).tiles
    assert tiles.count() == 0


def test_banding_meets_target_recall_within_hash_budget():
    for threshold, recall, max_hashes in [
        (0.8, 0.9999, 192),
        (0.5, 0.9, 64),
        (1.0, 0.99, 16),
    ]:
        banding = minhash.choose_banding(threshold, recall, max_hashes)
        assert (
            banding.recall(threshold) >= recall
            and banding.bands * banding.rows <= max_hashes
        )
    with pytest.raises(ValueError, match="cannot reach"):
        minhash.choose_banding(0.1, 0.9999, 16)


def test_band_collision_rate_matches_theoretical_probability():
    texts = [
        " ".join(random_text(seed, 104).split()[:count])
        for seed in range(1500)
        for count in (84, 104)
    ]
    banding = JaccardSettings().banding
    bands = minhash.band_hashes(minhash.ngram_sets(pa.array(texts), 5), banding)
    collisions = bands[0::2] == bands[1::2]
    probability = 0.8**banding.rows
    assert collisions.mean() == pytest.approx(probability, abs=0.01)
    assert collisions.sum(axis=1).var() == pytest.approx(
        banding.bands * probability * (1 - probability), rel=0.15
    )


def test_handles_empty_corpus(spark):
    assert jaccard_join.near_duplicate_classes(make_corpus(spark, [])).count() == 0


def test_report_matches_brute_force_on_sample_tables(spark, sample_tables):
    expected = _brute_force(
        run_sql("SELECT doc_id, text FROM documents", sample_tables)
    )
    assert_same_rows(
        collect_rows(queries.near_duplicates(spark, sample_tables)), expected
    )

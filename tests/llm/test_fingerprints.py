import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import explode, lit, sequence, xxhash64

from orderlens.llm.fingerprints import (
    fingerprint_documents,
    estimate_similarity,
    term_weights,
    weighted_fingerprints,
)
from orderlens.session import create_local_table
from tests.llm.support import make_corpus, random_text
from tests.support import physical_plan, collect_rows


def _decode_samples(fingerprint: str) -> list[int]:
    """Decode a fingerprint into ordered samples. Each block of 16 hex digits stores its samples in reverse."""
    return [
        int(digits, 16)
        for block in re.findall(".{16}", fingerprint)
        for digits in re.findall("....", block)[::-1]
    ]


def test_samples_match_published_algorithm(spark):
    weights = np.random.default_rng(1).lognormal(0, 2, 300)
    rows = [
        (1, term, weight, weights.sum()) for term, weight in enumerate(weights.tolist())
    ]
    terms = create_local_table(
        spark, "doc_id long, term long, weight double, total_weight double", rows
    )
    (fingerprint,) = weighted_fingerprints(terms).select("fingerprint").first()

    seed = xxhash64("term", "k")
    draws = terms.withColumn("k", explode(sequence(lit(0), lit(63)))).orderBy(
        "k", "term"
    )
    bits = (
        np.array(collect_rows(draws.select(seed, xxhash64(seed))))
        .view(np.uint64)
        .T.reshape(2, 64, -1)
    )
    (u1, u3), (u2, u4) = ((bits >> 32) + 0.5) / 2**32, (
        (bits & 0xFFFFFFFF) + 0.5
    ) / 2**32
    r, c = -np.log(u1 * u2), -np.log(u3 * u4)
    beta = -np.log(u1) / r
    t = np.floor(np.log(weights) / r + beta)
    sampled_terms = (c / (np.exp(r * (t - beta)) * np.exp(r))).argmin(axis=1).tolist()
    samples = create_local_table(
        spark,
        "term long, t long, k int",
        [(term, int(t[k, term]), k) for k, term in enumerate(sampled_terms)],
    )
    assert _decode_samples(fingerprint) == [
        value & 0xFFFF for (value,) in collect_rows(samples.select(xxhash64("*")))
    ]


def test_collision_rate_approximates_generalised_jaccard_similarity(spark):
    pairs = [
        ("a " * 10, "a " * 30),
        ("a a a b", "a b b b"),
        (random_text(1, 300, 40), random_text(2, 200, 40)),
        (random_text(3, 500), random_text(3, 450) + " " + random_text(4, 50)),
        (random_text(5, 50), random_text(6, 50)),
    ]
    rows = list(enumerate(text for pair in pairs for text in pair))
    fingerprints = dict(
        collect_rows(fingerprint_documents(make_corpus(spark, rows), samples=256))
    )
    fingerprint_pairs = create_local_table(
        spark,
        "a string, b string",
        [(fingerprints[n], fingerprints[n + 1]) for n in range(0, len(rows), 2)],
    )
    for pair, (estimate,) in zip(
        pairs, collect_rows(fingerprint_pairs.select(estimate_similarity("a", "b")))
    ):
        a, b = (Counter(text.split()) for text in pair)
        exact = (a & b).total() / (a | b).total()
        assert estimate == pytest.approx(
            exact, abs=3 * (exact * (1 - exact) / 256) ** 0.5 + 0.004
        )


def test_counts_terms_without_shuffle(spark):
    terms = term_weights(
        create_local_table(
            spark, "doc_id long, text string", [(1, "Été, été; b ÉTÉ b7")]
        )
    )
    assert sorted(collect_rows(terms, "weight", "total_weight")) == [
        (1, 5),
        (1, 5),
        (3, 5),
    ]
    assert "Exchange" not in physical_plan(terms)


def test_handles_edge_case_rows(spark):
    long_text = random_text(1, 200_000)
    rows = [(1, None), (2, ""), (3, "?!"), (4, "b A a"), (4, "b A a"), (None, "a b a")]
    rows += [(5, long_text), (6, long_text + " z" * 10**5)]
    result = fingerprint_documents(make_corpus(spark, rows))
    fingerprints = dict(actual := collect_rows(result))
    assert len(actual) == 7 and all(
        re.fullmatch("[0-9a-f]{256}", value) for value in fingerprints.values()
    )
    assert (
        fingerprints[1]
        == fingerprints[2]
        == fingerprints[3]
        != fingerprints[4]
        == fingerprints[None]
        and fingerprints[5] != fingerprints[6]
    )
    assert not re.search("Python|Arrow", physical_plan(result))
    assert fingerprint_documents(make_corpus(spark, [])).count() == 0

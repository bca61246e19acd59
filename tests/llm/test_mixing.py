import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from orderlens.llm import mixing, queries, queries_sql
from orderlens.session import create_local_table
from tests.llm.support import make_corpus, random_text, run_sql
from tests.support import assert_same_rows, physical_plan, collect_rows

BUDGETS = (0.2, 1.0, 2.5, 5.0)


def _expected_targets(sizes: dict, weights: dict, budget: float) -> dict:
    """Allocate the budget by weight, redistributing the excess until no source exceeds its cap."""
    capped = {}
    while uncapped := {
        source: weight for source, weight in weights.items() if source not in capped
    }:
        scale = (budget * sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped.values()
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source, weight in uncapped.items()
            if scale * weight > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped
    return capped


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(2)
    sources = (
        ["hot"] * 20_000 + ["Z"] * 300 + ["", "é"] * 900 + [None] * 4000 + ["tiny"] * 2
    )
    rows = [
        (index, "w " * rng.randrange(1, 30), "en", source)
        for index, source in enumerate(sources)
    ]
    edge_cases = [
        (-1, None, None, "blank"),
        (-2, " \t", "en", "blank"),
        (-3, random_text(1, 100_000), "en", "long"),
    ]
    return make_corpus(
        spark, [*rows, *edge_cases, rows[0], (None, "no\u00a0break here", "en", "hot")]
    )


@pytest.fixture(scope="module")
def sizes(documents):
    return mixing.document_sizes(documents)


@pytest.fixture(scope="module")
def plan(sizes):
    return mixing.plan_mix(sizes, mixing.cyclic_weights(sizes), BUDGETS)


@pytest.mark.parametrize("budget", BUDGETS)
def test_samples_hash_ordered_prefix_closest_to_each_source_target(sizes, plan, budget):
    sort_key = shiftrightunsigned(xxhash64(lit(0), "doc_id"), 1)
    rows_by_source = defaultdict(list)
    for row in mixing.with_copies(sizes, plan, budget).orderBy(sort_key).collect():
        rows_by_source[row.source].append(row)
    totals = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    weights = dict(
        zip(
            ["", "Z", "blank", "hot", "long", "tiny", "é", None],
            [1, 2, 3, 1, 2, 3, 1, 2],
        )
    )

    for source, target in _expected_targets(totals, weights, budget).items():
        rows = rows_by_source[source]
        assert (rows[0].source_size, rows[0].target) == (
            totals[source],
            pytest.approx(target),
        )
        copies = [row.copies for row in rows]
        assert copies == sorted(copies, reverse=True) and copies[0] <= min(
            3, copies[-1] + 1
        )
        cumulative_size, min_error = 0, target
        for row in rows * 3:
            cumulative_size += row.size
            min_error = min(min_error, abs(cumulative_size - target))
        assert abs(
            sum(row.size * row.copies for row in rows) - target
        ) == pytest.approx(min_error, abs=1e-6)


def test_smaller_mix_is_subset_of_larger_mix_and_preserves_columns(documents, plan):
    small_mix, large_mix = (
        mixing.apply_mix(documents, plan, budget) for budget in BUDGETS[:2]
    )
    assert small_mix.columns == documents.columns
    assert Counter(collect_rows(small_mix, "doc_id", "copies")) < Counter(
        collect_rows(large_mix, "doc_id", "copies")
    )
    assert "Sort" not in physical_plan(small_mix) and "Python" not in physical_plan(
        small_mix
    )


def test_source_without_weight_gets_zero_copies(spark, without_broadcast):
    sizes = create_local_table(
        spark,
        "doc_id long, source string, size long",
        [(1, "a", 10), (2, "b", 10), (3, "a", None)],
    )
    plan = mixing.plan_mix(
        sizes,
        create_local_table(
            spark, "source string, weight double", [("a", 0.3), ("c", 1.0)]
        ),
    )
    assert dict(collect_rows(mixing.with_copies(sizes, plan), "doc_id", "copies")) == {
        1: 2,
        2: 0,
        3: 2,
    }


def test_handles_empty_corpus(spark):
    sizes = mixing.document_sizes(make_corpus(spark, []))
    assert (
        mixing.with_copies(
            sizes, mixing.plan_mix(sizes, mixing.cyclic_weights(sizes))
        ).count()
        == 0
    )


def test_report_is_deterministic_on_sample_tables(spark, sample_tables, configure):
    report = queries.source_mix(spark, sample_tables)
    expected = run_sql(queries_sql.DOCUMENT_AND_SOURCE_SIZES, sample_tables)
    assert_same_rows(collect_rows(report, "doc_id", "size", "source_size"), expected)
    for _, error, max_size in (
        report.groupBy("source")
        .agg(F.sum("taken") - F.max("target"), F.max("size"))
        .collect()
    ):
        assert abs(error) <= max_size / 2
    configure("spark.sql.shuffle.partitions", "3")
    assert_same_rows(
        collect_rows(queries.source_mix(spark, sample_tables)), collect_rows(report)
    )

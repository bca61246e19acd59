from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, xxhash64, year

from orderlens.operators import sampling
from orderlens.plans import delay
from orderlens.session import create_local_table
from orderlens.sources.tables import read_facts
from tests.support import collect_rows


def _make_labeled_rows(spark, *class_sizes: int):
    """Build a DataFrame with the given class sizes and unique keys beyond the exact integer range of a double."""
    rows = [
        (2**60 + 7 * n + label, label)
        for label, size in enumerate(class_sizes)
        for n in range(size)
    ]
    return create_local_table(spark, "row_id long, label int", rows)


def test_stratified_split_matches_full_sort_by_hash(spark):
    df = _make_labeled_rows(spark, 60_003, 80, 3, 2, 1)
    split_df = sampling.stratified_split(df, "label")
    assert dict(
        collect_rows(split_df.filter("split = 'test'").groupBy("label").count())
    ) == {0: 12_001, 1: 16, 2: 1}

    class_window = Window.partitionBy("label")
    row_number = F.row_number().over(
        class_window.orderBy(xxhash64(lit(sampling.SEED), "row_id"))
    )
    comparison_df = split_df.withColumn(
        "drawn", row_number <= F.round(count("*").over(class_window) / 5)
    )
    assert comparison_df.filter("drawn != (split = 'test')").isEmpty()


def test_split_depends_on_seed_but_not_on_partitioning(spark):
    df = _make_labeled_rows(spark, 400, 100)
    baseline = sorted(collect_rows(sampling.stratified_split(df, "label")))
    assert (
        sorted(collect_rows(sampling.stratified_split(df.repartition(3), "label")))
        == baseline
    )
    assert (
        sorted(collect_rows(sampling.stratified_split(df, "label", seed=1))) != baseline
    )


def test_split_is_independent_of_order_year(spark, sample_tables):
    split_df = delay.stratified_split(spark, sample_tables).join(
        read_facts(spark, sample_tables), "row_id"
    )
    test_fractions_df = split_df.groupBy(year("order_date")).agg(
        avg((col("split") == "test").cast("int"))
    )
    assert all(0.17 < fraction < 0.23 for _, fraction in test_fractions_df.collect())


def test_folds_are_contiguous_within_each_class(spark):
    class_sizes = (40_001, 7, 3, 1)
    folds_df = sampling.stratified_folds(
        _make_labeled_rows(spark, *class_sizes), "label"
    ).orderBy("label", "row_id")
    assert collect_rows(folds_df, "fold") == [
        (5 * index // size + 1,) for size in class_sizes for index in range(size)
    ]


@pytest.fixture
def rows_with_copies(spark):
    """Build two classes of 3,000 rows each, where a third of the rows share one key and a tenth have a null key."""
    keys = [*range(1700), *[850] * 1000, *[None] * 300]
    rows = [
        (key, label, "no key" if key is None else "keyed")
        for label in (0, 1)
        for key in keys
    ]
    return create_local_table(spark, "row_id long, label int, kind string", rows)


def test_fold_counts_are_exact_when_duplicate_keys_span_fold_boundaries(
    rows_with_copies,
):
    counts_df = sampling.fold_counts(rows_with_copies, "label", ["kind"]).filter(
        "label = 1"
    )
    expected = [
        *((fold, "keyed", 600) for fold in range(1, 5)),
        (5, "keyed", 300),
        (5, "no key", 300),
    ]
    assert sorted(collect_rows(counts_df, "fold", "kind", "lines")) == expected


@pytest.mark.parametrize("draw_by", ["row_id", "label"])
def test_split_counts_are_exact_with_duplicate_keys(rows_with_copies, draw_by):
    totals = Counter()
    for row in sampling.split_counts(
        rows_with_copies, "label", ["kind"], [draw_by]
    ).collect():
        totals[row.label, row.split] += row.lines
    assert totals == {
        (0, "test"): 600,
        (0, "train"): 2400,
        (1, "test"): 600,
        (1, "train"): 2400,
    }


def test_balanced_weights_give_each_class_equal_total_weight(spark):
    weighted_df = sampling.with_class_weights(
        _make_labeled_rows(spark, 80, 20), "label"
    )
    assert set(collect_rows(weighted_df, "label", "weight")) == {(0, 0.625), (1, 2.5)}
    counts_df = create_local_table(
        spark, "label int, lines int", [(0, 60), (0, 20), (1, 20)]
    )
    assert sorted(
        collect_rows(sampling.with_class_weights(counts_df, "label", "lines"), "weight")
    ) == [(12.5,), (37.5,), (50.0,)]

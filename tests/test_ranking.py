import random
from itertools import accumulate

import pandas as pd
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc

from orderlens.functions.rules import rfm_segment
from orderlens.operators import ranking, rfm
from orderlens.operators.cleansing import typed_lines
from orderlens.session import create_local_table
from tests.support import parse_date, export, raw_line, collect_rows


@pytest.fixture
def many_blocks(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


def _rows(count: int) -> list[tuple]:
    rng = random.Random(1)
    return [
        (rng.choice("aab"), rng.choice([0, rng.randint(-50, 50)]), row_id)
        for row_id in range(count)
    ]


def test_row_numbers_continue_across_partitions_and_reset_per_group(spark, many_blocks):
    rows = _rows(2000)
    players_df = create_local_table(spark, "team string, score int, id int", rows)
    ranked_df = ranking.with_row_number(players_df, [desc("score"), "id"], by=["team"])
    expected = []
    for team in "ab":
        team_rows = sorted(
            (row for row in rows if row[0] == team), key=lambda row: (-row[1], row[2])
        )
        expected += [
            (*row, row_number, len(team_rows))
            for row_number, row in enumerate(team_rows, 1)
        ]
    assert collect_rows(ranked_df.orderBy("team", "position")) == expected


def test_running_totals_continue_across_partitions(spark, many_blocks):
    rows = _rows(2000)
    totals_df = ranking.with_running_totals(
        create_local_table(spark, "team string, score int, id int", rows),
        ["id"],
        ["score"],
    )
    running_totals = list(accumulate(score for _, score, _ in rows))
    assert collect_rows(totals_df.orderBy("id"), "running_score", "total_score") == [
        (value, running_totals[-1]) for value in running_totals
    ]


def _scores(spark, values: list, scorer) -> list[int]:
    df = create_local_table(spark, "id int, value int", list(enumerate(values)))
    return [score for (score,) in collect_rows(df.select(scorer(df)))]


@given(values=st.lists(st.integers(-1000, 1000), min_size=2, max_size=60, unique=True))
@example(values=list(range(1, 8)))
@example(values=[5, 1, 1, 2, 3, 3, 4, 6, 7, 8, 9, 9, 10])
def test_quantile_score_matches_pandas_qcut(spark, values):
    expected = (pd.qcut(values, 5, labels=False) + 1).tolist()
    assert (
        _scores(spark, values, lambda df: ranking.quantile_score(df, "value"))
        == expected
    )


def test_tied_values_share_score_even_if_bins_are_left_empty(spark):
    scores = _scores(
        spark,
        [1] * 9 + [2, None],
        lambda df: ranking.quantile_score(df, "value", reverse=True),
    )
    assert scores == [5] * 9 + [1, None]


@pytest.mark.parametrize("count", [2, 7, 793])
def test_rank_quantile_score_matches_pandas_qcut_of_ordinal_ranks(
    spark, many_blocks, count
):
    values = [i % 3 for i in range(count)]
    expected = (
        pd.qcut(pd.Series(values).rank(method="first"), 5, labels=False) + 1
    ).tolist()
    assert (
        _scores(
            spark, values, lambda df: ranking.rank_quantile_score(df, "value", ["id"])
        )
        == expected
    )


def test_rfm_segment_maps_every_score_pair(spark):
    # Rows are recency scores 1 to 5 and columns are frequency scores 1 to 5.
    segment_grid = ["XPAAA", "PPAAA", "PPLLL", "RRLCC", "RRLCC"]
    segment_names = {
        "C": "Champions",
        "L": "Loyal Customers",
        "R": "Recent Customers",
        "P": "Potential Loyalists",
        "A": "At Risk",
        "X": "Lost",
    }
    scores_df = create_local_table(
        spark, "r int, f int", [(r, f) for r in range(1, 6) for f in range(1, 6)]
    )
    assert collect_rows(scores_df.select(rfm_segment(col("r"), col("f")))) == [
        (segment_names[code],) for code in "".join(segment_grid)
    ]


def test_recency_is_relative_to_day_after_latest_order_or_explicit_date(spark):
    raw_df = export(
        spark,
        raw_line(order_date="1/3/2017"),
        raw_line(order_date="4/3/2017", customer_id="C2"),
    )
    lines_df = typed_lines(raw_df)
    assert sorted(collect_rows(rfm.rfm_metrics(lines_df), "recency")) == [(1,), (4,)]
    assert sorted(
        collect_rows(rfm.rfm_metrics(lines_df, parse_date("2017-03-14")), "recency")
    ) == [(10,), (13,)]

import random

from orderlens.llm.components import connected_components
from orderlens.session import create_local_table
from tests.llm.support import reference_components
from tests.support import collect_rows


def _assert_components(spark, edges: list[tuple]) -> None:
    non_null_edges = [edge for edge in edges if None not in edge]
    expected = reference_components(
        {node for edge in non_null_edges for node in edge}, non_null_edges
    )
    actual = collect_rows(
        connected_components(create_local_table(spark, "a long, b long", edges))
    )
    assert sorted(actual) == sorted(
        (node, component) for node, component in expected.items() if node != component
    )


def test_shuffled_chain_star_graph_and_degenerate_edges(spark):
    chain = random.Random(1).sample(range(40), 40)
    star_edges = [(1000, leaf) for leaf in range(500, 1500)]
    _assert_components(
        spark,
        [*zip(chain, chain[1:]), *star_edges, (-5, -7), (-7, -5), (77, 77), (78, None)],
    )


def test_star_graph_without_broadcast(spark, without_broadcast):
    _assert_components(spark, [(5000, leaf) for leaf in range(2000)])


def test_no_edges(spark):
    _assert_components(spark, [])

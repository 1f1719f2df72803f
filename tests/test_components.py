"""Tests for connected components, covering graph contraction and the single-task solver."""

import pytest

from waybill.operators.components import find_component_roots


@pytest.mark.parametrize("task_edges", [0, 10, 1000])
def test_all_strategies_find_same_components(spark, task_edges):
    chain = [(n, n + 1) for n in range(30)]
    star = [(100, n) for n in range(101, 110)]
    edges_df = spark.createDataFrame(
        [*chain, *star, *star, (200, 200), (201, None)], "a long, b long"
    )
    components = {}
    for node, root in find_component_roots(edges_df, task_edges).collect():
        components.setdefault(root, []).append(node)
    assert sorted(map(sorted, components.values())) == [
        list(range(31)),
        list(range(100, 110)),
    ]


def test_empty_edge_list_returns_no_nodes(spark):
    assert (
        find_component_roots(spark.createDataFrame([], "a string, b string")).collect()
        == []
    )

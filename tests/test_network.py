"""Test the graph algorithms against brute-force results on topologies that the sample datasets do not cover."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.builders import alert, at, make_delay_event, events, order
from tests.comparison import assert_rows_equal, collect_rows
from waybill.analytics import network


def make_graph_events(spark, edges, *extra_events):
    return events(
        spark,
        *(order(at(1), supplier, sku=sku) for supplier, sku in edges),
        *extra_events,
    )


def make_chain_edges(prefix, length):
    return [
        (f"{prefix}{n + step:03}", f"{prefix}{n:03}")
        for n in range(length)
        for step in (0, 1)
    ]


def test_long_chains_and_hubs_are_single_components(spark):
    hub_edges = [(f"h{n}", "hub") for n in range(50)]
    invalid_edges = [("a000", ""), ("b000", ""), (None, "a000"), (None, "hub")]
    components_df = network.find_connected_components(
        make_graph_events(
            spark,
            [
                *make_chain_edges("a", 300),
                *make_chain_edges("b", 2),
                *hub_edges,
                ("solo", "h0"),
                *invalid_edges,
            ],
        )
    )
    sizes_df = components_df.groupBy(
        "component", "component_suppliers", "component_skus"
    ).count()
    assert_rows_equal(
        sizes_df,
        [
            ("a000", 301, 300, 601),
            ("b000", 3, 2, 5),
            ("h0", 50, 1, 51),
            ("solo", 1, 1, 2),
        ],
    )


def test_disruption_reach_uses_shortest_path_in_a_cycle(spark):
    edges = [
        ("A", "x"),
        ("B", "x"),
        ("B", "z"),
        ("C", "z"),
        ("C", "y"),
        ("A", "y"),
        ("elsewhere", "w"),
    ]
    delays = [
        make_delay_event(at(1), None, None, supplier)
        for supplier in ("A", "C", "unlinked", "unlinked")
    ]
    assert collect_rows(
        network.compute_disruption_reach(make_graph_events(spark, edges, *delays)),
        "hops",
        "name",
        "via",
    ) == [
        (0, "A", None),
        (1, "x", "A"),
        (1, "y", "A"),
        (2, "B", "x"),
        (2, "C", "y"),
        (3, "z", "B"),
    ]


@pytest.mark.parametrize("steps", [0, 3, 4])
def test_stock_risk_scores_match_pagerank_power_iteration(spark, steps):
    nodes = ["A", "B", "x", "y"]
    edges = [("A", "x"), ("A", "x"), ("A", "y"), ("B", "y")]
    weights = np.zeros((4, 4))
    for supplier, sku in edges:
        weights[nodes.index(supplier), nodes.index(sku)] += 1
    weights += weights.T
    scores = personalization = np.array([0, 0, 2 / 3, 1 / 3])
    for _ in range(steps):
        scores = (
            0.15 * personalization + 0.85 * (weights / weights.sum(axis=0)) @ scores
        )

    events_df = make_graph_events(
        spark, edges, *(alert(at(1), sku) for sku in ("x", "x", "y", "unlinked"))
    )
    assert_rows_equal(
        network.compute_stock_risk_scores(events_df, steps).drop("kind"),
        zip(nodes, scores.tolist(), strict=True),
    )


@pytest.mark.parametrize("percent", [30, 50, 80])
def test_prefix_filter_matches_brute_force_jaccard_pairs(spark, percent):
    rng = random.Random(percent)
    sku_sets = {
        f"s{n}": {
            "everywhere",
            *(f"k{int(rng.paretovariate(0.6))}" for _ in range(rng.randint(1, 9))),
        }
        for n in range(120)
    }
    expected = [
        (
            a,
            b,
            len(sku_sets[a] & sku_sets[b]),
            len(sku_sets[a] & sku_sets[b]) / len(sku_sets[a] | sku_sets[b]),
        )
        for a, b in combinations(
            sorted(name for name, skus in sku_sets.items() if len(skus) >= 3), 2
        )
        if 100 * len(sku_sets[a] & sku_sets[b])
        >= percent * len(sku_sets[a] | sku_sets[b])
    ]
    events_df = make_graph_events(
        spark, [(name, sku) for name, skus in sku_sets.items() for sku in skus]
    )
    assert expected
    assert_rows_equal(network.similar_suppliers(events_df, percent), expected)

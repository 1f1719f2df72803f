"""Distributed connected components for graphs of any size."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.sources.scratch import snapshot_with_count, snapshot

# This many edges fit comfortably in a single task.
MAX_EDGES_PER_TASK = 500_000


def find_component_roots(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK, depth: int = 0
) -> DataFrame:
    """Map each ``node`` in the edge list ``(a, b)`` to the ``root`` of its component. Self-loops are ignored.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each node is relabelled with the lowest-hash
    node among itself and its neighbours, and the contracted graph is solved recursively. Reseeding the hash on
    each pass removes a constant fraction of the nodes, so even a long chain takes O(log n) passes.
    Once at most ``max_edges_per_task`` edges remain, a single task finishes them to avoid many tiny passes.
    """
    edges, edge_count = snapshot_with_count(
        edges.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    if edge_count <= max_edges_per_task:
        return _find_roots_in_single_task(edges.selectExpr("a AS node", "b AS root"))
    min_endpoint = F.least(
        *(
            F.expr(f"struct(xxhash64({depth}, {endpoint}) AS rank, {endpoint} AS name)")
            for endpoint in "ab"
        )
    )
    labels = snapshot(
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("best")
        )
        .groupBy("node")
        .agg(F.min("best")["name"].alias("renamed"))
    )
    for endpoint in "ab":
        endpoint_labels = labels.withColumnRenamed("node", endpoint)
        edges = (
            edges.join(endpoint_labels, endpoint)
            .drop(endpoint)
            .withColumnRenamed("renamed", endpoint)
        )
    contracted_roots = find_component_roots(
        edges, max_edges_per_task, depth + 1
    ).withColumnRenamed("node", "renamed")
    return labels.join(contracted_roots, "renamed", "left").selectExpr(
        "node", "nvl(root, renamed) AS root"
    )


def _find_roots_in_single_task(edges: DataFrame) -> DataFrame:
    def union_find(batches):
        batches = [batch for batch in batches if len(batch)]
        if not batches:
            return
        codes, nodes = pd.factorize(pd.concat(batches).to_numpy().ravel(), sort=True)
        endpoints = codes.reshape(-1, 2)
        parent = np.arange(len(nodes))
        while len(endpoints):
            np.minimum.at(parent, endpoints.max(axis=1), endpoints.min(axis=1))
            while (parent[parent] != parent).any():
                parent = parent[parent]
            endpoints = parent[endpoints]
            endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
        yield pd.DataFrame({"node": nodes, "root": nodes[parent]})

    return snapshot(edges.coalesce(1).mapInPandas(union_find, edges.schema))

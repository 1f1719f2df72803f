"""Maximum inner product search (MIPS) with one vantage-point tree per shard (Yianilos, 1993).

The inner product is not a metric, so each shard's vectors are mapped onto a sphere by adding one coordinate
(Bachrach et al., 2014). The nearest point then has the largest inner product, and the triangle inequality gives
a lower bound on the distance to a node's far subtree. That subtree is pruned if ``relaxation`` times the bound
exceeds the distance to the current k-th neighbour. The default relaxation of 1 is exact. Higher values are faster,
but only suit vectors with similar norms: one large-norm outlier pushes the others towards the pole of the sphere,
making all distances nearly equal, so subtrees containing true neighbours get pruned.

Vectors are hash-partitioned into shards by ID, and queries into blocks, so duplicate vectors do not cause skew.
Each tree is built once, and each (tree, block) pair is searched in its own task. No vectors are collected to the driver.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.llm.shards import change_mask
from waybill.sources.scratch import snapshot_with_count

_NODE_SCHEMA = "shard long, size int, node long, vantage array<double>, radius double, ids array<long>, vectors array<double>"
# Floating-point tolerances on the unit sphere, so rounding errors never prune or filter out a tie.
_DISTANCE_TOLERANCE = 1e-6
_INNER_PRODUCT_TOLERANCE = 1e-12
_SENTINEL_ID = np.iinfo(np.int64).max


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    relaxation: float = 1.0,
    shard_size: int = 8192,
    leaf_size: int = 256,
    block_size: int = 8192,
) -> DataFrame:
    """Find the top ``k`` rows of ``vectors`` by inner product for each row of ``queries``.

    Both inputs need ``vec_id`` and ``embedding``. Returns ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``,
    the double-precision inner product. Ties go to the smaller ID, and a query never matches its own ID.

    Rows are ignored if the ID is null, or the vector is null, empty, all zeros or has a null or non-finite component.
    Only vectors of the same dimension are compared. For duplicate IDs, the lexicographically smallest vector is used.
    """
    if relaxation < 1 or k < 1:
        raise ValueError("relaxation and k must be at least 1")
    vectors, n_shards = _partition_vectors(vectors, "shard", shard_size)
    queries, n_blocks = _partition_vectors(queries, "block", block_size)

    def build_shard_tree(shard: pa.Table) -> pa.Table:
        return _build_tree(shard.sort_by("vec_id"), leaf_size)

    def search_tree(nodes: pa.Table, block: pa.Table) -> pa.Table:
        return _VPTreeSearch(nodes, block, k).run(relaxation)

    trees = vectors.groupBy("shard", "size").applyInArrow(
        build_shard_tree, _NODE_SCHEMA
    )
    cogroup_keys = ("shard", "block", "size")
    candidates = (
        trees.withColumn("block", F.explode(F.expr(f"sequence(0L, {n_blocks - 1})")))
        .groupBy(*cogroup_keys)
        .cogroup(
            queries.withColumn(
                "shard", F.explode(F.expr(f"sequence(0L, {n_shards - 1})"))
            ).groupBy(*cogroup_keys)
        )
        .applyInArrow(search_tree, "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def compute_recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ``ground_truth`` neighbours in ``retrieved``, or 1 if ``ground_truth`` is empty."""
    hits = ground_truth.join(
        retrieved.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.selectExpr("nvl(avg(nvl(hit, 0)), 1)").first()[0]


def _partition_vectors(
    vectors: DataFrame, partition_col: str, partition_size: int
) -> tuple[DataFrame, int]:
    """Return the valid vectors with ``size`` and ``partition_col`` columns added, and the number of partitions."""
    valid_vectors, n_vectors = snapshot_with_count(
        vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding")
        .filter("vec_id IS NOT NULL AND exists(embedding, x -> x <> 0)")
        .filter("forall(embedding, x -> abs(x) < double('inf'))")
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    n_partitions = max(1, math.ceil(n_vectors / partition_size))
    partitioned_vectors = valid_vectors.withColumns(
        {
            "size": F.size("embedding"),
            partition_col: F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions)),
        }
    )
    return partitioned_vectors, n_partitions


def _to_matrix(embeddings: pa.ChunkedArray, n_dims: int) -> np.ndarray:
    return (
        embeddings.combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(-1, n_dims)
    )


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.hypot.reduce(vectors, axis=1, initial=0)


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _build_tree(shard: pa.Table, leaf_size: int) -> pa.Table:
    """Build a VP-tree, one row per node. Node n has children 2n (within ``radius`` of ``vantage``) and 2n + 1."""
    group_key = {name: shard[name][0].as_py() for name in ("shard", "size")}
    ids = shard["vec_id"].to_numpy()
    vectors = _to_matrix(shard["embedding"], group_key["size"])
    norms = _l2_norms(vectors)
    points = np.column_stack(
        [vectors / norms.max(), np.sqrt(1 - (norms / norms.max()) ** 2)]
    )

    nodes, stack = [], [(1, np.arange(len(ids)))]
    while stack:
        node, indices = stack.pop()
        if len(indices) <= leaf_size:
            nodes.append(
                (node, points[0, :0], 0.0, ids[indices], vectors[indices].ravel())
            )
            continue
        # A vantage point far from the centroid gives a wider spread of distances than a central one.
        node_points = points[indices]
        vantage = node_points[np.argmin(node_points @ node_points.mean(axis=0))]
        distances = _cosine_to_euclidean(node_points @ vantage)
        order = np.argsort(distances, kind="stable")
        mid = len(indices) // 2
        nodes.append(
            (node, vantage.copy(), distances[order[mid]], ids[:0], points[0, :0])
        )
        stack += [
            (2 * node, indices[order[:mid]]),
            (2 * node + 1, indices[order[mid:]]),
        ]
    columns = dict(
        zip(("node", "vantage", "radius", "ids", "vectors"), map(pa.array, zip(*nodes)))
    )
    return pa.table(
        {name: pa.repeat(shard[name][0], len(nodes)) for name in group_key} | columns
    )


class _VPTreeSearch:
    """Search one VP-tree for a block of queries, tracking the top k neighbours of each query."""

    def __init__(self, nodes: pa.Table, block: pa.Table, k: int):
        n_dims = block["size"][0].as_py() if len(block) else nodes["size"][0].as_py()
        self.query_ids = block["vec_id"].to_numpy()
        self.queries = _to_matrix(block["embedding"], n_dims)
        self.splits, self.leaves = {}, {}
        for row, node in enumerate(nodes["node"].to_pylist()):
            vantage, ids, vectors = (
                nodes[name][row].values.to_numpy()
                for name in ("vantage", "ids", "vectors")
            )
            if len(ids):
                self.leaves[node] = ids, vectors.reshape(-1, n_dims)
            else:
                # The extra coordinate is 0 for queries, so it can be dropped from the vantage point.
                self.splits[node] = vantage[:-1], nodes["radius"][row].as_py()
        norms = _l2_norms(self.queries)
        self.directions = self.queries / norms[:, None]
        self.scales = norms * max(
            (_l2_norms(vectors).max() for _, vectors in self.leaves.values()), default=1
        )
        self.scores = np.full((len(block), k), -np.inf)
        self.ids = np.full((len(block), k), _SENTINEL_ID)
        self.first_leaf = np.zeros(len(block), np.int64)

    def run(self, relaxation: float) -> pa.Table:
        if self.leaves:
            self._descend(1, np.arange(len(self.queries)))
            self._sweep(1, np.arange(len(self.queries)), relaxation)
        query_indices, ranks = np.nonzero(self.scores > -np.inf)
        return pa.table(
            {
                "query_id": self.query_ids[query_indices],
                "vec_id": self.ids[query_indices, ranks],
                "score": self.scores[query_indices, ranks],
            }
        )

    def _beyond_radius(self, node: int, query_indices: np.ndarray) -> np.ndarray:
        vantage, radius = self.splits[node]
        return _cosine_to_euclidean(self.directions[query_indices] @ vantage) - radius

    def _descend(self, node: int, query_indices: np.ndarray) -> None:
        """Route each query to its leaf and scan it to get an initial pruning bound."""
        if node in self.leaves:
            self.first_leaf[query_indices] = node
            return self._scan(node, query_indices)
        is_outside = self._beyond_radius(node, query_indices) >= 0
        self._descend(2 * node, query_indices[~is_outside])
        self._descend(2 * node + 1, query_indices[is_outside])

    def _sweep(self, node: int, query_indices: np.ndarray, relaxation: float) -> None:
        """Scan each query's remaining leaves, pruning subtrees with the relaxed triangle inequality."""
        if node in self.leaves:
            return self._scan(
                node, query_indices[self.first_leaf[query_indices] != node]
            )
        signed_distances = self._beyond_radius(node, query_indices)
        for child, lower_bound in (
            (2 * node, signed_distances),
            (2 * node + 1, -signed_distances),
        ):
            kth_distances = _cosine_to_euclidean(
                self.scores[query_indices, -1] / self.scales[query_indices]
            )
            if len(
                active_indices := query_indices[
                    relaxation * (lower_bound - _DISTANCE_TOLERANCE) <= kth_distances
                ]
            ):
                self._sweep(child, active_indices, relaxation)

    def _scan(self, leaf: int, query_indices: np.ndarray) -> None:
        (ids, vectors), k = self.leaves[leaf], self.scores.shape[1]
        approx_scores = self.queries[query_indices] @ vectors.T
        approx_scores[self.query_ids[query_indices, None] == ids] = -np.inf
        thresholds = self.scores[query_indices, -1]
        if len(ids) > k:
            unset_indices = np.flatnonzero(thresholds == -np.inf)
            thresholds[unset_indices] = np.partition(
                approx_scores[unset_indices], -k, axis=1
            )[:, -k]
        rows, columns = np.nonzero(
            approx_scores
            > (thresholds - _INNER_PRODUCT_TOLERANCE * self.scales[query_indices])[
                :, None
            ]
        )
        rows = query_indices[rows]
        # Matrix multiplication rounding varies by position. Sum in a fixed order so identical vectors tie exactly.
        scores = np.zeros(len(rows))
        for dim in range(vectors.shape[1]):
            scores += self.queries[rows, dim] * vectors[columns, dim]
        self._keep_best(rows, ids[columns], scores)

    def _keep_best(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        unique_indices = np.unique(query_indices)
        k = self.scores.shape[1]
        query_indices = np.append(query_indices, np.repeat(unique_indices, k))
        ids = np.append(ids, self.ids[unique_indices])
        scores = np.append(scores, self.scores[unique_indices])
        order = np.lexsort((ids, -scores, query_indices))
        top_k = order[
            np.flatnonzero(change_mask(query_indices[order]))[:, None] + np.arange(k)
        ]
        self.ids[unique_indices], self.scores[unique_indices] = (
            ids[top_k],
            scores[top_k],
        )

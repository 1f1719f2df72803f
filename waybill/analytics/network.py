"""Analytics on the bipartite supplier-SKU graph. An edge connects a supplier and a SKU that share an order.

Iterative algorithms checkpoint to shared storage to keep query plans short and limit recomputation after an
executor failure to the work since the last checkpoint.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.frames import union_all
from waybill.operators.components import find_component_roots
from waybill.operators.ordered import with_exclusive_cumsum
from waybill.operators.silver import filter_by_type
from waybill.operators.skew import join_lookup
from waybill.schemas import INVENTORY_LOW, ORDER_CREATED, ORDER_DELAYED
from waybill.sources.scratch import snapshot_with_count, snapshot

# Iterations within a job reuse the edge table's shuffles, but planning slows as the chain of joins grows.
_ITERATIONS_PER_JOB = 4


def _get_order_edges(events: DataFrame) -> DataFrame:
    return (
        filter_by_type(events, ORDER_CREATED)
        .filter("supplier <> '' AND sku <> ''")
        .select("supplier", "sku")
    )


def _select_nodes(
    df: DataFrame, node_type: str, *extra_cols: Column | str
) -> DataFrame:
    return df.select(
        F.lit(node_type).alias("kind"), F.col(node_type).alias("name"), *extra_cols
    )


def find_connected_components(events: DataFrame) -> DataFrame:
    """Label each supplier and SKU node with its connected component, identified by its minimum supplier name."""
    edges = snapshot(_get_order_edges(events).distinct())
    # Connecting a SKU's suppliers to one representative gives the same components as connecting all pairs.
    representatives = snapshot(
        edges.groupBy("sku").agg(F.min("supplier").alias("node"))
    )
    supplier_edges = edges.join(representatives, "sku").selectExpr(
        "supplier AS a", "node AS b"
    )
    suppliers = edges.selectExpr("supplier", "supplier AS node").distinct()
    nodes = union_all(
        [
            _select_nodes(suppliers, "supplier", "node"),
            _select_nodes(representatives, "sku", "node"),
        ]
    )
    node_roots = snapshot(
        nodes.join(find_component_roots(supplier_edges), "node", "left").selectExpr(
            "kind", "name", "nvl(root, node) AS root"
        )
    )
    components = node_roots.groupBy("root").agg(
        F.expr("min(if(kind = 'supplier', name, NULL))").alias("component"),
        F.expr("count_if(kind = 'supplier')").alias("component_suppliers"),
        F.expr("count_if(kind = 'sku')").alias("component_skus"),
    )
    return join_lookup(node_roots, components, "root").drop("root")


def compute_stock_risk_scores(
    events: DataFrame, num_iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute personalized PageRank seeded by low-stock alerts, with edges weighted by order count.

    A SKU's personalization weight (``base``) is its share of the alerts for SKUs in the graph. Each iteration
    gives a node ``1 - damping`` times that weight plus ``damping`` times its neighbors' contributions.
    The graph is bipartite, so scores only move between suppliers and SKUs. Instead of propagating one
    iteration in both directions, each pass propagates two consecutive iterations (``score`` and ``next``)
    in one direction, which halves the rows joined.
    """
    edge_weights = snapshot(
        _get_order_edges(events)
        .groupBy("supplier", "sku")
        .agg(F.count("*").alias("weight"))
    )
    alert_counts = (
        filter_by_type(events, INVENTORY_LOW)
        .groupBy("sku")
        .agg(F.count("*").alias("alerts"))
    )
    skus = snapshot(
        edge_weights.groupBy("sku")
        .agg(F.sum("weight").alias("degree"))
        .join(alert_counts, "sku", "left")
        .fillna(0)
    )
    (total_alerts,) = skus.select(F.sum("alerts")).first()
    personalization = F.col("alerts") / (total_alerts or 1)
    edges = snapshot(
        edge_weights.join(skus, "sku").select(
            *edge_weights.columns, personalization.alias("base")
        )
    )

    scores = {
        "sku": skus.select(
            "sku",
            personalization.alias("score"),
            ((1 - damping) * personalization).alias("next"),
            "degree",
        ),
        "supplier": edges.select("supplier", F.lit(0.0).alias("next")).distinct(),
    }
    dst, src = "sku", "supplier"
    for iterations_left in reversed(range(num_iterations)):
        dst, src = src, dst
        teleport = (1 - damping) * F.max("base") if dst == "sku" else F.lit(0.0)
        score_exprs = (
            (teleport + damping * F.expr(f"sum({name} * weight / degree)")).alias(name)
            for name in ("score", "next")
        )
        scores[dst] = (
            join_lookup(edges, scores[src], src)
            .groupBy(dst)
            .agg(*score_exprs, F.sum("weight").alias("degree"))
        )
        if iterations_left % _ITERATIONS_PER_JOB == 1:
            scores[dst] = snapshot(scores[dst])
    return _select_nodes(scores[dst], dst, "score").union(
        _select_nodes(scores[src], src, "next")
    )


def compute_disruption_reach(
    events: DataFrame, max_collect_size: int = 200
) -> DataFrame:
    """Run a breadth-first search from the most delayed supplier.

    Return each reachable node with its shortest distance (``hops``) and predecessor (``via``).

    Edges are materialized twice, sorted by each endpoint. A frontier of up to ``max_collect_size`` nodes is
    collected into a pushdown filter so the scan can skip unrelated row groups; larger frontiers are joined.
    """
    edges = snapshot(_get_order_edges(events).distinct())
    sorted_edges = {
        endpoint: snapshot(edges.orderBy(endpoint, "supplier", "sku"))
        for endpoint in ("supplier", "sku")
    }
    delay_counts = filter_by_type(events, ORDER_DELAYED).groupBy("supplier").count()
    start_node = (
        edges.select("supplier")
        .distinct()
        .join(delay_counts, "supplier", "left")
        .orderBy(F.desc_nulls_last("count"), "supplier")
        .limit(1)
    )
    dst, src = "supplier", "sku"
    frontier, frontier_size = snapshot_with_count(
        start_node.selectExpr("supplier", "string(NULL) AS via")
    )
    previous_nodes = None
    levels = [_select_nodes(frontier, dst, F.lit(0).alias("hops"), "via")]
    while frontier_size:
        frontier_nodes = (
            [row[dst] for row in frontier.collect()]
            if frontier_size <= max_collect_size
            else frontier
        )
        dst, src = src, dst
        outgoing_edges = _filter_edges(sorted_edges[src], src, frontier_nodes)
        # The graph is bipartite, so any already visited neighbor must be in the previous BFS level.
        if previous_nodes is not None:
            outgoing_edges = _filter_edges(
                outgoing_edges, dst, previous_nodes, wanted=False
            )
        previous_nodes = frontier_nodes
        frontier, frontier_size = snapshot_with_count(
            outgoing_edges.groupBy(dst).agg(F.min(src).alias("via"))
        )
        levels.append(
            _select_nodes(frontier, dst, F.lit(len(levels)).alias("hops"), "via")
        )
    return union_all(levels).withColumn("hops", F.col("hops").cast("bigint"))


def _filter_edges(
    edges: DataFrame, endpoint: str, nodes: list[str] | DataFrame, wanted: bool = True
) -> DataFrame:
    """Keep edges whose ``endpoint`` is in ``nodes``, or exclude them if ``wanted=False``."""
    if isinstance(nodes, list):
        return edges.filter(
            F.col(endpoint).isin(nodes) if wanted else ~F.col(endpoint).isin(nodes)
        )
    return edges.join(nodes, endpoint, "left_semi" if wanted else "left_anti")


def similar_suppliers(
    events: DataFrame, min_percent: int = 50, min_skus: int = 3
) -> DataFrame:
    """Return all supplier pairs whose SKU sets have a Jaccard similarity of at least ``min_percent``.

    This is an exact prefix-filter join (Xiao, Wang, Lin and Yu, 2008). With each supplier's SKUs sorted by
    ascending frequency, two similar suppliers must have overlapping prefixes. Only prefixes are joined, which
    keeps very common SKUs from generating candidate pairs.
    """
    edges = snapshot(_get_order_edges(events).distinct())
    set_sizes = (
        edges.groupBy("supplier")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= min_skus)
    )
    sku_frequencies = edges.groupBy("sku").agg(F.count("*").alias("carriers"))
    # Single-supplier SKUs never overlap. Ranking by descending frequency lets us drop them without shifting ranks.
    shared_edges = snapshot(
        join_lookup(
            join_lookup(edges, sku_frequencies.filter("carriers > 1"), "sku"),
            set_sizes,
            "supplier",
        )
    )
    block = F.struct(
        (-F.col("carriers")).alias("rarity"),
        F.shiftright(F.xxhash64("sku"), 54).alias("bucket"),
    )
    ranked = with_exclusive_cumsum(
        shared_edges, "commoner", F.lit(1), [F.col("sku")], block, ["supplier"]
    )
    suffix_lengths = ranked.selectExpr(
        "sku", "supplier", "size", "commoner + 1 AS left"
    )
    prefixes = snapshot(suffix_lengths.filter(f"100 * left >= {min_percent} * size"))

    # At similarity threshold t, sets of sizes m and n need an overlap of t (m + n) / (1 + t). Each set's
    # suffix, starting at the rarest shared SKU, must be at least that long.
    def build_overlap_predicate(overlap: str, sizes_sum: str) -> str:
        return f"{100 + min_percent} * {overlap} >= {min_percent} * ({sizes_sum})"

    small_prefixes = prefixes.filter(build_overlap_predicate("left", "2 * size")).toDF(
        "sku", "small", "small_size", "small_left"
    )
    candidates = (
        small_prefixes.join(
            prefixes.toDF("sku", "large", "large_size", "large_left"), "sku"
        )
        .filter(
            "small_size < large_size OR (small_size = large_size AND small < large)"
        )
        .filter(
            build_overlap_predicate(
                "least(small_left, large_left)", "small_size + large_size"
            )
        )
        .selectExpr("small", "large", "small_size + large_size AS sizes")
        .distinct()
    )
    return (
        candidates.join(shared_edges.selectExpr("supplier AS small", "sku"), "small")
        .join(
            shared_edges.selectExpr("supplier AS large", "sku"),
            ["large", "sku"],
            "left_semi",
        )
        .groupBy("small", "large", "sizes")
        .agg(F.count("*").alias("shared_skus"))
        .filter(build_overlap_predicate("shared_skus", "sizes"))
        .selectExpr(
            "least(small, large) AS supplier_a",
            "greatest(small, large) AS supplier_b",
            "shared_skus",
            "shared_skus / (sizes - shared_skus) AS similarity",
        )
    )

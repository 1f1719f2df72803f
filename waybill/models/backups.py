"""Recommend backup suppliers that are likely to carry a SKU."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.operators.ordered import with_exclusive_cumsum
from waybill.operators.silver import filter_by_type
from waybill.operators.skew import join_lookup
from waybill.schemas import ORDER_CREATED
from waybill.sources.scratch import snapshot


def recommend_backups(
    events: DataFrame,
    suppliers: DataFrame,
    skus: DataFrame,
    cutoff: datetime,
    per_sku: int = 3,
) -> DataFrame:
    """Return the top catalog suppliers that have not carried each catalog SKU, based on orders before ``cutoff``.

    A candidate's score is its maximum affinity to any of the SKU's current suppliers. For a SKU with n suppliers,
    the top candidates are among the first ``n - 1 + per_sku`` peers of each supplier, so only those are joined.
    The result is exact, and the join does not fan out to SKUs times peers for a supplier with many of both.
    """
    supplier_skus = snapshot(
        filter_by_type(events, ORDER_CREATED)
        .filter(F.col("timestamp") < cutoff)
        .groupBy("supplier", "sku")
        .agg(F.count("*").alias("orders"))
        .join(suppliers.selectExpr("name AS supplier"), "supplier", "left_semi")
        .join(skus.selectExpr("sku_code AS sku"), "sku", "left_semi")
    )
    sku_stats = supplier_skus.groupBy("sku").agg(
        F.expr("min(struct(-orders, supplier)).supplier").alias("main"),
        F.count("*").alias("sources"),
    )
    edges = snapshot(join_lookup(supplier_skus, sku_stats, "sku"))
    peers = _rank_peers(edges)
    candidates = (
        join_lookup(
            edges,
            peers.groupBy("supplier").agg(F.count("*").alias("peers")),
            "supplier",
        )
        .selectExpr(
            "sku",
            "supplier",
            f"explode(sequence(0L, least(peers, sources - 1 + {per_sku}) - 1)) AS rank",
        )
        .join(peers, ["supplier", "rank"])
        .groupBy("sku", F.col("peer").alias("supplier"))
        .agg(F.max("affinity").alias("score"))
        .join(supplier_skus, ["sku", "supplier"], "left_anti")
    )
    # Spark applies this window limit before the shuffle, so no single task receives all of a hot SKU's candidates.
    rank_window = Window.partitionBy("sku").orderBy(
        F.desc("score"), F.xxhash64("supplier"), "supplier"
    )
    ranked = candidates.withColumn("position", F.row_number().over(rank_window))
    return ranked.filter(F.col("position") <= per_sku).drop("score")


def _rank_peers(edges: DataFrame) -> DataFrame:
    """Rank each supplier's peers by descending ``affinity``, with a zero-based ``rank``.

    Two suppliers are peers if one is a SKU's main supplier and the other also carries it. This yields one pair
    per supplier-SKU edge, whereas pairing all of a SKU's suppliers would be quadratic. Affinity is the number
    of such SKUs divided by the geometric mean of the two suppliers' SKU counts.
    """
    sku_counts = edges.groupBy("supplier").agg(F.count("*").alias("range"))
    cooccurrences = (
        edges.filter("supplier <> main")
        .selectExpr("stack(2, supplier, main, main, supplier) AS (supplier, peer)")
        .groupBy("supplier", "peer")
        .count()
    )
    affinities = snapshot(
        join_lookup(
            join_lookup(cooccurrences, sku_counts, "supplier"),
            sku_counts.toDF("peer", "peer_range"),
            "peer",
        ).selectExpr(
            "supplier",
            "peer",
            "int(10000 * count / sqrt(double(range) * peer_range)) AS affinity",
        )
    )
    block_key = F.struct(
        (-F.col("affinity")).alias("level"),
        F.shiftright(F.xxhash64("peer"), 56).alias("bucket"),
    )
    order_by = [F.xxhash64("peer"), F.col("peer")]
    return snapshot(
        with_exclusive_cumsum(
            affinities, "rank", F.lit(1), order_by, block_key, ["supplier"]
        )
    )

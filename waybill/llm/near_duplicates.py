"""Near-duplicate detection with a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

Documents with identical shingle sets are collapsed into one *node*. Each tree reads the node's signature from a
different offset to get its *label* in that tree. The first few values of the label define its *root* bucket.

1. Oversized buckets are split into *regions* by increasingly long prefixes, so depth adapts to bucket size. When
   a region is sorted, adjacent labels have the longest common prefixes. A node's candidates are the neighbours with
   the highest total common prefix length over all trees. They are verified on full shingle sets and merged into groups.
2. Comparing only neighbours would miss edges in dense buckets. If a bucket still contains several groups, they
   are compared exactly, in tiles of bounded size. Pairs within a group are never generated.

An edge is therefore missed only if its endpoints share no root bucket in any tree. With the default forest, the
false negative rate is 5 in a million at a similarity of 0.75, and 5 in a hundred million at 0.8.
"""

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.llm import corpus
from waybill.llm.shards import SHARD_BYTES, sharded_udf, iter_shards, to_lists
from waybill.llm.shingles import (
    BYTES_PER_MINHASH,
    SKETCH_TYPE,
    are_similar,
    find_cross_group_edges,
    build_shingle_sets,
    sketch,
)
from waybill.operators.components import find_component_roots
from waybill.operators.skew import join_lookup
from waybill.sources.scratch import snapshot_with_count, snapshot_with_cleanup, snapshot

# Minimum bytes counted per text in a block, which bounds a tile's row count as well as its size.
_MIN_WEIGHT = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their ``words``-word shingle sets is at least ``percent``."""

    words: int = 5
    percent: int = 75


@dataclass(frozen=True)
class LSHForestConfig:
    """LSH index settings. Only ``trees`` and ``depths[0]`` affect recall; the rest tune performance."""

    trees: int = 32
    depths: tuple[int, ...] = (4, 8, 16, 32)
    region_size: int = 64
    neighbours: int = 2
    block_bytes: int = SHARD_BYTES

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity share no root bucket."""
        return (1 - similarity ** self.depths[0]) ** self.trees


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: LSHForestConfig = LSHForestConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest ID in the row's connected component, and ``kept`` is true if it equals the
    row's ID. Null or blank texts match nothing. Matching uses only the text, so rows that share an ID are
    evaluated independently. ``component_id`` is null only if every ID in the component is null.
    """
    return _find_components(docs, similarity, forest).drop("key", "group")


def assign_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: LSHForestConfig = LSHForestConfig(),
) -> DataFrame:
    """Map each row ``key`` to a numeric near-duplicate ``group``, regardless of ID. Blank texts get a null group."""
    return _find_components(docs, similarity, forest).select("key", "group").distinct()


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: LSHForestConfig = LSHForestConfig(),
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicates`, with all columns. Repeated rows are deduplicated."""
    rows = corpus.pack_keyed_rows(docs)
    components = _find_components(docs, similarity, forest)
    key_stats = components.groupBy("key").agg(
        F.max("kept").alias("kept"), F.count("*").alias("n")
    )
    deduplicated = corpus.filter_by_key(
        rows, key_stats.filter("NOT kept OR n > 1"), "anti"
    )
    if not (duplicate_keys := key_stats.filter("kept AND n > 1")).isEmpty():
        deduplicated = deduplicated.union(
            corpus.filter_by_key(rows, duplicate_keys, "semi").dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")


def _find_components(
    docs: DataFrame, similarity: SimilarityConfig, forest: LSHForestConfig
) -> DataFrame:
    def build_components() -> DataFrame:
        sketch_fn = partial(
            sketch, size=similarity.words, n_minhashes=forest.trees * forest.depths[0]
        )
        sketches = sharded_udf(sketch_fn, SKETCH_TYPE)(corpus.text()).alias("sketch")
        rows = snapshot(
            docs.select(corpus.doc_id(), corpus.row_key(), sketches).select(
                "doc_id", "key", "sketch.*"
            )
        )
        nodes = snapshot(
            rows.filter("n_shingles > 0")
            .groupBy("digest", "n_shingles", "signature")
            .agg(F.min("key").alias("key"), F.min("doc_id").alias("least_id"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        grouped_nodes = nodes.join(
            _cluster_nodes(docs, nodes, similarity, forest), "node", "left"
        ).selectExpr("digest", "least_id", "nvl(group, node) AS group")
        component_ids = grouped_nodes.groupBy("group").agg(
            F.min("least_id").alias("component_id")
        )
        rows_with_components = join_lookup(
            rows,
            join_lookup(grouped_nodes, component_ids, "group").drop("least_id"),
            "digest",
            "left",
        )
        return rows_with_components.selectExpr(
            "doc_id",
            "key",
            "group",
            "n_shingles",
            "nvl(component_id, doc_id) AS component_id",
        ).withColumn("kept", F.expr("doc_id <=> component_id"))

    return snapshot_with_cleanup(docs.sparkSession, build_components)


def _cluster_nodes(
    docs: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
    forest: LSHForestConfig,
) -> DataFrame:
    """Assign a ``group`` to each ``node`` that shares a root bucket with another node."""
    tree_index = F.explode(F.sequence(F.lit(0), F.lit(forest.trees - 1))).alias("tree")
    bucket_entries = nodes.select("node", "signature", tree_index).select(
        "node",
        "tree",
        F.xxhash64("tree", _lsh_label(forest, forest.depths[0])).alias("root"),
    )
    bucket_entries = snapshot(
        join_lookup(
            bucket_entries,
            bucket_entries.groupBy("root").count().filter("count > 1"),
            "root",
            "left_semi",
        )
    )
    # From here on, text is needed only for nodes that share a bucket.
    nodes = snapshot(nodes.join(bucket_entries, "node", "left_semi"))
    node_texts = snapshot(
        corpus.filter_by_key(
            docs.select(corpus.row_key(), corpus.text()), nodes, "semi"
        )
        .join(nodes, "key")
        .dropDuplicates(["key"])
        .select(
            "node",
            "n_shingles",
            "signature",
            "text",
            F.octet_length("text").alias("n_bytes"),
        )
    )
    labels = bucket_entries.join(node_texts, "node").select(
        "node", "root", _lsh_label(forest, forest.depths[-1]).alias("label")
    )
    edges = _verify_pairs(
        _find_candidate_pairs(_assign_regions(labels, forest), forest),
        node_texts,
        similarity,
    )
    groups = snapshot(
        _merge_groups(node_texts.selectExpr("node", "node AS group"), edges)
    )
    return _merge_groups(
        groups,
        _find_cross_group_edges(
            bucket_entries.join(groups, "node"),
            node_texts,
            similarity,
            forest.block_bytes,
        ),
    )


def _merge_groups(groups: DataFrame, edges: DataFrame) -> DataFrame:
    component_roots = find_component_roots(edges).withColumnRenamed("node", "group")
    return groups.join(component_roots, "group", "left").selectExpr(
        "node", "nvl(root, group) AS group"
    )


def _lsh_label(forest: LSHForestConfig, depth: int) -> Column:
    start = F.col("tree") * (forest.depths[0] * BYTES_PER_MINHASH) + 1
    return F.substring(
        F.concat("signature", "signature"), start, depth * BYTES_PER_MINHASH
    )


def _label_prefix(label_col: str, depth: int) -> Column:
    return F.substring(label_col, 1, depth * BYTES_PER_MINHASH)


def _assign_regions(labels: DataFrame, forest: LSHForestConfig) -> DataFrame:
    """Assign each label the ``region`` of its shortest prefix within the size limit, salting by node if none fits."""
    prefixes = [
        F.xxhash64("root", _label_prefix("label", depth)) for depth in forest.depths
    ]
    region_sizes = (
        labels.select(F.explode(F.array(*prefixes)).alias("region"))
        .groupBy("region")
        .count()
    )
    oversized_regions = snapshot(
        region_sizes.filter(F.col("count") > forest.region_size)
    )
    salted_region = F.xxhash64(
        "region",
        F.pmod(F.xxhash64("root", "node"), F.ceil(F.col("count") / forest.region_size)),
    )
    assignments = labels.withColumn("region", prefixes[0])
    for subregion in [*prefixes[1:], salted_region]:
        region = F.when(F.isnull("count"), F.col("region")).otherwise(subregion)
        assignments = (
            assignments.join(oversized_regions, "region", "left")
            .withColumn("region", region)
            .drop("count")
        )
    return assignments


def _find_candidate_pairs(assignments: DataFrame, forest: LSHForestConfig) -> DataFrame:
    """Return pairs ``(a, b)`` of each node and its top neighbours by total common prefix length over all trees."""
    region_window = Window.partitionBy("region").orderBy(
        "label", F.xxhash64("root", "node")
    )
    depths = range(1, forest.depths[-1] + 1)
    common_prefix_length = sum(
        (_label_prefix("label", depth) == _label_prefix("other_label", depth)).cast(
            "int"
        )
        for depth in depths
    )
    adjacent_pairs = (
        assignments.withColumns(
            {
                "other": F.lag("node").over(region_window),
                "other_label": F.lag("label").over(region_window),
            }
        )
        .dropna(subset="other")
        .select(
            F.inline(F.expr("array((node AS a, other AS b), (other AS a, node AS b))")),
            common_prefix_length.alias("common"),
        )
    )
    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("common"), "b"))
    ranked_pairs = (
        adjacent_pairs.groupBy("a", "b")
        .agg(F.sum("common").alias("common"))
        .withColumn("place", rank)
    )
    top_pairs = ranked_pairs.filter(F.col("place") <= forest.neighbours)
    return top_pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()


def _verify_pairs(
    pairs: DataFrame, node_texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def filter_similar_pairs(batches):
        for shard in iter_shards(batches):
            yield shard.select(["a", "b"]).filter(
                are_similar(
                    shard["text"], shard["other"], similarity.words, similarity.percent
                )
            )

    return (
        pairs.join(node_texts.selectExpr("node AS a", "text", "n_shingles AS n"), "a")
        .join(
            node_texts.selectExpr("node AS b", "text AS other", "n_shingles AS m"), "b"
        )
        .filter(100 * F.least("n", "m") >= similarity.percent * F.greatest("n", "m"))
        .mapInArrow(filter_similar_pairs, "a long, b long")
    )


def _find_cross_group_edges(
    bucket_entries: DataFrame,
    node_texts: DataFrame,
    similarity: SimilarityConfig,
    block_bytes: int,
) -> DataFrame:
    """Find edges between groups that share a root bucket.

    A cluster of similar texts produces largely the same buckets in different trees. Buckets are therefore
    partitioned by their largest group (``home``), so each text is shuffled once per partition instead of per tree.
    """
    bucket_partitions = (
        bucket_entries.groupBy("root", "group")
        .count()
        .groupBy("root")
        .agg(
            F.count("*").alias("groups"),
            F.max_by("group", F.struct("count", "group")).alias("home"),
        )
        .filter("groups > 1")
    )
    weights = node_texts.selectExpr(
        "node", f"least(greatest(n_bytes, {_MIN_WEIGHT}), {block_bytes}) AS weight"
    )
    partition_nodes = (
        join_lookup(bucket_entries, bucket_partitions, "root")
        .select("home", "node", "group")
        .distinct()
    )
    partition_nodes = snapshot(partition_nodes.join(weights, "node"))
    oversized_partitions, n_oversized = snapshot_with_count(
        partition_nodes.groupBy("home")
        .agg(F.sum("weight").alias("total"))
        .filter(F.col("total") > 2 * block_bytes)
    )
    tiles = partition_nodes.join(oversized_partitions, "home", "left_anti").selectExpr(
        "home", "node", "group", "0L AS i", "0L AS j"
    )
    if n_oversized:
        tiles = tiles.unionByName(
            _assign_tiles(
                _prune_by_shingle_overlap(
                    partition_nodes.join(oversized_partitions, "home"),
                    node_texts,
                    similarity,
                ),
                block_bytes,
            )
        )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        texts = tile["text"].combine_chunks()
        groups = tile["group"].to_numpy()
        return find_cross_group_edges(
            texts, groups, similarity.words, similarity.percent
        )

    texts = node_texts.select("node", "text")
    return (
        tiles.join(texts, "node")
        .groupBy("home", "i", "j")
        .applyInArrow(find_tile_edges, "a long, b long")
    )


def _prune_by_shingle_overlap(
    partition_nodes: DataFrame, node_texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep only nodes that share enough shingles with other groups to possibly meet the similarity threshold.

    This runs in linear time and removes the many texts whose bucket collisions are due only to shared boilerplate.
    """
    shingle_udf = sharded_udf(
        lambda texts: to_lists(*build_shingle_sets(texts, similarity.words)),
        "array<long>",
    )
    shingles = (
        partition_nodes.select("node", "group")
        .distinct()
        .join(node_texts, "node")
        .select(
            "node",
            "group",
            "n_shingles",
            F.explode_outer(shingle_udf(F.col("text"))).alias("shingle"),
        )
    )
    cross_group_shingles = (
        shingles.groupBy("shingle")
        .agg((F.min("group") != F.max("group")).alias("crosses"))
        .filter("crosses")
    )
    overlap_counts = (
        join_lookup(shingles, cross_group_shingles, "shingle", "left_semi")
        .groupBy("node", "n_shingles")
        .count()
    )
    candidate_nodes = overlap_counts.filter(
        100 * F.col("count") >= similarity.percent * F.col("n_shingles")
    )
    return snapshot(partition_nodes.join(candidate_nodes, "node", "left_semi"))


def _assign_tiles(partition_nodes: DataFrame, block_bytes: int) -> DataFrame:
    """Hash each ``home`` partition into blocks and replicate each block to its tiles ``(i, j)``.

    Blocks of other groups are numbered first, followed by the ``home`` group's, which are not paired with each other.
    """
    is_home_group = F.col("group") == F.col("home")
    block_counts = partition_nodes.groupBy("home").agg(
        F.ceil(
            F.sum(F.when(is_home_group, 0).otherwise(F.col("weight"))) / block_bytes
        ).alias("strange"),
        F.ceil(
            F.sum(F.when(is_home_group, F.col("weight")).otherwise(0)) / block_bytes
        ).alias("own"),
    )
    return (
        join_lookup(partition_nodes, block_counts.filter("strange > 0"), "home")
        .selectExpr(
            "home",
            "node",
            "group",
            "if(group = home, strange + pmod(xxhash64(node), own), pmod(xxhash64(node), strange)) AS block",
            "explode(sequence(0L, strange + if(group = home, 0, own) - 1)) AS other",
        )
        .selectExpr(
            "home",
            "node",
            "group",
            "least(block, other) AS i",
            "greatest(block, other) AS j",
        )
    )

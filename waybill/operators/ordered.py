"""Running totals, ranks and ids that never send a whole table, or a whole hot key, through one task.

A plain window sorts each of its partitions in a single task. Here the sort order is split into *blocks*: rows
are sorted within their block, and only one summary row per block is sorted across blocks.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.frames import union_all
from waybill.functions.times import MICROS_PER_MINUTE, time_bucket
from waybill.sources.scratch import snapshot_with_count, snapshot

Aggregate = tuple[Callable[[str], Column], Column]

HOT_KEY_ROWS = 10_000
_ROWS_PER_ID_BUCKET = 5_000


def time_block(timestamp: Column | str) -> Column:
    """Return one-minute blocks for time ordering. A task sorts one minute of a key, or its per-minute summaries."""
    return time_bucket(timestamp, MICROS_PER_MINUTE)


def with_preceding(
    rows: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[Column | str],
    **aggregates: Aggregate,
) -> DataFrame:
    """For each ``name=(function, value)``, add that aggregate over the preceding rows with the same keys.

    Rows are ordered by ``block``, nulls last, and then by ``order``. The function is ``F.sum``, ``F.min`` or
    ``F.max``, and the result is null for the first row. Only keys with more than ``HOT_KEY_ROWS`` rows are split
    by block. Detecting them takes an extra scan of ``rows``, so pass a snapshot if it is expensive to compute.
    """
    block_order = F.asc_nulls_last("_block")

    def build_window_exprs(
        partition_cols: Sequence[str], *sort_cols: Column | str
    ) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return {
            name: agg_fn(name).over(window) for name, (agg_fn, _) in aggregates.items()
        }

    def aggregate_by_key(df: DataFrame) -> DataFrame:
        return df.withColumns(build_window_exprs(keys, block_order, *order)).drop(
            "_block"
        )

    def aggregate_by_block(df: DataFrame) -> DataFrame:
        # One seed row per block holds the aggregates of all preceding blocks and sorts first in its block.
        seed_rows = (
            df.groupBy(*keys, "_block")
            .agg(
                *(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items())
            )
            .withColumns(
                build_window_exprs(keys, block_order) | {"_opening": F.lit(True)}
            )
        )
        return (
            union_all([df, seed_rows])
            .withColumns(
                build_window_exprs(
                    [*keys, "_block"], F.asc_nulls_last("_opening"), *order
                )
            )
            .filter("_opening IS NULL")
            .drop("_block", "_opening")
        )

    df = rows.withColumns(
        {"_block": block} | {name: value for name, (_, value) in aggregates.items()}
    )
    if not keys:
        return aggregate_by_block(df)
    key_hash = F.xxhash64(*keys)
    key_counts = rows.groupBy(key_hash.alias("_hot")).count()
    hot_keys, hot_key_count = snapshot_with_count(
        key_counts.filter(F.col("count") > HOT_KEY_ROWS).select("_hot")
    )
    if not hot_key_count:
        return aggregate_by_key(df)
    hot_df, other_df = (
        df.join(hot_keys, key_hash == F.col("_hot"), how)
        for how in ("left_semi", "left_anti")
    )
    return aggregate_by_block(hot_df).unionByName(aggregate_by_key(other_df))


def with_exclusive_cumsum(
    rows: DataFrame,
    output_col: str,
    value: Column,
    order: Sequence[Column],
    block: Column | None = None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the sum of ``value`` over the preceding rows with the same keys (0 for the first row).

    Without a ``block``, the blocks are range partitions of the sort order. Their boundaries come from a sample,
    so the rows are materialized once to keep them stable.
    """
    if block is None:
        partitioned_df = rows.repartitionByRange(*keys, *order).withColumn(
            "_range", F.spark_partition_id()
        )
        rows = snapshot(partitioned_df)
        block = F.col("_range")
    totals = with_preceding(rows, keys, block, order, **{output_col: (F.sum, value)})
    return totals.withColumn(output_col, F.coalesce(output_col, F.lit(0))).drop(
        "_range"
    )


def with_row_number(rows: DataFrame, day_col: str, name_col: str) -> DataFrame:
    """Add ``position``, a 1-based row number by ``day_col`` descending, then ``name_col``. Both must be non-null.

    Rows are numbered within blocks of one day and two-character name prefix, then offset by the sizes of the
    preceding blocks. Evaluation is lazy, and a filter on the day is pushed down to the scan of the rows to rank.
    """
    block_cols = [day_col, "_letters"]
    prefixed_df = rows.withColumn("_letters", F.substring(name_col, 1, 2))
    sizes = prefixed_df.groupBy(*block_cols).count()
    day_offset = F.sum("count").over(Window.orderBy(F.desc(day_col))) - F.col("count")
    days = (
        sizes.groupBy(day_col)
        .agg(F.sum("count").alias("count"))
        .select(day_col, day_offset.alias("_ahead"))
    )
    prefix_offset = F.sum("count").over(
        Window.partitionBy(day_col).orderBy("_letters")
    ) - F.col("count")
    offsets = sizes.join(days, day_col).select(
        *block_cols, (F.col("_ahead") + prefix_offset).alias("_ahead")
    )
    ranked_df = prefixed_df.withColumn(
        "_rank", F.row_number().over(Window.partitionBy(*block_cols).orderBy(name_col))
    )
    return ranked_df.join(offsets, block_cols).select(
        *rows.columns, (F.col("_ahead") + F.col("_rank")).alias("position")
    )


def with_rank(
    rows: DataFrame,
    *,
    descending: Sequence[str] = (),
    ascending: Sequence[str] = (),
    block: Column | None = None,
) -> DataFrame:
    """Add ``position``, the rank by ``descending``, then ``ascending``, with nulls last.

    Ties share a position. Tied rows are aggregated before sorting, so any number of rows may tie.
    """
    sort_cols = [*descending, *ascending]
    order = [*map(F.desc_nulls_last, descending), *map(F.asc_nulls_last, ascending)]
    tie_counts = rows.groupBy(*sort_cols).agg(F.count("*").alias("_ties"))
    positions = with_exclusive_cumsum(
        tie_counts, "_ahead", F.col("_ties"), order, block
    ).select(
        *(F.col(name).alias(f"_tied_{name}") for name in sort_cols),
        (F.col("_ahead") + 1).alias("position"),
    )
    join_condition = reduce(
        and_, (F.equal_null(name, f"_tied_{name}") for name in sort_cols)
    )
    return rows.join(positions, join_condition).select(*rows.columns, "position")


def with_rank_by_count(
    rows: DataFrame, count_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, the rank within ``keys`` by ``count_col`` descending. Ties share a position.

    Only the distinct counts are sorted, so no blocks are needed: counts that sum to N take at most
    sqrt(2N) distinct values, which is 1.4 million for a trillion events.
    """
    window = Window.partitionBy(*keys).orderBy(F.desc(count_col))
    positions = (
        rows.groupBy(*keys, count_col)
        .agg(F.count("*").alias("ties"))
        .select(
            *keys,
            count_col,
            (F.sum("ties").over(window) - F.col("ties") + 1).alias("position"),
        )
    )
    return rows.join(positions, [*keys, count_col]).select(*rows.columns, "position")


def with_new_ids(
    rows: DataFrame, key_cols: Sequence[str], last_id: int, row_count: int
) -> DataFrame:
    """Fill each null ``id`` with a unique surrogate key greater than ``last_id``.

    Rows are hashed into n buckets, with n derived from ``row_count``, and each bucket assigns every n-th
    id in key order. The ids are deterministic given the keys, so a retried task assigns the same ones.
    """
    num_buckets = row_count // _ROWS_PER_ID_BUCKET + 1
    bucket = F.pmod(F.xxhash64(*key_cols), F.lit(num_buckets))
    index_in_bucket = (
        F.count_if(F.isnull("id")).over(Window.partitionBy(bucket).orderBy(*key_cols))
        - 1
    )
    return rows.withColumn(
        "id", F.coalesce("id", index_in_bucket * num_buckets + bucket + (last_id + 1))
    )


def new_id_upper_bound(numbered_df: DataFrame, last_id: int, row_count: int) -> int:
    """Return an upper bound on the ids from :func:`with_new_ids`. A single bucket has no gaps, so it needs no scan."""
    if row_count < _ROWS_PER_ID_BUCKET:
        return last_id + row_count
    return max(last_id, numbered_df.select(F.max("id")).first()[0])

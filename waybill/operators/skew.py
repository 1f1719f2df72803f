"""Joins that handle skewed keys."""

from pyspark.sql import Column, DataFrame


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``df``, which may have hot keys, to ``lookup_df``, a per-key aggregate.

    Adaptive query execution broadcasts ``lookup_df`` if it is small, and otherwise splits the skewed partitions
    of ``df``. Splitting requires both sides to come directly from a shuffle, which is not true of a table
    just aggregated by the join key. Rebalancing it first fixes that for one extra shuffle of the smaller side.
    """
    return df.join(lookup_df.hint("rebalance"), on, how)

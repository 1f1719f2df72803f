"""Reschedule chains: each delay's old delivery time should match the previous delay's new delivery time.

A delay that does not link to a chain indicates an event lost upstream.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.analytics.orders import get_placed_orders
from waybill.functions.frames import union_all
from waybill.functions.times import parse_instant
from waybill.operators.ordered import time_block, with_preceding
from waybill.operators.silver import filter_by_type
from waybill.schemas import ORDER_DELAYED
from waybill.sources.scratch import snapshot_with_count, snapshot

_STATE_COLUMNS = ["order_id", "at", "promise"]


def reschedule_chains(events: DataFrame, fold_limit: int = 10_000) -> DataFrame:
    """Return the chain length (``links``), final delivery time and unlinked delay count per delayed order.

    A chain starts at the order's expected delivery. Each link is the earliest subsequent delay whose old delivery
    matches the currently promised one. Orders with up to ``fold_limit`` delays are resolved in one pass over their
    sorted delays. Longer histories use joins, which give the same result without collecting them in one task.
    """
    delays = snapshot(
        filter_by_type(events, ORDER_DELAYED)
        .filter("order_id IS NOT NULL")
        .select(
            "order_id",
            F.col("timestamp").alias("at"),
            parse_instant("new_delivery").alias("promise"),
            parse_instant("old_delivery").alias("replaces"),
        )
    )
    exceeds_limit = F.col("delays") > fold_limit
    initial_states, long_history_count = snapshot_with_count(
        get_placed_orders(events)
        .selectExpr("order_id", "ordered_at AS at", "expected_delivery AS promise")
        .filter("promise IS NOT NULL")
        .join(delays.groupBy("order_id").agg(F.count("*").alias("delays")), "order_id"),
        exceeds_limit,
    )
    chains = [_resolve_by_fold(initial_states.filter(~exceeds_limit), delays)]
    if long_history_count:
        chains.append(
            _resolve_by_pointer_jumping(initial_states.filter(exceeds_limit), delays)
        )
    return union_all(chains).selectExpr(
        "order_id", "links", "chain_delivery", "delays - links AS unlinked_delays"
    )


def _resolve_by_fold(initial_states: DataFrame, delays: DataFrame) -> DataFrame:
    def make_state(at: Column, promise: Column, links: Column) -> Column:
        return F.struct(at.alias("at"), promise.alias("promise"), links.alias("links"))

    def apply_delay(acc: Column, delay: Column) -> Column:
        extends_chain = (
            (delay.at > acc.at)
            & (delay.replaces == acc.promise)
            & delay.promise.isNotNull()
        )
        return F.when(
            extends_chain, make_state(delay.at, delay.promise, acc.links + 1)
        ).otherwise(acc)

    initial_acc = make_state(F.col("at"), F.col("promise"), F.lit(0).cast("bigint"))
    return (
        delays.selectExpr("order_id", "struct(at, promise, replaces) AS delay")
        .join(initial_states, "order_id")
        .groupBy(*initial_states.columns)
        .agg(
            F.aggregate(
                F.sort_array(F.collect_list("delay")), initial_acc, apply_delay
            ).alias("end")
        )
        .selectExpr("order_id", "delays", "end.links", "end.promise AS chain_delivery")
    )


def _resolve_by_pointer_jumping(
    initial_states: DataFrame, delays: DataFrame
) -> DataFrame:
    """Resolve chains by pointer jumping. Each pass doubles the distance covered, so n links take log n passes."""
    valid_delays = delays.dropna().join(initial_states, "order_id", "left_semi")
    states = (
        valid_delays.select(*_STATE_COLUMNS)
        .unionByName(initial_states.select(*_STATE_COLUMNS))
        .distinct()
    )
    candidates = valid_delays.selectExpr(
        "order_id", "at", "replaces AS promise", "struct(at, promise) AS offer"
    )
    # In descending time order, a state sorts before candidates with the same timestamp, so it matches only later ones.
    pointers = with_preceding(
        snapshot(union_all([states, candidates])),
        ["order_id", "promise"],
        -time_block("at"),
        [F.desc("at"), F.asc_nulls_first("offer")],
        next=(F.min, F.col("offer")),
    ).filter("offer IS NULL")
    has_next = F.isnotnull("next")
    paths, pending_count = snapshot_with_count(
        pointers.selectExpr(
            *_STATE_COLUMNS,
            "next",
            "nvl2(next, 1L, 0L) AS links",
            "promise AS chain_delivery",
        ),
        has_next,
    )
    while pending_count:
        successors = paths.selectExpr(
            "order_id",
            "struct(at, promise) AS next",
            "next AS beyond",
            "links AS more",
            "chain_delivery",
        )
        extended = (
            paths.filter(has_next)
            .drop("chain_delivery")
            .join(successors, ["order_id", "next"])
        )
        extended = extended.selectExpr(
            *_STATE_COLUMNS, "beyond AS next", "links + more AS links", "chain_delivery"
        )
        paths, pending_count = snapshot_with_count(
            paths.filter(~has_next).unionByName(extended), has_next
        )
    return initial_states.join(paths, _STATE_COLUMNS).select(
        "order_id", "delays", "links", "chain_delivery"
    )

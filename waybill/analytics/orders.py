"""Order lifecycle analytics: creation, delays, backlog and volume."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.aggregates import latest_non_null, min_row, total
from waybill.functions.frames import union_all
from waybill.functions.times import (
    MICROS_PER_DAY,
    elapsed,
    parse_instant,
    utc_date,
    week_start,
)
from waybill.operators.silver import filter_by_type
from waybill.operators.skew import join_lookup
from waybill.schemas import ORDER_CREATED, ORDER_DELAYED

_ROLLUP_LEVELS = (
    ("supplier", "sku", "week"),
    ("supplier", "week"),
    ("sku", "week"),
    ("supplier",),
    ("sku",),
    ("week",),
    (),
)


def get_placed_orders(events: DataFrame) -> DataFrame:
    """Deduplicate order creation events by ``order_id``, keeping the earliest."""
    earliest_event = min_row(
        "timestamp", "event_id", "supplier", "sku", "qty", "expected_delivery"
    )
    return (
        filter_by_type(events, ORDER_CREATED)
        .filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(earliest_event.alias("first"))
        .select(
            "order_id",
            "first.supplier",
            "first.sku",
            "first.qty",
            F.col("first.timestamp").alias("ordered_at"),
            parse_instant("first.expected_delivery").alias("expected_delivery"),
        )
    )


def build_order_lifecycle(events: DataFrame) -> DataFrame:
    """Return each order with its delay count, latest promised delivery and slippage in days."""
    delays = (
        filter_by_type(events, ORDER_DELAYED)
        .withColumn("promise", parse_instant("new_delivery"))
        .groupBy("order_id")
        .agg(
            F.count("*").alias("delay_count"),
            latest_non_null("promise").alias("promise"),
        )
    )
    return (
        get_placed_orders(events)
        .join(delays, "order_id", "left")
        .fillna(0, "delay_count")
        .withColumn("final_delivery", F.coalesce("promise", "expected_delivery"))
        .withColumn(
            "slip_days", elapsed("expected_delivery", "final_delivery", MICROS_PER_DAY)
        )
        .drop("promise")
    )


def find_unmatched_delays(events: DataFrame) -> DataFrame:
    """Return delay events that do not match a known order, each with the first applicable ``reason``."""
    orders = get_placed_orders(events).selectExpr(
        "order_id", "ordered_at", "supplier AS order_supplier"
    )
    reason = F.expr("""CASE WHEN order_id IS NULL THEN 'no_order_id'
                WHEN ordered_at IS NULL THEN 'unknown_order'
                WHEN timestamp < ordered_at THEN 'before_order'
                WHEN supplier <> order_supplier THEN 'other_supplier' END""")
    return (
        join_lookup(filter_by_type(events, ORDER_DELAYED), orders, "order_id", "left")
        .withColumn("reason", reason)
        .filter("reason IS NOT NULL")
        .select(
            "event_id",
            "timestamp",
            "order_id",
            "supplier",
            "reason",
            "ordered_at",
            "order_supplier",
        )
    )


def open_orders_daily(events: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Count each supplier's orders awaiting delivery at the end of each day in the inclusive date range.

    An order is overdue from its original expected delivery date. Instead of exploding orders into one row per
    open day, each order emits at most three deltas, and their running totals give the backlog.
    """
    open_intervals = (
        build_order_lifecycle(events)
        .filter("supplier IS NOT NULL AND final_delivery IS NOT NULL")
        .select(
            "supplier",
            F.coalesce("qty", F.lit(0)).alias("qty"),
            F.greatest(utc_date("ordered_at"), F.lit(start_date)).alias("opens"),
            F.least(utc_date("final_delivery"), F.date_add(F.lit(end_date), 1)).alias(
                "closes"
            ),
            utc_date("expected_delivery").alias("due"),
        )
        .filter("opens < closes")
        .withColumn("late", F.expr("if(due < closes, 1, 0)"))
        .withColumn("turns_late", F.least(F.greatest("opens", "due"), "closes"))
    )
    deltas = open_intervals.selectExpr(
        "supplier",
        """stack(3, opens,       1,  qty,  0,
                    turns_late,  0,  0L,   late,
                    closes,     -1, -qty, -late) AS (day, open_orders, open_qty, overdue_orders)""",
    )
    measure_cols = ("open_orders", "open_qty", "overdue_orders")
    supplier_window = Window.partitionBy("supplier").orderBy("day")
    return (
        deltas.groupBy("supplier", "day")
        .agg(*(F.sum(name).alias(name) for name in measure_cols))
        .withColumns(
            {name: F.sum(name).over(supplier_window) for name in measure_cols}
            | {"next": F.lead("day").over(supplier_window)}
        )
        .filter("open_orders > 0")
        .selectExpr(
            "supplier",
            "explode(sequence(0, datediff(next, day) - 1)) AS since",
            "day",
            *measure_cols
        )
        .selectExpr("supplier", "date_add(day, since) AS day", *measure_cols)
    )


def build_volume_rollup(events: DataFrame) -> DataFrame:
    """Aggregate orders, units and distinct order IDs by supplier, SKU and week, with subtotals labeled by ``level``.

    Each level is aggregated in separate tasks that reuse one shuffle. With grouping sets, a task would hold
    each of its order IDs once per level.
    """
    group_cols = _ROLLUP_LEVELS[0]
    orders = (
        filter_by_type(events, ORDER_CREATED)
        .withColumn("week", week_start("date"))
        .groupBy(*group_cols, "order_id")
        .agg(F.count("*").alias("events"), F.sum("qty").alias("qty"))
    )
    level_totals = (
        orders.groupBy(F.lit("_".join(level) or "all").alias("level"), *level).agg(
            total("events").alias("total_orders"),
            total("qty").alias("total_qty"),
            (F.count if level == group_cols else F.count_distinct)("order_id").alias(
                "distinct_orders"
            ),
        )
        for level in _ROLLUP_LEVELS
    )
    return union_all(level_totals).select(
        "level", *group_cols, "total_orders", "total_qty", "distinct_orders"
    )

"""Inventory analytics: per-SKU sequences of alerts, delays and orders, and SKU prioritization.

As-of and range lookups such as "the next order" or "alerts in the last 72 hours" use a running aggregate
over each SKU's timeline, because joining on SKU alone would pair every alert of a hot SKU with all its orders.
Events that share a timestamp are pre-aggregated, and the results are joined back on SKU and timestamp.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.analytics.orders import build_order_lifecycle
from waybill.functions.aggregates import total
from waybill.functions.frames import union_all
from waybill.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    delay_days,
    elapsed,
    utc_date,
)
from waybill.operators.ordered import time_block, with_preceding, with_exclusive_cumsum
from waybill.operators.silver import is_type, filter_by_type
from waybill.operators.skew import join_lookup
from waybill.schemas import INVENTORY_LOW, ORDER_CREATED, ORDER_DELAYED
from waybill.sources.scratch import snapshot

_SKU_TIMESTAMP_KEY = ["sku", "timestamp"]


def _filter_sku_events(events: DataFrame, *event_types: str) -> DataFrame:
    return filter_by_type(events, *event_types).filter("sku IS NOT NULL")


def critical_delays(events: DataFrame, hours: int = 72) -> DataFrame:
    """Return delays of at least one day whose SKU had an alert in the preceding ``hours`` (bounds inclusive)."""
    delays = (
        _filter_sku_events(events, ORDER_DELAYED)
        .withColumn("delay_days", delay_days(events))
        .filter("delay_days >= 1")
    )
    delays = snapshot(
        delays.select(
            "event_id", "timestamp", "order_id", "supplier", "sku", "delay_days"
        )
    )
    # Each alert emits +1 at its timestamp and -1 just after its lookback window expires.
    alert_deltas = _filter_sku_events(events, INVENTORY_LOW).selectExpr(
        "sku",
        f"""stack(2, timestamp, 1, timestamp_micros(unix_micros(timestamp) + {hours * MICROS_PER_HOUR + 1}), -1)
            AS (timestamp, change)""",
    )
    counts_by_timestamp = (
        union_all([delays.select(*_SKU_TIMESTAMP_KEY), alert_deltas])
        .groupBy(*_SKU_TIMESTAMP_KEY, "change")
        .count()
    )
    timeline = with_preceding(
        snapshot(counts_by_timestamp),
        ["sku"],
        time_block("timestamp"),
        ["timestamp", F.asc_nulls_last("change")],
        recent_alerts=(F.sum, F.col("change") * F.col("count")),
        last_alert_at=(F.max, F.expr("if(change > 0, timestamp, NULL)")),
    )
    alert_lookup = timeline.filter("change IS NULL AND recent_alerts > 0")
    return join_lookup(delays, alert_lookup, _SKU_TIMESTAMP_KEY).select(
        *delays.columns, "recent_alerts", "last_alert_at"
    )


def reorder_response(events: DataFrame) -> DataFrame:
    """Match each alert to the first order for its SKU at or after the alert, and compute the wait time."""
    is_alert = is_type(INVENTORY_LOW).alias("is_alert")
    sku_events = snapshot(
        _filter_sku_events(events, ORDER_CREATED, INVENTORY_LOW).select(
            "event_id", *_SKU_TIMESTAMP_KEY, is_alert, "qty"
        )
    )
    with_next_order = with_preceding(
        snapshot(
            sku_events.groupBy(*_SKU_TIMESTAMP_KEY, "is_alert").agg(
                total(F.expr("if(is_alert, 0, qty)")).alias("qty")
            )
        ),
        ["sku"],
        -time_block("timestamp"),
        [F.desc("timestamp"), "is_alert"],
        reorder=(F.min, F.when(~F.col("is_alert"), F.struct("timestamp", "qty"))),
    )
    return join_lookup(
        sku_events.filter("is_alert"),
        with_next_order.filter("is_alert"),
        _SKU_TIMESTAMP_KEY,
    ).select(
        "event_id",
        "sku",
        F.col("timestamp").alias("alerted_at"),
        F.col("reorder.timestamp").alias("reordered_at"),
        F.col("reorder.qty").alias("reorder_qty"),
        elapsed("timestamp", "reorder.timestamp", MICROS_PER_SECOND).alias(
            "wait_seconds"
        ),
    )


def threshold_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each SKU's stock threshold. Timestamp ties use the lowest threshold."""
    thresholds = snapshot(
        _filter_sku_events(events, INVENTORY_LOW)
        .filter("threshold IS NOT NULL")
        .groupBy("sku", F.col("timestamp").alias("at"))
        .agg(F.min("threshold").alias("threshold"), F.count("*").alias("alerts"))
    )
    # Each change closes the previous period. A null-timestamp sentinel sorts last to emit each SKU's current period.
    sentinels = snapshot(thresholds.select("sku").distinct())
    window_args = {
        "keys": ["sku"],
        "block": time_block("at"),
        "order": [F.asc_nulls_last("at")],
    }
    changes = snapshot(
        with_preceding(
            union_all([thresholds, sentinels]),
            **window_args,
            previous=(F.max, F.struct("at", "threshold")),
            alerts_before=(F.sum, F.col("alerts")),
        )
        .filter("NOT previous.threshold <=> threshold")
        .selectExpr("sku", "at", "threshold", "nvl(alerts_before, 0) AS alerts_before")
    )
    periods = with_preceding(
        changes,
        **window_args,
        start=(F.max, F.struct("at", "threshold", "alerts_before")),
        version=(F.sum, F.lit(1)),
    )
    return periods.filter("start IS NOT NULL").selectExpr(
        "sku",
        "version",
        "start.threshold",
        "start.at AS valid_from",
        "at AS valid_to",
        "alerts_before - start.alerts_before AS alerts",
    )


def find_restock_candidates(
    events: DataFrame, as_of_date: date, days: int = 7
) -> DataFrame:
    """Return SKUs alerted in the ``days`` ending on ``as_of_date``, with orders still inbound at that day's end."""
    alerted_skus = (
        _filter_sku_events(events, INVENTORY_LOW)
        .filter(
            F.col("date").between(F.date_sub(F.lit(as_of_date), days - 1), as_of_date)
        )
        .groupBy("sku")
        .agg(F.count("*").alias("alerts"), F.max("timestamp").alias("last_alert_at"))
    )
    inbound = (
        build_order_lifecycle(events)
        .filter(
            (utc_date("ordered_at") <= as_of_date)
            & (utc_date("final_delivery") > as_of_date)
        )
        .groupBy("sku")
        .agg(
            F.count("*").alias("inbound_orders"),
            F.sum("qty").alias("inbound_qty"),
            F.min("final_delivery").alias("next_delivery"),
        )
    )
    return alerted_skus.join(inbound, "sku", "left").fillna(
        0, ["inbound_orders", "inbound_qty"]
    )


def compute_abc_classes(
    events: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign ABC classes by the cumulative share of units ordered for higher-volume SKUs. Ties share a class."""
    sku_totals = snapshot(
        _filter_sku_events(events, ORDER_CREATED, INVENTORY_LOW)
        .groupBy("sku")
        .agg(
            F.sum(
                F.when(is_type(ORDER_CREATED) & (F.col("qty") > 0), F.col("qty"))
            ).alias("total_qty"),
            F.count_if(is_type(INVENTORY_LOW)).alias("alerts"),
        )
        .filter("total_qty IS NOT NULL")
    )
    qty_groups = sku_totals.groupBy("total_qty").agg(F.sum("total_qty").alias("units"))
    classes = (
        with_exclusive_cumsum(
            qty_groups,
            "ahead",
            F.col("units"),
            [F.desc("total_qty")],
            -F.shiftright("total_qty", 20),
        )
        .withColumn("everything", sku_totals.select(F.sum("total_qty")).scalar())
        .selectExpr(
            "total_qty",
            "total_qty / everything AS share",
            "ahead / everything AS share_before",
            f"""CASE WHEN ahead * 100BD < everything * {a_percent}BD THEN 'A'
                     WHEN ahead * 100BD < everything * {b_percent}BD THEN 'B' ELSE 'C' END AS abc_class""",
        )
    )
    return sku_totals.join(classes, "total_qty").select(
        "sku", *classes.columns, "alerts"
    )


def compute_sourcing_concentration(events: DataFrame) -> DataFrame:
    """Compute each SKU's top supplier share and Herfindahl-Hirschman index (sum of squared supplier shares)."""
    return (
        filter_by_type(events, ORDER_CREATED)
        .filter("qty > 0 AND supplier <> '' AND sku <> ''")
        .groupBy("sku", "supplier")
        .agg(F.sum("qty").alias("qty"))
        .groupBy("sku")
        .agg(
            F.sum("qty").alias("total_qty"),
            F.count("*").alias("suppliers"),
            F.expr("min(struct(-qty, supplier)).supplier").alias("top_supplier"),
            F.expr("max(qty) / sum(qty)").alias("top_share"),
            F.expr("greatest(sum(pow(qty, 2)) / pow(sum(qty), 2), 1 / count(*))").alias(
                "concentration"
            ),
        )
    )

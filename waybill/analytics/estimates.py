"""Approximate aggregations using mergeable sketches, for queries that do not justify shuffling every event.

Distinct counts use theta sketches. A theta sketch is unaffected by duplicates, so it can be built from raw
Bronze without deduplication, and only the sketches are shuffled.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.frames import evaluate_once
from waybill.functions.times import (
    MICROS_PER_HOUR,
    as_instant,
    elapsed,
    utc_date,
    week_start,
)
from waybill.operators.silver import filter_by_type, to_typed_events
from waybill.schemas import INVENTORY_LOW, ORDER_DELAYED

# A sketch retains 2^14 hashes: exact up to that cardinality, with a standard error of 0.8% above it.
_SKETCH_LG_NOM_ENTRIES = 14
_ROLLING_WINDOW_DAYS = (1, 7, 28)


def _build_theta_sketch(col_name: str) -> Column:
    # Hash the values first because theta sketches ignore empty strings.
    return F.theta_sketch_agg(
        F.when(F.isnotnull(col_name), F.xxhash64(col_name)), _SKETCH_LG_NOM_ENTRIES
    )


def _estimate_distinct(sketch_col: Column | str) -> Column:
    return F.theta_sketch_estimate(
        F.theta_union_agg(sketch_col, _SKETCH_LG_NOM_ENTRIES)
    )


def _with_event_date(bronze: DataFrame) -> DataFrame:
    return (
        to_typed_events(bronze)
        .filter("timestamp IS NOT NULL")
        .withColumn("date", utc_date("timestamp"))
    )


def estimate_weekly_distinct_counts(bronze: DataFrame) -> DataFrame:
    """Estimate distinct orders, suppliers and SKUs per event type and week. All-time rows have a null ``week``."""
    columns_by_alias = {"orders": "order_id", "suppliers": "supplier", "skus": "sku"}
    return (
        _with_event_date(bronze)
        .groupBy("event_type", week_start("date").alias("week"))
        .agg(
            *(
                _build_theta_sketch(col_name).alias(alias)
                for alias, col_name in columns_by_alias.items()
            )
        )
        .groupingSets([["event_type", "week"], ["event_type"]], "event_type", "week")
        .agg(*(_estimate_distinct(alias).alias(alias) for alias in columns_by_alias))
    )


def estimate_rolling_alerted_skus(
    bronze: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct alerted SKUs over trailing 1-, 7- and 28-day windows for each date in the inclusive range."""
    lookback_days = max(_ROLLING_WINDOW_DAYS) - 1
    daily_sketches = (
        filter_by_type(_with_event_date(bronze), INVENTORY_LOW)
        .filter(
            F.col("date").between(
                F.date_sub(F.lit(start_date), lookback_days), end_date
            )
        )
        .groupBy("date")
        .agg(_build_theta_sketch("sku").alias("skus"))
    )
    exploded = daily_sketches.withColumn(
        "age", F.expr(f"explode(sequence(0, {lookback_days}))")
    ).selectExpr("date_add(date, age) AS day", "age", "skus")
    date_spine = bronze.sparkSession.range((end_date - start_date).days + 1).select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("day")
    )
    return (
        exploded.filter(F.col("day").between(start_date, end_date))
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("day")
        .agg(
            *(
                _estimate_distinct(F.when(F.col("age") < n, F.col("skus"))).alias(
                    f"skus_{n}d"
                )
                for n in _ROLLING_WINDOW_DAYS
            )
        )
    )


def estimate_delay_quantiles(events: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate p50, p90 and p99 delay in hours per supplier. The overall row has a null ``supplier``.

    Each quantile is an observed value with a relative rank error of at most about ``1 / accuracy``.
    """
    delay_hours = elapsed(
        as_instant(events, "old_delivery"),
        as_instant(events, "new_delivery"),
        MICROS_PER_HOUR,
    )
    return (
        filter_by_type(events, ORDER_DELAYED)
        .select("supplier", evaluate_once(delay_hours).alias("hours"))
        .filter("supplier IS NOT NULL AND hours IS NOT NULL")
        .rollup("supplier")
        .agg(
            F.count("*").alias("delays"),
            F.percentile_approx("hours", [0.5, 0.9, 0.99], accuracy).alias("q"),
        )
        .selectExpr(
            "supplier",
            "delays",
            "q[0] AS p50_hours",
            "q[1] AS p90_hours",
            "q[2] AS p99_hours",
        )
    )


def find_frequent_alert_skus(
    bronze: DataFrame, share_denominator: int = 500
) -> DataFrame:
    """Return SKUs with at least ``1 / share_denominator`` of raw alerts, including duplicate and incomplete rows.

    The counts are exact. They are partially aggregated map-side, so a sketch would save little here.
    """
    alerts = filter_by_type(bronze, INVENTORY_LOW).filter("sku IS NOT NULL")
    counts = alerts.groupBy("sku").agg(F.count("*").alias("alerts"))
    with_total = counts.withColumn(
        "total_alerts", counts.select(F.sum("alerts")).scalar()
    )
    return with_total.filter(
        F.col("alerts") * share_denominator >= F.col("total_alerts")
    )

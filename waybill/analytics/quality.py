"""Data quality checks for the event feeds: missing values, invalid timestamps, id collisions and late arrivals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.aggregates import total
from waybill.functions.frames import union_all
from waybill.functions.times import (
    MICROS_PER_SECOND,
    floor_div,
    parse_instant,
    utc_date,
)
from waybill.operators.decoding import decode_messages, filter_valid
from waybill.operators.ordered import with_exclusive_cumsum
from waybill.schemas import EVENT_SCHEMA, TIME_FIELDS
from waybill.sources.scratch import snapshot

_LAG_PERCENTILES = (50, 95, 99)


def profile_fields(bronze: DataFrame) -> DataFrame:
    """Count nulls, empty strings, invalid timestamps and exact distinct values per Bronze event type and field.

    Each field is scanned and aggregated separately. Ids and timestamps have high cardinality, so aggregating all
    fields at once would make a task hold several entries per input row.
    """
    # Rebalance, or the union of co-partitioned results would run every field's final aggregation in the same task.
    return union_all(
        _profile_field(bronze, field).hint("rebalance") for field in EVENT_SCHEMA
    )


def _profile_field(bronze: DataFrame, field: str) -> DataFrame:
    """Profile one field, grouping by value first to avoid parsing repeated timestamps again."""
    dtype = dict(bronze.dtypes)[field]
    raw_value = F.unix_micros(field) if dtype == "timestamp" else F.col(field)
    value, count = F.col("value"), F.col("count")
    is_invalid = (
        F.lit(field in TIME_FIELDS and dtype == "string")
        & value.isNotNull()
        & parse_instant(value).isNull()
    )
    return (
        bronze.groupBy("event_type", raw_value.cast("string").alias("value"))
        .count()
        .groupBy("event_type", F.lit(field).alias("field"))
        .agg(
            F.sum(count).alias("row_count"),
            total(F.when(value.isNull(), count)).alias("null_count"),
            total(F.when(value == "", count)).alias("empty_count"),
            total(F.when(is_invalid, count)).alias("invalid_time_count"),
            F.count(value).alias("distinct_count"),
        )
    )


def find_id_collisions(events: DataFrame) -> DataFrame:
    """Find event ids shared by different events, where deduplicating by id alone would lose data."""
    return (
        events.groupBy("event_id")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("event_type").alias("event_types"),
            F.count_distinct("supplier").alias("suppliers"),
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
        )
        .filter("events > 1")
    )


def compute_arrival_lag(messages: DataFrame) -> DataFrame:
    """Compute early and late event counts and exact lag percentiles per arrival day.

    An event is late if it arrives after its event day. Percentiles use the nearest-rank method. Lags are ranked
    in one-second buckets, so no single task holds all of a high-volume day.
    """
    lag_counts = snapshot(
        filter_valid(decode_messages(messages))
        .filter("timestamp IS NOT NULL")
        .groupBy(
            F.col("ingest_date").alias("day"),
            utc_date("timestamp").alias("event_day"),
            (F.unix_micros("received_at") - F.unix_micros("timestamp")).alias("lag"),
        )
        .count()
    )
    daily_counts = lag_counts.groupBy("day").agg(
        F.sum("count").alias("messages"),
        F.expr("sum(if(lag < 0, count, 0))").alias("early"),
        F.expr("sum(if(event_day < day, count, 0))").alias("late"),
        F.expr("count(DISTINCT if(event_day < day, event_day, NULL))").alias(
            "restated_days"
        ),
    )
    lag = F.col("lag")
    ranked = with_exclusive_cumsum(
        lag_counts,
        "below",
        F.col("count"),
        [lag],
        floor_div(lag, MICROS_PER_SECOND),
        ["day"],
    )
    percentiles = (
        (
            F.min(F.when(F.expr(f"100 * (below + count) >= {p} * messages"), lag))
            / MICROS_PER_SECOND
        ).alias(f"p{p}_seconds")
        for p in _LAG_PERCENTILES
    )
    # The daily counts have one row per calendar day, so they are small enough to broadcast.
    return (
        ranked.join(F.broadcast(daily_counts), "day")
        .groupBy(*daily_counts.columns)
        .agg(*percentiles, (F.max(lag) / MICROS_PER_SECOND).alias("max_seconds"))
    )

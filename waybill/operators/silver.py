"""Clean and deduplicate raw Bronze rows into Silver events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.aggregates import min_row
from waybill.functions.frames import evaluate_once
from waybill.functions.times import as_instant, utc_date
from waybill.operators.decoding import BAD_TIMESTAMP
from waybill.operators.ordered import time_block, with_rank
from waybill.schemas import EVENT_SCHEMA, LINEAGE_SCHEMA, REQUIRED_FIELDS
from waybill.sources.scratch import snapshot_with_count

# Roughly the number of events in a 100 MB Parquet file.
ROWS_PER_BUCKET = 2_000_000
_SAMPLES_PER_BUCKET = 200


def require_columns(
    df: DataFrame, required_cols: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Return ``df``, or raise ``ValueError`` listing all missing ``required_cols``."""
    available_cols = df.columns
    missing = [name for name in required_cols if name not in available_cols]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df


def is_complete() -> Column:
    """Check that a Bronze row has a non-null id, type and timestamp. Empty strings count as values."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_FIELDS))


def to_typed_events(bronze: DataFrame) -> DataFrame:
    """Return complete Bronze rows, duplicates included, with id and type as strings and the timestamp parsed.

    Completeness is checked before parsing, so a row with an unparseable timestamp is kept with a null one.
    """
    complete_df = require_columns(bronze).filter(is_complete())
    string_cols = {
        name: F.col(name).cast("string") for name in ("event_id", "event_type")
    }
    return complete_df.withColumns(string_cols).withColumn(
        "timestamp", evaluate_once(as_instant(bronze, "timestamp"))
    )


def to_silver(bronze: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Deduplicate events and add ``date``, the UTC event date.

    Events are compared on all fields because producers reuse ``event_id``. Timestamps are parsed first, so
    the same instant written with different offsets compares equal. Lineage columns are dropped, except those
    in ``scope``: with ``["ingest_date"]``, each ingest date is deduplicated separately. All other columns pass
    through.
    """
    return (
        _scoped_events(bronze, scope)
        .distinct()
        .withColumn("date", utc_date("timestamp"))
    )


def to_partitioned_silver(
    bronze: DataFrame, partition_col: str, lane_rows: int = ROWS_PER_BUCKET
) -> DataFrame:
    """Like :func:`to_silver`, but laid out for a table partitioned by ``partition_col``, using a single shuffle.

    Each partition is split by a full-row hash into buckets of up to about ``lane_rows`` rows, so duplicates are
    co-located without an extra shuffle and a small day still produces one file. Sizes are estimated from a sample,
    which also detects rows with enough duplicates to skew a bucket. Those are deduplicated before bucketing.
    """

    def prepare_events(df: DataFrame) -> DataFrame:
        return _scoped_events(df, [partition_col]).withColumn(
            "date", utc_date("timestamp")
        )

    events, fraction = prepare_events(bronze), min(_SAMPLES_PER_BUCKET / lane_rows, 1.0)
    partition_hash = F.xxhash64(partition_col)
    row_hash = F.xxhash64(*(f"`{name}`" for name in events.columns))
    hash_keys = F.posexplode(F.array(partition_hash, row_hash)).alias("of_row", "_key")
    sampled_keys = prepare_events(bronze.sample(fraction, seed=0)).select(hash_keys)
    key_sizes = sampled_keys.groupBy("of_row", "_key").agg(
        (F.count("*") / (fraction * lane_rows)).alias("_lanes")
    )
    hot_keys, hot_key_count = snapshot_with_count(
        key_sizes.filter("_lanes > if(of_row = 1, 0.2, 1)")
    )
    if not hot_key_count:
        return events.repartition(partition_col).distinct()

    hot_row_keys = hot_keys.filter("of_row = 1")
    if not hot_row_keys.isEmpty():
        hot_df, other_df = (
            events.join(hot_row_keys, row_hash == hot_row_keys["_key"], how)
            for how in ("left_semi", "left_anti")
        )
        events = other_df.unionByName(hot_df.distinct())
    bucket_counts = hot_keys.filter("of_row = 0").drop("of_row")
    bucket = F.pmod(row_hash, F.coalesce(F.ceil("_lanes"), F.lit(1))).alias("_lane")
    bucketed_df = (
        events.join(bucket_counts, partition_hash == F.col("_key"), "left")
        .select("*", bucket)
        .drop("_key", "_lanes")
    )
    return bucketed_df.repartition(partition_col, "_lane").distinct().drop("_lane")


def _scoped_events(bronze: DataFrame, scope: Sequence[str]) -> DataFrame:
    return to_typed_events(bronze).drop(
        *(name for name in LINEAGE_SCHEMA if name not in scope)
    )


def clean_events(bronze: DataFrame) -> DataFrame:
    """Return the Silver events with a valid timestamp. These are the events the warehouse and reports count."""
    return to_silver(bronze).filter("timestamp IS NOT NULL")


def find_invalid_timestamps(bronze: DataFrame) -> DataFrame:
    """Return the original Bronze rows whose timestamp is non-null but unparseable, with a ``reason`` added."""
    is_unparseable = (
        F.isnotnull("timestamp")
        & as_instant(require_columns(bronze), "timestamp").isNull()
    )
    return bronze.filter(is_unparseable).withColumn("reason", F.lit(BAD_TIMESTAMP))


def is_type(*event_types: str) -> Column:
    """Check whether an event's type exactly matches one of the given types."""
    return F.col("event_type").isin(*event_types)


def filter_by_type(events: DataFrame, *event_types: str) -> DataFrame:
    """Return the events of the given types."""
    return events.filter(is_type(*event_types))


def deduplicate_by_key(silver: DataFrame, key: str = "event_id") -> DataFrame:
    """Keep only the earliest event per key and add ``dropped``, the number of events removed for that key.

    Ties are broken by the remaining fields, ascending in schema order, so the result never depends on row order.
    """
    order = [
        "timestamp",
        *(name for name in EVENT_SCHEMA if name not in (key, "timestamp")),
    ]
    earliest_df = silver.groupBy(key).agg(
        min_row(*order).alias("first"), (F.count("*") - 1).alias("dropped")
    )
    return earliest_df.select(
        *(key if name == key else f"first.{name}" for name in EVENT_SCHEMA), "dropped"
    )


def with_time_rank(silver: DataFrame) -> DataFrame:
    """Add ``position``, the 1-based rank by timestamp with nulls last. Ties share a position."""
    return with_rank(silver, ascending=["timestamp"], block=time_block("timestamp"))

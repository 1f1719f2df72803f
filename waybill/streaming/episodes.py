"""Incremental sessionization of low-stock alerts into episodes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.frames import union_all
from waybill.functions.times import MICROS_PER_HOUR, time_bucket, utc_date
from waybill.schemas import INVENTORY_LOW
from waybill.sources.scratch import snapshot
from waybill.streaming.events import deduplicate_events
from waybill.streaming.monitor import Monitor
from waybill.streaming.runner import MicroBatch

MAX_GAP = 6 * MICROS_PER_HOUR


class AlertEpisodes(Monitor):
    """Sessionize each SKU's alerts into episodes with gaps of at most six hours. A late alert can merge two episodes.

    Without a watermark, Spark's session windows would emit the full history on every batch, so the output
    table holds the state instead: one row per episode, partitioned by end date. Each batch uses the longest
    episode duration to prune the partitions it reads, and rewrites only those that change. An episode merged into
    a longer one is replaced by a tombstone, which is filtered on read and dropped when its partition is next written.
    """

    name = "alert_episodes"
    columns = {
        "sku": "string",
        "first_at": "timestamp",
        "last_at": "timestamp",
        "alerts": "bigint",
        "min_threshold": "bigint",
    }
    key = ("sku", "last_at")
    required = "alerts"
    bookkeeping = {"batch_id": "bigint"}
    output_mode = "append"

    def transform(self, events: DataFrame) -> DataFrame:
        return deduplicate_events(
            events.filter("sku IS NOT NULL"), INVENTORY_LOW
        ).selectExpr(
            "sku",
            "timestamp AS first_at",
            "timestamp AS last_at",
            "1L AS alerts",
            "threshold AS min_threshold",
        )

    def store(self, batch: MicroBatch) -> None:
        table = self.table
        table.recover()
        # Alerts in a six-hour bucket always share an episode, so pre-aggregate to at most four rows per SKU per day.
        intervals_df = _aggregate_intervals(
            batch.rows, ["sku", time_bucket("first_at", MAX_GAP)]
        )
        max_days_marker = self.lake.mark(f"longest_of_{self.name}")
        max_days = max_days_marker.read_number()
        existing_df = table.read(
            None
            if max_days is None
            else table.days_of(_candidate_end_days(batch.rows, max_days))
        )
        # Rewrites are atomic after recovery, so any row with this batch id means the whole batch was committed.
        if (
            batch.may_repeat
            and not existing_df.filter(F.col("batch_id") == batch.id).isEmpty()
        ):
            return

        cutoffs_df = intervals_df.groupBy("sku").agg(
            (F.unix_micros(F.min("first_at")) - MAX_GAP).alias("reach")
        )
        candidates_df = (
            existing_df.join(cutoffs_df, "sku")
            .filter(F.unix_micros("last_at") >= F.col("reach"))
            .select(*self.columns)
        )
        episodes_df = merge_intervals(intervals_df.unionByName(candidates_df))
        upserts_df = episodes_df.exceptAll(candidates_df).withColumn(
            "batch_id", F.lit(batch.id)
        )
        tombstones_df = candidates_df.select(*self.key).join(
            episodes_df, list(self.key), "left_anti"
        )
        changes_df = snapshot(
            union_all([upserts_df, tombstones_df]).withColumn(
                "day", utc_date("last_at")
            )
        )
        duration_source_df = (
            union_all([changes_df, existing_df]) if max_days is None else changes_df
        )
        (observed_max_days,) = duration_source_df.select(
            F.max(F.datediff("day", utc_date("first_at")))
        ).first()
        max_days_marker.write_number(max(observed_max_days or 0, max_days or 0))
        unchanged_df = table.read(table.days_of(changes_df)).join(
            changes_df, list(self.key), "left_anti"
        )
        table.rewrite(unchanged_df.unionByName(changes_df))


def _candidate_end_days(alerts: DataFrame, max_days: int) -> DataFrame:
    """Return the possible end dates of episodes that could merge with ``alerts``, if none spans over ``max_days``."""
    days_df = alerts.select(utc_date("first_at").alias("day")).distinct()
    offset = F.explode(F.sequence(F.lit(-1), F.lit(max_days + 1)))
    return days_df.withColumn("offset", offset).selectExpr(
        "date_add(day, offset) AS day"
    )


def merge_intervals(df: DataFrame) -> DataFrame:
    """Merge each SKU's alert intervals that overlap or are at most ``MAX_GAP`` apart."""
    sku_window = Window.partitionBy("sku").orderBy("first_at", "last_at")
    prev_max_end = F.max("last_at").over(
        sku_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_episode = F.coalesce(
        F.unix_micros("first_at") - F.unix_micros(prev_max_end) > MAX_GAP, F.lit(True)
    )
    numbered_df = df.withColumn("starts", is_new_episode).withColumn(
        "episode", F.count_if("starts").over(sku_window)
    )
    return _aggregate_intervals(numbered_df, ["sku", "episode"])


def _aggregate_intervals(
    df: DataFrame, group_columns: Sequence[Column | str]
) -> DataFrame:
    return (
        df.groupBy(*group_columns)
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("alerts").alias("alerts"),
            F.min("min_threshold").alias("min_threshold"),
        )
        .select(*AlertEpisodes.columns)
    )

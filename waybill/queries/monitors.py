"""Streaming monitor queries. Each processes all available input as a stream and returns the stored output."""

from pyspark.sql import DataFrame, SparkSession

from waybill.queries.common import new_lake, query
from waybill.schemas import DELAYS, SUPPLIERS
from waybill.sources.dataset import BRONZE_TABLE, read_tables, stream_table
from waybill.streaming.episodes import AlertEpisodes
from waybill.streaming.figures import DelayWindows, LiveKpis, OrderStatus, TopicHealth
from waybill.streaming.monitor import Monitor
from waybill.streaming.notices import DelaysAboveBaseline, OrderDelayPairs


@query
def stream_live_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the seven all-time KPIs from the topic."""
    return _run_monitor_on_topic(LiveKpis(new_lake(spark)), data_dir)


@query
def stream_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one current status row per order from the topic."""
    return _run_monitor_on_topic(OrderStatus(new_lake(spark)), data_dir)


@query
def stream_topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message volume, invalid messages and missing offsets per topic partition and day."""
    return _run_monitor_on_topic(TopicHealth(new_lake(spark)), data_dir)


@query
def stream_delays_above_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a notification for each delay on the topic that exceeds its supplier's stored average."""
    warehouse = read_tables(spark, data_dir, [SUPPLIERS.table, DELAYS.fact_table])
    return _run_monitor_on_topic(
        DelaysAboveBaseline(new_lake(spark), warehouse), data_dir
    )


@query
def stream_delay_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each supplier's delays over sliding 24-hour windows."""
    return _run_monitor_on_bronze(DelayWindows(new_lake(spark)), data_dir)


@query
def stream_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each SKU's low-stock alerts into episodes."""
    return _run_monitor_on_bronze(AlertEpisodes(new_lake(spark)), data_dir)


@query
def stream_order_delay_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each delay to its order's creation event."""
    return _run_monitor_on_bronze(OrderDelayPairs(new_lake(spark)), data_dir)


def _run_monitor_on_topic(monitor: Monitor, data_dir: str) -> DataFrame:
    monitor.watch_topic(
        stream_table(monitor.lake.spark, data_dir, "topic_messages")
    ).awaitTermination()
    return monitor.read()


def _run_monitor_on_bronze(monitor: Monitor, data_dir: str) -> DataFrame:
    monitor.watch(
        stream_table(monitor.lake.spark, data_dir, BRONZE_TABLE)
    ).awaitTermination()
    return monitor.read()

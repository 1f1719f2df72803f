"""Silver and Gold queries, by event day, by arrival day or over all history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from waybill.functions.times import as_instant, delay_days
from waybill.operators import dashboard
from waybill.operators.gold import STACKED_MEASURES, aggregate_metric, stack_metrics
from waybill.operators.silver import deduplicate_by_key, with_time_rank, filter_by_type
from waybill.plans.arrival_days import (
    day_charts,
    day_kpis,
    stage_counts,
    transform_arrival_days,
)
from waybill.plans.stored_bronze import skipping_bad_files
from waybill.plans.transform import reject_invalid_times, write_gold, write_silver
from waybill.queries.common import DASHBOARD_DAY, new_lake, query
from waybill.schemas import ALERTS, DELAYS, ORDER_DELAYED, ORDERS
from waybill.sources.dataset import (
    BRONZE_TABLE,
    read_bronze,
    read_events,
    read_silver,
    table_path,
)
from waybill.sources.lake import Lake, Layers


@query
def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean Bronze, write it to Silver partitioned by event day, and return the stored rows."""
    layers = new_lake(spark).by_event_day
    write_silver(layers, read_bronze(spark, data_dir))
    return layers.silver.read()


@query
def silver_time_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver sorted by event time, and return each event with its global chronological rank."""
    layers = new_lake(spark).by_event_day
    write_silver(layers, read_bronze(spark, data_dir), time_ordered=True)
    return with_time_rank(layers.silver.read())


@query
def dedup_first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest Silver row for each event id, with the number of duplicates dropped."""
    return deduplicate_by_key(read_silver(spark, data_dir))


@query
def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three Gold tables partitioned by event day and return them stacked."""
    layers = new_lake(spark).by_event_day
    write_silver(layers, read_bronze(spark, data_dir))
    write_gold(layers, layers.silver.read().filter("date IS NOT NULL"))
    return _read_stacked_gold(layers).select(
        "gold_table", "date", "name", *STACKED_MEASURES
    )


@query
def gold_orders_created(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order and unit totals per supplier and day over all history."""
    return aggregate_metric(read_silver(spark, data_dir), ORDERS)


@query
def gold_orders_delayed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay count and mean duration per supplier over all history, ranked by delay count."""
    return dashboard.rank_suppliers_by_delays(
        aggregate_metric(read_silver(spark, data_dir), DELAYS)
    )


@query
def gold_inventory_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the low-stock alert count and minimum threshold per SKU over all history."""
    return aggregate_metric(read_silver(spark, data_dir), ALERTS)


@query
def orders_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's order and unit totals, with the average order count per supplier."""
    return dashboard.with_supplier_average(
        dashboard.supplier_totals(gold_orders_created(spark, data_dir))
    )


@query
def orders_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total orders, total units and the average order count per supplier over all history."""
    return dashboard.compute_kpis(
        {ORDERS: aggregate_metric(read_silver(spark, data_dir), ORDERS)}
    )


@query
def delay_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total delay count and the average of the per-supplier mean delays over all history."""
    return dashboard.compute_kpis(
        {DELAYS: aggregate_metric(read_silver(spark, data_dir), DELAYS)}
    )


@query
def inventory_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total low-stock alert count and minimum threshold over all history."""
    return dashboard.compute_kpis(
        {ALERTS: aggregate_metric(read_silver(spark, data_dir), ALERTS)}
    )


@query
def event_delay_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delay event with its parsed delivery timestamps and its duration in whole days."""
    delays = filter_by_type(read_events(spark, data_dir), ORDER_DELAYED)
    delivery_columns = (
        as_instant(delays, name).alias(name)
        for name in ("old_delivery", "new_delivery")
    )
    parsed = delays.select(
        "event_id", "timestamp", "supplier", "order_id", *delivery_columns
    )
    return parsed.withColumn("delay_days", delay_days(parsed))


@query
def transform_per_arrival_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver and Gold by arrival day, skipping bad Bronze files, and return the stacked Gold tables."""
    lake = new_lake(spark)
    bronze_path = table_path(spark, data_dir, BRONZE_TABLE)
    skipping_bad_files(
        lake, bronze_path, lambda files: transform_arrival_days(lake, files.read())
    )
    return _read_stacked_gold(lake.by_arrival_day).select(
        "ingest_date", "gold_table", "name", "date", *STACKED_MEASURES
    )


@query
def isolate_bad_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine bad Bronze files and rows with unparseable timestamps, and return those rows for repair."""
    lake = new_lake(spark)
    bronze_path = table_path(spark, data_dir, BRONZE_TABLE)
    skipping_bad_files(
        lake, bronze_path, lambda files: reject_invalid_times(lake, files.read())
    )
    return lake.rejected_events.read()


@query
def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of rows read, dropped and written by each stage, per arrival day."""
    return stage_counts(_build_arrival_day_lake(spark, data_dir))


@query
def dashboard_day_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven dashboard KPIs for each arrival day, computed from stored Gold."""
    return day_kpis(_build_arrival_day_lake(spark, data_dir))


@query
def dashboard_day_charts(
    spark: SparkSession, data_dir: str, day: date = DASHBOARD_DAY
) -> DataFrame:
    """Return one arrival day's data for the three dashboard charts, computed from stored Gold."""
    return day_charts(_build_arrival_day_lake(spark, data_dir), day)


def _build_arrival_day_lake(spark: SparkSession, data_dir: str) -> Lake:
    lake = new_lake(spark)
    transform_arrival_days(lake, read_bronze(spark, data_dir))
    return lake


def _read_stacked_gold(layers: Layers) -> DataFrame:
    return stack_metrics(
        {metric: table.read() for metric, table in layers.gold.items()}, "gold_table"
    )

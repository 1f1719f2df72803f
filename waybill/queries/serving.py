"""Read queries, views and data quality checks for the stored warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.frames import union_all
from waybill.operators import audit, serving
from waybill.queries.common import query
from waybill.schemas import ALERTS, DELAYS, ORDERS, SKUS, SUPPLIERS, Metric
from waybill.sources.dataset import read_events, read_table, read_tables

DEFAULT_SUPPLIER = "Orvatel Central Ltda"
DEFAULT_SKU = "HX-100"


@query
def list_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all suppliers and their IDs."""
    return read_table(spark, data_dir, SUPPLIERS.table)


@query
def list_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all SKUs and their IDs."""
    return read_table(spark, data_dir, SKUS.table)


@query
def read_orders_created(
    spark: SparkSession, data_dir: str, supplier: str = DEFAULT_SUPPLIER
) -> DataFrame:
    """Read daily order facts for five sample requests, each sorted by day descending."""
    return _run_sample_requests(spark, data_dir, ORDERS, supplier)


@query
def read_orders_delayed(
    spark: SparkSession, data_dir: str, supplier: str = DEFAULT_SUPPLIER
) -> DataFrame:
    """Read daily delay facts for five sample requests, each sorted by day descending."""
    return _run_sample_requests(spark, data_dir, DELAYS, supplier)


@query
def read_inventory_alerts(
    spark: SparkSession, data_dir: str, sku: str = DEFAULT_SKU
) -> DataFrame:
    """Read daily low-stock facts for five sample requests, each sorted by day descending."""
    return _run_sample_requests(spark, data_dir, ALERTS, sku)


@query
def view_orders_created_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The view ``v_orders_created_daily``: daily orders by supplier name, newest day first."""
    return serving.create_view(
        _read_metric_tables(spark, data_dir, ORDERS), "v_orders_created_daily"
    )


@query
def view_delays_top_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The view ``v_delays_top_suppliers``: all suppliers ranked by their mean daily delay."""
    return serving.create_view(
        _read_metric_tables(spark, data_dir, DELAYS), "v_delays_top_suppliers"
    )


@query
def top_delayed_suppliers(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` suppliers by mean daily delay, in descending order."""
    return serving.most_delayed_suppliers(
        _read_metric_tables(spark, data_dir, DELAYS), count
    )


@query
def view_inventory_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``v_inventory_risk`` view: daily alerts per SKU code, sorted descending by day and alert count."""
    return serving.create_view(
        _read_metric_tables(spark, data_dir, ALERTS), "v_inventory_risk"
    )


@query
def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the warehouse's not-null, primary key, unique and foreign key constraints."""
    return audit.count_constraint_violations(read_tables(spark, data_dir))


@query
def reconcile_facts_with_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored daily counts that differ from counts recomputed from the events."""
    return audit.reconcile(read_tables(spark, data_dir), read_events(spark, data_dir))


def _read_metric_tables(
    spark: SparkSession, data_dir: str, metric: Metric
) -> serving.Tables:
    return read_tables(spark, data_dir, [metric.fact_table, metric.catalog.table])


def _run_sample_requests(
    spark: SparkSession, data_dir: str, metric: Metric, name: str
) -> DataFrame:
    requests = {
        "all": {},
        "named": {"name": name},
        "week": {"name": "", "start": date(2026, 2, 2), "end": date(2026, 2, 8)},
        "named_since": {"name": name, "start": date(2026, 2, 16)},
        "other_case": {"name": name.lower(), "end": date(2026, 2, 15)},
    }
    tables = _read_metric_tables(spark, data_dir, metric)
    return union_all(
        serving.read_facts(tables, metric, **filters).select(
            F.lit(label).alias("request"), "*"
        )
        for label, filters in requests.items()
    )

"""Model backtests. Each trains on data up to a cutoff and returns predictions alongside actual outcomes."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from waybill.models import (
    backups,
    delay_length,
    delay_risk,
    demand,
    segments,
    stockouts,
)
from waybill.queries.common import query
from waybill.schemas import DELAYS, ORDERS, SKUS, SUPPLIERS
from waybill.sources.dataset import read_events, read_table

TRAINING_CUTOFF = datetime(2026, 4, 6, tzinfo=UTC)
LOW_STOCK_CUTOFF = datetime(2026, 4, 20, tzinfo=UTC)
FORECAST_START = date(2026, 2, 23)


@query
def predict_order_delay(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the delay probability of each order placed at or after the cutoff."""
    return delay_risk.predict_order_delay(read_events(spark, data_dir), cutoff)


@query
def predict_delay_length(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the duration of each delay reported at or after the cutoff."""
    return delay_length.predict_delay_length(read_events(spark, data_dir), cutoff)


@query
def predict_low_stock(
    spark: SparkSession, data_dir: str, cutoff: datetime = LOW_STOCK_CUTOFF
) -> DataFrame:
    """Predict each SKU's probability of a low-stock alert in the week starting at the cutoff."""
    return stockouts.predict_low_stock(read_events(spark, data_dir), cutoff)


@query
def forecast_supplier_orders(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Forecast each supplier's daily orders for the week beginning on ``start``."""
    return demand.forecast_orders(read_table(spark, data_dir, ORDERS.fact_table), start)


@query
def segment_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group suppliers into four segments by order volume, delay frequency and delay duration."""
    orders, delays = (
        read_table(spark, data_dir, metric.fact_table) for metric in (ORDERS, DELAYS)
    )
    return segments.segment_suppliers(orders, delays)


@query
def recommend_backup_suppliers(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend up to three backup suppliers per SKU, based on orders placed before the cutoff."""
    suppliers, skus = (
        read_table(spark, data_dir, catalog.table) for catalog in (SUPPLIERS, SKUS)
    )
    return backups.recommend_backups(
        read_events(spark, data_dir), suppliers, skus, cutoff
    )

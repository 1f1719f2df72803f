"""Reports on orders, suppliers, inventory, the supply network and source data quality."""

from pyspark.sql import DataFrame, SparkSession

from waybill.analytics import (
    estimates,
    inventory,
    network,
    orders,
    quality,
    reschedules,
    risk,
    suppliers,
    trends,
)
from waybill.queries.common import query
from waybill.schemas import ALERTS, DELAYS, ORDERS, SKUS, SUPPLIERS
from waybill.sources.dataset import (
    get_arrival_date_range,
    read_bronze,
    read_events,
    read_table,
    read_tables,
)


@query
def bronze_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, empty strings, invalid timestamps and distinct values in Bronze, by event type and field."""
    return quality.profile_fields(read_bronze(spark, data_dir))


@query
def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile daily event arrival lag on the topic, which shows how far back results get restated."""
    return quality.compute_arrival_lag(read_table(spark, data_dir, "topic_messages"))


@query
def event_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event IDs shared by different events."""
    return quality.find_id_collisions(read_events(spark, data_dir))


@query
def supplier_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find name variants that split a supplier's metrics, along with the canonical name."""
    return suppliers.find_name_variants(
        read_events(spark, data_dir), read_table(spark, data_dir, SUPPLIERS.table)
    )


@query
def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order volume, delays and stock alerts in one row per supplier."""
    return suppliers.build_scorecard(read_events(spark, data_dir))


@query
def order_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each order's creation, delays and latest promised delivery."""
    return orders.build_order_lifecycle(read_events(spark, data_dir))


@query
def unmatched_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delays that match no known order, with the reason for each."""
    return orders.find_unmatched_delays(read_events(spark, data_dir))


@query
def open_orders_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each supplier's open orders at the end of each day in the ingest date range."""
    return orders.open_orders_daily(
        read_events(spark, data_dir), *get_arrival_date_range(spark, data_dir)
    )


@query
def order_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up orders and units by supplier, SKU and week, with subtotals and a grand total."""
    return orders.build_volume_rollup(read_events(spark, data_dir))


@query
def reschedule_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each order's reschedule chain and report delays disconnected from it by missing events."""
    return reschedules.reschedule_chains(read_events(spark, data_dir))


@query
def orders_rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily order series per supplier, with running totals and week-over-week growth."""
    return trends.compute_rolling_orders(read_table(spark, data_dir, ORDERS.fact_table))


@query
def order_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a supplier's order volume spikes above its trailing four-week baseline."""
    return trends.detect_volume_spikes(read_table(spark, data_dir, ORDERS.fact_table))


@query
def weekly_delay_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each week's top ten suppliers by delay count, including their rank in the previous week."""
    return trends.rank_weekly_delays(
        read_tables(spark, data_dir, [DELAYS.fact_table, SUPPLIERS.table])
    )


@query
def supplier_monthly_delay_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of delays to orders per supplier and month."""
    tables = read_tables(
        spark, data_dir, [ORDERS.fact_table, DELAYS.fact_table, SUPPLIERS.table]
    )
    return trends.compute_monthly_delay_rates(tables)


@query
def low_stock_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive low-stock days per SKU."""
    return trends.find_low_stock_streaks(
        read_tables(spark, data_dir, [ALERTS.fact_table, SKUS.table])
    )


@query
def critical_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delays affecting a SKU that was already low on stock."""
    return inventory.critical_delays(read_events(spark, data_dir))


@query
def alert_reorder_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the time from each low-stock alert to the next order for its SKU."""
    return inventory.reorder_response(read_events(spark, data_dir))


@query
def restock_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKUs with alerts in the week ending on the latest ingest date, along with their open orders."""
    return inventory.find_restock_candidates(
        read_events(spark, data_dir), get_arrival_date_range(spark, data_dir).last
    )


@query
def sku_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify SKUs as A, B or C by their share of ordered units, and include their low-stock alerts."""
    return inventory.compute_abc_classes(read_events(spark, data_dir))


@query
def sku_sourcing_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each SKU depends on a single supplier."""
    return inventory.compute_sourcing_concentration(read_events(spark, data_dir))


@query
def threshold_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each SKU's minimum stock threshold as validity intervals."""
    return inventory.threshold_history(read_events(spark, data_dir))


@query
def supply_risk_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade suppliers and SKUs by operational risk as of the latest ingest date, with the reasons."""
    return risk.assign_risk_grades(
        risk.compute_risk_signals(
            read_events(spark, data_dir), get_arrival_date_range(spark, data_dir).last
        )
    )


@query
def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order, supplier and SKU counts per week and event type, directly from raw Bronze."""
    return estimates.estimate_weekly_distinct_counts(read_bronze(spark, data_dir))


@query
def approx_rolling_alerted_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's distinct low-stock SKU counts over trailing 1-, 7- and 28-day windows."""
    return estimates.estimate_rolling_alerted_skus(
        read_bronze(spark, data_dir), *get_arrival_date_range(spark, data_dir)
    )


@query
def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of delay duration, per supplier and overall."""
    return estimates.estimate_delay_quantiles(read_events(spark, data_dir))


@query
def approx_frequent_alert_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the SKUs with the most frequent low-stock alerts in raw Bronze."""
    return estimates.find_frequent_alert_skus(read_bronze(spark, data_dir))


@query
def similar_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of suppliers with high SKU overlap that could substitute for each other."""
    return network.similar_suppliers(read_events(spark, data_dir))


@query
def supply_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the supplier-SKU graph."""
    return network.find_connected_components(read_events(spark, data_dir))


@query
def stock_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score suppliers and SKUs by their proximity to low-stock alerts in the order flow graph."""
    return network.compute_stock_risk_scores(read_events(spark, data_dir))


@query
def disruption_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how far a disruption at the most delayed supplier can propagate through shared SKUs."""
    return network.compute_disruption_reach(read_events(spark, data_dir))

"""Queries that load the star schema into a data lake or a SQL database."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.frames import union_all
from waybill.operators.decoding import decode_lines, filter_valid
from waybill.operators.gold import (
    STACKED_MEASURES,
    aggregate_metric,
    stack_metrics,
    to_gold,
)
from waybill.operators.serving import VIEWS, stack_facts
from waybill.operators.silver import clean_events, filter_by_type, to_silver
from waybill.plans import publish
from waybill.plans.ingest import load_lines, load_messages
from waybill.plans.repairs import apply_repairs
from waybill.plans.spellings import merge_duplicate_suppliers, read_merged_facts
from waybill.plans.transform import (
    apply_arrivals,
    load_silver,
    rebuild,
    restate_orders,
    write_silver,
)
from waybill.plans.warehouse import (
    extend_catalog,
    import_warehouse,
    get_id_high_water_marks,
    load_gold,
    read_merge_outcome,
)
from waybill.queries.common import INITIAL_LOAD_END_DATE, LOAD_TIME, new_lake, query
from waybill.schemas import (
    ALERTS,
    DELAYS,
    EVENT_SCHEMA,
    METRICS,
    ORDERS,
    SKUS,
    SUPPLIERS,
    WAREHOUSE_SCHEMAS,
    Catalog,
    Metric,
)
from waybill.session import run_in_parallel
from waybill.sources.database import Database, embedded_database
from waybill.sources.dataset import (
    read_bronze,
    read_events,
    read_table,
    read_tables,
    stream_table,
)
from waybill.sources.scratch import snapshot
from waybill.streaming.hybrid import run_hybrid


@query
def transform_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all of Bronze through Silver and Gold into the existing warehouse, and return its facts."""
    lake = new_lake(spark)
    import_warehouse(lake, read_tables(spark, data_dir))
    rebuild(lake, read_bronze(spark, data_dir), LOAD_TIME)
    return stack_facts(lake.read_warehouse())


@query
def hybrid_mode_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic while refreshing the existing warehouse until both are caught up, and return the facts."""
    lake = new_lake(spark)
    import_warehouse(lake, read_tables(spark, data_dir))
    messages = stream_table(spark, data_dir, "topic_messages")
    run_hybrid(lake, messages, ingest_every=None, refresh_every=1, load_time=LOAD_TIME)
    return stack_facts(lake.read_warehouse())


@query
def late_event_restatement(
    spark: SparkSession, data_dir: str, through: date = INITIAL_LOAD_END_DATE
) -> DataFrame:
    """Load events ingested on or before ``through``, then the rest, and return the restated order totals."""
    lake = new_lake(spark)
    bronze = read_bronze(spark, data_dir)
    apply_arrivals(lake, bronze.filter(F.col("ingest_date") <= through), LOAD_TIME)
    return restate_orders(
        lake, bronze.filter(F.col("ingest_date") > through), through, LOAD_TIME
    )


@query
def silver_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid landing file records to Silver, load them into the existing warehouse, and return its facts."""
    lake = new_lake(spark)
    import_warehouse(lake, read_tables(spark, data_dir))
    write_silver(
        lake.by_event_day,
        filter_valid(decode_lines(read_table(spark, data_dir, "landing_lines"))).select(
            *EVENT_SCHEMA
        ),
    )
    load_silver(lake, load_time=LOAD_TIME)
    return stack_facts(lake.read_warehouse())


@query
def reprocess_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both feeds, apply repairs to their rejected records, and return the restated daily facts."""
    lake = new_lake(spark)
    load_messages(lake, read_table(spark, data_dir, "topic_messages"))
    load_lines(lake, read_table(spark, data_dir, "landing_lines"))
    rebuild(lake, lake.bronze.read(), LOAD_TIME)
    repairs = read_tables(spark, data_dir, ["message_repairs", "line_repairs"])
    return apply_repairs(lake, union_all(repairs.values()), LOAD_TIME)


@query
def merge_supplier_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Bronze into the existing supplier facts, merge supplier name variants, and return the merged facts."""
    lake = new_lake(spark)
    import_warehouse(
        lake,
        read_tables(
            spark, data_dir, [SUPPLIERS.table, ORDERS.fact_table, DELAYS.fact_table]
        ),
    )
    max_existing_id = get_id_high_water_marks(lake)[SUPPLIERS.table]
    write_silver(lake.by_event_day, read_bronze(spark, data_dir), timed_only=True)
    load_silver(lake, load_time=LOAD_TIME, without=ALERTS.inputs)
    merge_duplicate_suppliers(lake, max_existing_id)
    return read_merged_facts(lake)


@query
def upsert_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert suppliers with orders or delays into the dimension table, and return it with new rows flagged."""
    return _run_catalog_load(spark, data_dir, SUPPLIERS)


@query
def upsert_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert SKUs with low-stock alerts into the dimension table, and return it with new rows flagged."""
    return _run_catalog_load(spark, data_dir, SKUS)


@query
def upsert_orders_created(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily order totals into the fact table, and report which rows were inserted, replaced or kept."""
    return _run_fact_merge(
        spark, data_dir, ORDERS, aggregate_metric(read_events(spark, data_dir), ORDERS)
    )


@query
def upsert_orders_delayed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert delay metrics by event date into the fact table, and report each row's merge action."""
    return _run_fact_merge(
        spark,
        data_dir,
        DELAYS,
        aggregate_metric(read_events(spark, data_dir), DELAYS, ["date"]),
    )


@query
def upsert_inventory_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert low-stock metrics by event date into the fact table, and report each row's merge action."""
    return _run_fact_merge(
        spark,
        data_dir,
        ALERTS,
        aggregate_metric(read_events(spark, data_dir), ALERTS, ["date"]),
    )


@query
def upsert_delay_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert delay metrics into the fact table as one snapshot per ingest date."""
    return _run_fact_merge(
        spark, data_dir, DELAYS, _build_arrival_snapshots(spark, data_dir, DELAYS)
    )


@query
def upsert_alert_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert low-stock metrics into the fact table as one snapshot per ingest date."""
    return _run_fact_merge(
        spark, data_dir, ALERTS, _build_arrival_snapshots(spark, data_dir, ALERTS)
    )


@query
def publish_to_database(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    through: date = INITIAL_LOAD_END_DATE,
) -> DataFrame:
    """Publish data ingested on or before ``through``, then all data, and return the facts from the database.

    Without a JDBC ``url``, this creates an embedded database, which requires a local session.
    """
    bronze = read_bronze(spark, data_dir)
    with _open_database(spark, url) as database:
        for batch in (bronze.filter(F.col("ingest_date") <= through), bronze):
            publish.publish(database, to_gold(clean_events(batch), ["date"]))
        read_actions = {
            table: partial(snapshot, publish.read_table(database, table))
            for table in WAREHOUSE_SCHEMAS
        }
        return stack_facts(run_in_parallel(spark, read_actions)).drop(
            "id", "created_at"
        )


@query
def scan_database_facts(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    start: date = date(2026, 1, 12),
    end: date = date(2026, 3, 8),
) -> DataFrame:
    """Export the stored facts to an empty database and read back a date range.

    Without a JDBC ``url``, this creates an embedded database, which requires a local session.
    """
    with _open_database(spark, url) as database:
        publish.export_facts(
            database,
            read_tables(spark, data_dir, [metric.fact_table for metric in METRICS]),
        )
        scans = {
            metric: publish.read_table(database, metric.fact_table, start, end)
            for metric in METRICS
        }
        facts = stack_metrics(scans, "fact")
        return snapshot(
            facts.select(
                "fact", "id", "day", "owner_id", *STACKED_MEASURES, "created_at"
            )
        )


@query
def publish_database_views(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Export the stored warehouse to an empty database, and return the union of the three database views.

    Without a JDBC ``url``, this creates an embedded database, which requires a local session.
    """
    column_mapping = dict.fromkeys(["supplier", "sku_code"], "name")
    column_mapping |= dict.fromkeys(
        ["total_orders", "delayed_events", "alerts"], "event_count"
    )
    with _open_database(spark, url) as database:
        publish.export_warehouse(database, read_tables(spark, data_dir))
        views = (
            database.read_view(name).withColumn("view_name", F.lit(name))
            for name in VIEWS
        )
        combined_views = union_all(
            view.withColumnsRenamed(column_mapping) for view in views
        )
        return snapshot(
            combined_views.select("view_name", "day", "name", *STACKED_MEASURES)
        )


def _run_catalog_load(
    spark: SparkSession, data_dir: str, catalog: Catalog
) -> DataFrame:
    lake = new_lake(spark)
    import_warehouse(lake, read_tables(spark, data_dir, [catalog.table]))
    max_existing_id = get_id_high_water_marks(lake)[catalog.table]
    event_types = [metric.event_type for metric in METRICS if metric.catalog == catalog]
    extend_catalog(
        lake,
        catalog,
        [filter_by_type(read_events(spark, data_dir), *event_types)],
        max_existing_id,
    )
    return (
        lake.catalogs[catalog]
        .read()
        .select(
            catalog.name_column, "id", (F.col("id") > max_existing_id).alias("is_new")
        )
    )


def _build_arrival_snapshots(
    spark: SparkSession, data_dir: str, metric: Metric
) -> DataFrame:
    group_columns = ["ingest_date"]
    gold = aggregate_metric(
        to_silver(read_bronze(spark, data_dir), group_columns), metric, group_columns
    )
    return gold.withColumnRenamed("ingest_date", "date")


def _run_fact_merge(
    spark: SparkSession, data_dir: str, metric: Metric, gold: DataFrame
) -> DataFrame:
    lake = new_lake(spark)
    import_warehouse(
        lake, read_tables(spark, data_dir, [metric.catalog.table, metric.fact_table])
    )
    merge_result = load_gold(lake, {metric: snapshot(gold)}, LOAD_TIME)[metric]
    columns = [
        "day",
        metric.catalog.event_field,
        "id",
        *metric.measures,
        "created_at",
        "action",
    ]
    return (
        read_merge_outcome(lake, merge_result)
        .select(*columns)
        .withColumnRenamed("sku", "sku_code")
    )


@contextmanager
def _open_database(spark: SparkSession, url: str | None) -> Iterator[Database]:
    if url:
        yield Database(spark, url)
    else:
        with embedded_database(spark) as database:
            yield database

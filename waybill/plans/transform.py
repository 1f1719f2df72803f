"""The transform cycle: process Bronze through Silver and Gold into the warehouse, partitioned by event day."""

import json
import logging
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from waybill.functions.aggregates import total
from waybill.functions.frames import conform_to_schema, union_all
from waybill.operators.gold import (
    aggregate_all_metrics,
    available_metrics,
    select_metric,
)
from waybill.operators.silver import (
    clean_events,
    find_invalid_timestamps,
    require_columns,
    to_partitioned_silver,
)
from waybill.operators.star import with_dimension_name
from waybill.plans.ingest import FileLoad, load_files
from waybill.plans.warehouse import load_gold
from waybill.schemas import EVENT_SCHEMA, ORDERS, Metric
from waybill.session import cached, run_in_parallel
from waybill.sources.lake import Lake, Layers
from waybill.sources.scratch import snapshot_with_metrics, snapshot, temporary_snapshots
from waybill.sources.table import Day, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CycleReport:
    """The event days processed by one cycle (``None`` for all) and the number of rows written at each stage.

    ``read`` counts the Silver rows aggregated into Gold. ``set_aside`` counts the fact rows quarantined because
    their mean overflows.
    """

    days: list[Day] | None
    read: int
    gold: dict[str, int]
    facts: dict[str, int]
    set_aside: int
    silver: int = 0
    rejected: int = 0


@dataclass(frozen=True)
class GoldWriteResult:
    """Result of :func:`write_gold`: the number of Silver rows read, and each table's new ``rows`` and row count.

    ``days`` lists the overwritten partitions, which now contain only those rows.
    """

    read: int
    rows: dict[Metric, DataFrame]
    written: dict[Metric, int]
    days: set[Day]


@dataclass(frozen=True)
class CleanArrivals:
    """Cleaned ``events`` from newly arrived Bronze rows, and the event ``days`` they cover."""

    events: DataFrame
    days: list[Day]


def write_silver(
    layers: Layers,
    bronze: DataFrame,
    time_ordered: bool = False,
    timed_only: bool = False,
) -> int:
    """Clean Bronze and write it to Silver, overwriting the partitions it has events for.

    ``bronze`` must contain the complete data for those partitions; use :func:`apply_arrivals` to merge incrementally.
    ``time_ordered`` sorts each file by event time. ``timed_only`` drops rows without a valid timestamp.
    """
    table = (
        replace(layers.silver, sort_by=["timestamp"]) if time_ordered else layers.silver
    )
    events = to_partitioned_silver(bronze, layers.scope)
    row_count = table.replace_partitions(
        events.dropna(subset="timestamp") if timed_only else events, lambda df: df
    )
    log.info("silver: %d rows written", row_count)
    return row_count


def reject_invalid_times(lake: Lake, bronze: DataFrame) -> int:
    """Quarantine Bronze rows with unparseable timestamps. This is a no-op if the column is already typed."""
    if require_columns(bronze).schema["timestamp"].dataType != StringType():
        return 0
    table = lake.rejected_events
    invalid = find_invalid_timestamps(bronze)
    if not table.holds():
        return table.append_missing(invalid)
    # Snapshot first: deduplicating against stored rejects takes several passes, and each would reparse all of Bronze.
    days_json = F.to_json(
        F.collect_set(F.array(F.col(table.partition_by).cast("string")))
    )
    rejects, stats = snapshot_with_metrics(
        conform_to_schema(invalid, table.schema), days=days_json
    )
    return table.append_missing(rejects, [day for (day,) in json.loads(stats["days"])])


def write_gold(
    layers: Layers, silver: DataFrame, days: Collection[Day] = ()
) -> GoldWriteResult:
    """Aggregate complete days of Silver into each Gold table its columns support, overwriting those partitions.

    Any ``days`` not present in ``silver`` are treated as having no events and are cleared.
    """
    partitions_json = F.to_json(
        F.collect_set(F.array(F.col(layers.scope).cast("string"), "gold_table"))
    )
    aggregated, stats = snapshot_with_metrics(
        aggregate_all_metrics(silver, layers.scope),
        read=total("event_count"),
        found=partitions_json,
    )
    populated_partitions = set(map(tuple, json.loads(stats["found"])))
    days = {day and str(day) for day in days} | {day for day, _ in populated_partitions}
    tables = {
        m: conform_to_schema(select_metric(aggregated, m), layers.gold[m].schema)
        for m in available_metrics(silver)
    }

    def write_metric(metric: Metric) -> int:
        # Clear stale rows from partitions that no longer have events of this type.
        empty_days = [
            day for day in days if (day, metric.name) not in populated_partitions
        ]
        layers.gold[metric].clear(empty_days)
        return (
            layers.gold[metric].replace_partitions(tables[metric])
            if len(empty_days) < len(days)
            else 0
        )

    row_counts = run_in_parallel(
        silver.sparkSession,
        {metric: partial(write_metric, metric) for metric in tables},
    )
    log.info(
        "gold: %d rows read, written %s",
        stats["read"],
        {metric.name: n for metric, n in row_counts.items()},
    )
    return GoldWriteResult(stats["read"], tables, row_counts, days)


def layer_row_counts(layers: Layers) -> DataFrame:
    """Return per-partition row counts for Silver and each Gold table."""
    tables = {"silver_rows": layers.silver} | {
        m.rows_column: table for m, table in layers.gold.items()
    }
    rows = union_all(
        table.read().select(layers.scope, F.lit(1).alias(name))
        for name, table in tables.items()
    )
    return rows.groupBy(layers.scope).agg(
        *(F.count(name).alias(name) for name in tables)
    )


def rebuild(
    lake: Lake, bronze: DataFrame, load_time: datetime | None = None
) -> CycleReport:
    """Run one cycle over all of Bronze, overwriting Silver and Gold for every day it has events for."""
    return _execute_cycle(
        lake,
        bronze,
        partial(write_silver, lake.by_event_day, bronze, timed_only=True),
        None,
        load_time,
    )


@contextmanager
def clean_arrivals(lake: Lake, bronze: DataFrame) -> Iterator[CleanArrivals]:
    """Clean newly arrived Bronze rows and cache them for the duration of the ``with`` block."""
    with cached(clean_events(bronze)) as events:
        yield CleanArrivals(events, lake.by_event_day.silver.days_of(events))


def apply_arrivals(
    lake: Lake,
    bronze: DataFrame,
    load_time: datetime | None = None,
    cleaned: CleanArrivals | None = None,
) -> CycleReport:
    """Run an incremental cycle over newly arrived Bronze rows, processing only the affected event days.

    Events already in Silver are skipped, and the affected days are then fully reaggregated. A late-arriving
    event therefore restates its own day, and full or partial reruns are idempotent.
    To avoid a scan, pass an existing :func:`clean_arrivals` result for ``bronze`` as ``cleaned``.
    """
    with nullcontext(cleaned) if cleaned else clean_arrivals(lake, bronze) as arrivals:
        merge = partial(_merge_into_silver, lake.by_event_day.silver, arrivals)
        return _execute_cycle(lake, bronze, merge, arrivals.days, load_time)


def load_silver(
    lake: Lake,
    days: list[Day] | None = None,
    load_time: datetime | None = None,
    without: Collection[str] = (),
) -> CycleReport:
    """Load the given Silver ``days`` (all by default) into Gold and the warehouse, however Silver was populated.

    Bronze is not read and Silver is not modified. Metrics that require a field listed in ``without`` are skipped.
    """
    layers = lake.by_event_day
    gold = write_gold(
        layers, layers.silver.read(days).drop(*without).filter("date IS NOT NULL")
    )
    # Reread from storage: a load makes several passes, and each pass over ``gold.rows`` would scan all three metrics.
    stored_gold = {
        metric: layers.gold[metric].read(gold.days)
        for metric in gold.rows
        if gold.written[metric]
    }
    merge_results = load_gold(lake, stored_gold, load_time)
    return CycleReport(
        days=days,
        read=gold.read,
        gold={metric.name: count for metric, count in gold.written.items()},
        facts={
            metric.name: merge_results[metric].changed if metric in merge_results else 0
            for metric in gold.rows
        },
        set_aside=sum(result.set_aside for result in merge_results.values()),
    )


def run_file_mode(
    lake: Lake, path: str, load_time: datetime | None = None
) -> tuple[FileLoad, CycleReport]:
    """Ingest JSON Lines files and process their arrival days through Silver and Gold into the warehouse."""
    file_load = load_files(lake, path)
    return file_load, apply_arrivals(lake, lake.bronze.read(file_load.days), load_time)


def capture_restated_facts(
    lake: Lake,
    metrics: Collection[Metric],
    days: list[Day],
    apply_changes: Callable[[], object],
) -> dict[Metric, DataFrame]:
    """Call ``apply_changes`` and return the fact rows in ``days`` whose count changed.

    Each row includes its dimension name and its previous measures as ``count_before`` and ``measure_before``,
    which are null for new rows.
    """

    def snapshot_facts(metric: Metric) -> DataFrame:
        lake.facts[metric].recover()
        measures = (
            f"{metric.count_column} AS count_before",
            f"{metric.measure_column} AS measure_before",
        )
        return snapshot(
            lake.facts[metric].read(days).selectExpr(*metric.fact_key, *measures)
        )

    def find_changed_facts(metric: Metric) -> DataFrame:
        joined = (
            lake.facts[metric]
            .read(days)
            .join(previous_facts[metric], metric.fact_key, "left")
        )
        changed = joined.filter(~F.equal_null("count_before", metric.count_column))
        return with_dimension_name(
            changed, metric.catalog, lake.catalogs[metric.catalog].read()
        )

    previous_facts = run_in_parallel(
        lake.spark, {metric: partial(snapshot_facts, metric) for metric in metrics}
    )
    apply_changes()
    return {metric: find_changed_facts(metric) for metric in metrics}


def restate_orders(
    lake: Lake, bronze: DataFrame, through: date, load_time: datetime | None = None
) -> DataFrame:
    """Apply newly arrived rows and return the restated daily order totals up to and including ``through``."""
    with clean_arrivals(lake, bronze) as cleaned:
        days = lake.by_event_day.silver.days_of(
            cleaned.events.filter(F.col("date") <= through)
        )
        run_cycle = partial(apply_arrivals, lake, bronze, load_time, cleaned)
        restated = capture_restated_facts(lake, [ORDERS], days, run_cycle)[ORDERS]
    return restated.select(
        "day", "supplier", "count_before", "measure_before", *ORDERS.measures
    ).toDF(
        "day", "supplier", "orders_before", "qty_before", "orders_after", "qty_after"
    )


def _merge_into_silver(silver: Table, arrivals: CleanArrivals) -> int:
    """Append events missing from Silver. New partitions skip the check for existing rows and its shuffles."""
    existing_days = silver.held_days(arrivals.days)
    if not existing_days or existing_days == arrivals.days:
        return silver.append_missing(arrivals.events, arrivals.days)
    day_exists = F.col("date").cast("string").isin(existing_days)
    return silver.append_missing(
        arrivals.events.filter(day_exists), existing_days
    ) + silver.append(arrivals.events.filter(~day_exists))


def _execute_cycle(
    lake: Lake,
    bronze: DataFrame,
    store_silver: Callable[[], int],
    days: list[Day] | None,
    load_time: datetime | None,
) -> CycleReport:
    """Write Silver and the rejects, then load Silver ``days`` (``None`` for all) into Gold and the warehouse."""
    lake.by_event_day.silver.recover()
    with temporary_snapshots(lake.spark):
        store_rejects = partial(reject_invalid_times, lake, bronze)
        row_counts = run_in_parallel(
            lake.spark, {"silver": store_silver, "rejected": store_rejects}
        )
        log.info("silver: %(silver)d rows written, %(rejected)d rejected", row_counts)
        return replace(
            load_silver(lake, days, load_time, set(EVENT_SCHEMA) - set(bronze.columns)),
            **row_counts,
        )

"""Star schema maintenance: loads only append to the catalogs (dimension tables) and upsert facts by day partition."""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.operators import star
from waybill.schemas import SUPPLIERS, WAREHOUSE_SCHEMAS, Catalog, Metric
from waybill.session import run_in_parallel
from waybill.sources.files import Location
from waybill.sources.lake import Lake
from waybill.sources.scratch import snapshot

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FactMergeResult:
    """Result of upserting into one fact table.

    Contains the source rows, the number of rows inserted or updated, the number quarantined because their
    measure overflows, and the table's id high-water mark before the load.
    """

    metric: Metric
    load: DataFrame
    changed: int
    set_aside: int
    last_id_before: int


def import_warehouse(lake: Lake, tables: Mapping[str, DataFrame]) -> None:
    """Import existing catalogs and facts, keyed by table name, preserving their ids. The import is idempotent."""
    for name in WAREHOUSE_SCHEMAS:
        _id_marker(lake, name).write_number(None)
    import_tasks = {
        name: partial(lake.warehouse[name].append_missing, df)
        for name, df in tables.items()
    }
    log.info("warehouse rows imported: %s", run_in_parallel(lake.spark, import_tasks))


def get_id_high_water_marks(lake: Lake) -> dict[str, int]:
    """Return an upper bound on the ids in each warehouse table, after recovering any interrupted rewrites.

    Loads advance the high-water mark before using new ids, so the tables are scanned only after an import.
    """
    for table in lake.warehouse.values():
        table.recover()
    high_water_marks = {
        name: _id_marker(lake, name).read_number() for name in WAREHOUSE_SCHEMAS
    }
    if missing := [name for name, mark in high_water_marks.items() if mark is None]:
        max_ids = star.get_max_ids(
            {
                name: table.read()
                for name, table in lake.warehouse.items()
                if table.holds()
            }
        )
        for name in missing:
            high_water_marks[name] = max_ids[name]
            _id_marker(lake, name).write_number(max_ids[name])
    return high_water_marks


def _id_marker(lake: Lake, table_name: str) -> Location:
    return lake.mark(f"last_id_of_{table_name}")


def extend_catalog(
    lake: Lake, catalog: Catalog, sources: Iterable[DataFrame], last_id: int
) -> int:
    """Append the names in ``sources`` that are missing from the catalog, and return the number added."""
    table = lake.catalogs[catalog]
    entries = star.build_new_catalog_entries(catalog, table.read(), sources, last_id)
    if entries.count:
        _id_marker(lake, catalog.table).write_number(entries.last_id)
        table.append(entries.rows)
    log.info("%s: %d entries added", catalog.table, entries.count)
    return entries.count


def load_gold(
    lake: Lake,
    gold: Mapping[Metric, DataFrame],
    load_time: datetime | None = None,
    snapshot_day: date | None = None,
) -> dict[Metric, FactMergeResult]:
    """Upsert Gold tables into the warehouse by day and name. They are read repeatedly, so materialize them first.

    Matched rows get the new measures and keep their ``id`` and ``created_at``; new rows are stamped with
    ``load_time``, which defaults to now. Rows whose mean overflows its column are quarantined in the lake's rejected
    facts. Catalogs are written before facts, so an interrupted load leaves no orphaned facts.
    Only changed partitions are rewritten, so a rerun writes nothing.
    """
    load_time = load_time or datetime.now(UTC)
    staged = {
        m: _resolve_supplier_aliases(
            lake, m, star.prepare_fact_load(df, m, snapshot_day)
        )
        for m, df in gold.items()
    }
    last_ids = get_id_high_water_marks(lake)

    def load_catalog(catalog: Catalog) -> int:
        sources = [df for metric, df in staged.items() if metric.catalog == catalog]
        return extend_catalog(lake, catalog, sources, last_ids[catalog.table])

    def upsert_facts(metric: Metric, stats: star.LoadStats) -> FactMergeResult:
        table = lake.facts[metric]
        source = star.drop_overflow_rows(staged[metric])
        last_id = last_ids[metric.fact_table]
        if stats.overflowing:
            set_aside(lake, metric, staged[metric])
        keyed_source = star.with_dimension_id(
            source, metric.catalog, lake.catalogs[metric.catalog].read()
        )
        upserts = star.build_fact_upserts(
            metric, keyed_source, stats.rows, table.read(stats.days), last_id, load_time
        )
        if upserts.count:
            _id_marker(lake, metric.fact_table).write_number(upserts.last_id)
            table.upsert(upserts.rows, metric.fact_key, upserts.days)
        log.info("%s: %d rows inserted or changed", metric.fact_table, upserts.count)
        return FactMergeResult(
            metric, source, upserts.count, stats.overflowing, last_id
        )

    catalog_tasks = {
        metric.catalog: partial(load_catalog, metric.catalog) for metric in staged
    }
    load_stats = run_in_parallel(
        lake.spark, catalog_tasks | {"extents": partial(star.extents, staged)}
    )["extents"]
    return run_in_parallel(
        lake.spark,
        {
            metric: partial(upsert_facts, metric, load_stats[metric])
            for metric in staged
        },
    )


def set_aside(lake: Lake, metric: Metric, source: DataFrame) -> None:
    """Quarantine rows whose measure overflows in the lake's rejected facts, and log a warning if any are new."""
    if added := lake.rejected_facts.append_missing(star.overflowing(source, metric)):
        log.warning(
            "%s: %d rows do not fit and are listed in %s",
            metric.fact_table,
            added,
            lake.rejected_facts.path,
        )


def _resolve_supplier_aliases(
    lake: Lake, metric: Metric, source: DataFrame
) -> DataFrame:
    """Map retired spellings to their canonical supplier, so a load does not reintroduce merged duplicates."""
    if metric.catalog != SUPPLIERS or not lake.retired_spellings.holds():
        return source
    aliases = (
        lake.retired_spellings.read()
        .selectExpr("spelling AS supplier", "supplier AS kept")
        .distinct()
    )
    joined = star.drop_overflow_rows(source).join(aliases, "supplier", "left")
    merged = joined.groupBy(
        "day", F.coalesce("kept", "supplier").alias("supplier")
    ).agg(*star.merge_measures(metric))
    return snapshot(merged.unionByName(source.filter("overflow IS NOT NULL")))


def read_stored_facts(lake: Lake, metric: Metric) -> DataFrame:
    """Return the stored fact rows that have a matching catalog entry, with their dimension name."""
    entries = lake.catalogs[metric.catalog].read()
    return star.with_dimension_name(lake.facts[metric].read(), metric.catalog, entries)


def read_merge_outcome(lake: Lake, result: FactMergeResult) -> DataFrame:
    """Return :func:`read_stored_facts` after a load, with an ``action`` of ``inserted``, ``replaced`` or ``kept``."""
    join_keys = ["day", result.metric.catalog.event_field]
    source_keys = result.load.select(*join_keys, F.lit(True).alias("offered"))
    action = (
        F.when(F.col("id") > result.last_id_before, "inserted")
        .when(F.col("offered"), "replaced")
        .otherwise("kept")
    )
    facts = read_stored_facts(lake, result.metric)
    return (
        facts.join(source_keys, join_keys, "left")
        .withColumn("action", action)
        .drop("offered")
    )

"""Supplier deduplication: merge name variants and their facts into a canonical catalog entry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.analytics.suppliers import find_name_variants
from waybill.operators import star
from waybill.operators.gold import stack_metrics
from waybill.plans.warehouse import (
    get_id_high_water_marks,
    set_aside,
    read_stored_facts,
)
from waybill.schemas import DELAYS, ORDERS, SUPPLIERS, Metric
from waybill.sources.lake import Lake
from waybill.sources.scratch import snapshot_with_count, snapshot

_METRICS = (ORDERS, DELAYS)


def merge_duplicate_suppliers(lake: Lake, max_established_id: int = 0) -> None:
    """Merge suppliers whose names differ only in case, whitespace or Unicode form, along with their facts.

    Each group's canonical entry is chosen by preferring an id up to ``max_established_id``, then the most events
    in Silver, then the name that sorts first. The mapping is persisted first, and later loads apply it. Facts are
    reassigned before any entry is deleted, so a rerun after an interruption completes the same merge.
    """
    # Called for its side effects: it recovers interrupted rewrites and ensures retired ids are never reused.
    get_id_high_water_marks(lake)
    lake.retired_spellings.recover()
    _select_canonical_suppliers(lake, max_established_id)
    aliases = lake.retired_spellings.read()
    for metric in _METRICS:
        _merge_supplier_facts(lake, metric, aliases)

    catalog = lake.catalogs[SUPPLIERS]
    retired_ids = aliases.selectExpr("retired_id AS id")
    if not catalog.read().join(retired_ids, "id", "left_semi").isEmpty():
        catalog.rewrite(catalog.read().join(retired_ids, "id", "left_anti"))


def read_merged_facts(lake: Lake) -> DataFrame:
    """Return the stored supplier facts, stacked, with each fact's source row count as ``merged_rows``."""
    source_counts = (
        lake.folded_facts.read()
        .groupBy("fact", "day", F.col("supplier_id").alias("owner_id"))
        .count()
    )
    facts = stack_metrics(
        {metric: read_stored_facts(lake, metric) for metric in _METRICS}, "fact"
    )
    return facts.join(source_counts, ["fact", "day", "owner_id"], "left").selectExpr(
        "fact",
        "day",
        "name AS supplier",
        "nvl(count, 1) AS merged_rows",
        "event_count",
        "total_qty",
        "avg_delay_days",
    )


def _select_canonical_suppliers(lake: Lake, max_established_id: int) -> None:
    existing_aliases = lake.retired_spellings.read()
    entries = (
        lake.catalogs[SUPPLIERS]
        .read()
        .join(existing_aliases.selectExpr("retired_id AS id"), "id", "left_anti")
    )
    events = lake.by_event_day.silver.read().join(
        entries.selectExpr("name AS supplier"), "supplier", "left_semi"
    )
    variants = find_name_variants(
        events, entries.filter(F.col("id") <= max_established_id)
    )
    candidates = entries.selectExpr("name AS spelling", "id AS retired_id").join(
        variants, "spelling", "left"
    )
    canonical_ids = entries.groupBy(F.col("name").alias("supplier")).agg(
        F.min("id").alias("supplier_id")
    )
    new_aliases, alias_count = snapshot_with_count(
        candidates.selectExpr(
            "spelling", "retired_id", "nvl(preferred, spelling) AS supplier"
        )
        .join(canonical_ids, "supplier")
        .filter("retired_id <> supplier_id")
    )
    if alias_count:
        # A previously canonical entry may now be retired, so remap its aliases to the new canonical entry.
        redirects = new_aliases.selectExpr(
            "retired_id AS supplier_id", "supplier AS heir", "supplier_id AS heir_id"
        )
        remapped_aliases = existing_aliases.join(
            redirects, "supplier_id", "left"
        ).selectExpr(
            "spelling",
            "retired_id",
            "nvl(heir, supplier) AS supplier",
            "nvl(heir_id, supplier_id) AS supplier_id",
        )
        lake.retired_spellings.rewrite(remapped_aliases.unionByName(new_aliases))


def _merge_supplier_facts(lake: Lake, metric: Metric, aliases: DataFrame) -> None:
    table = lake.facts[metric]
    id_mapping = aliases.selectExpr("retired_id AS supplier_id", "supplier_id AS heir")

    def remap_ids(facts: DataFrame) -> DataFrame:
        return facts.join(id_mapping, "supplier_id", "left").withColumn(
            "supplier_id", F.coalesce("heir", "supplier_id")
        )

    counts = (
        remap_ids(table.read())
        .groupBy(*metric.fact_key)
        .agg(F.expr("count(*) + count(heir) AS reasons"))
    )
    affected_keys = snapshot(counts.filter("reasons > 1").drop("reasons"))
    if not (days := table.days_of(affected_keys)):
        return
    affected, unaffected = (
        remap_ids(table.read(days)).join(affected_keys, metric.fact_key, how)
        for how in ("semi", "anti")
    )
    lake.folded_facts.append_missing(affected.withColumn("fact", F.lit(metric.name)))
    # Keep id and created_at from the canonical supplier's row, falling back to the variant row with the lowest id.
    identity = F.min(F.struct(F.isnotnull("heir"), "id", "created_at")).alias(
        "identity"
    )
    merged = affected.groupBy(*metric.fact_key).agg(
        identity, *star.merge_measures(metric)
    )
    merged = merged.select("*", "identity.id", "identity.created_at").drop("identity")
    merged, overflow_count = snapshot_with_count(merged, F.isnotnull("overflow"))
    if overflow_count:
        set_aside(
            lake,
            metric,
            star.with_dimension_name(
                merged, SUPPLIERS, lake.catalogs[SUPPLIERS].read()
            ),
        )
    table.rewrite(unaffected.drop("heir").unionByName(star.drop_overflow_rows(merged)))

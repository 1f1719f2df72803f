"""Warehouse data quality checks. Parquet enforces no constraints, so these count the rows a database would reject."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.aggregates import total
from waybill.functions.frames import union_all
from waybill.operators.gold import stack_metrics
from waybill.operators.serving import Tables, facts_with_names
from waybill.operators.silver import filter_by_type
from waybill.schemas import CATALOGS, METRICS
from waybill.sources.scratch import snapshot


def count_constraint_violations(tables: Tables) -> DataFrame:
    """Count violations per table and rule (``not_null``, ``primary_key``, ``unique``, ``foreign_key``).

    A duplicate key counts once for each row after the first. A null in a key violates only ``not_null``.
    """
    unique_keys = {catalog.table: [catalog.name_column] for catalog in CATALOGS}
    unique_keys |= {metric.fact_table: metric.fact_key for metric in METRICS}
    checks = []
    for table, key_columns in unique_keys.items():
        df = tables[table]
        checks += [
            _summarize_violations(
                table,
                "not_null",
                df.withColumn("count", F.lit(1)),
                _has_null(df.columns).cast("int"),
            ),
            _check_unique_key(table, "primary_key", df, ["id"]),
            _check_unique_key(table, "unique", df, key_columns),
        ]
    for metric in METRICS:
        foreign_key = metric.catalog.owner_column
        catalog_keys = (
            tables[metric.catalog.table]
            .selectExpr(f"id AS {foreign_key}", "true AS listed")
            .distinct()
        )
        key_counts = (
            tables[metric.fact_table]
            .groupBy(foreign_key)
            .count()
            .join(catalog_keys, foreign_key, "left")
        )
        orphan_count = F.when(
            F.isnotnull(foreign_key) & F.isnull("listed"), F.col("count")
        )
        checks.append(
            _summarize_violations(
                metric.fact_table, "foreign_key", key_counts, orphan_count
            )
        )
    return union_all(checks)


def reconcile(tables: Tables, events: DataFrame) -> DataFrame:
    """Return the days and names whose stored count differs from the count recomputed from ``events``.

    For each fact, only days present on both sides are compared. ``status`` is ``missing_fact``,
    ``missing_events`` or ``differs``.
    """
    key_columns = ["fact", "day", "name"]
    stored_facts = stack_metrics(
        {metric: facts_with_names(tables, metric) for metric in METRICS}, "fact"
    )

    def select_by_event_type(get_value) -> Column:
        return F.coalesce(
            *(
                F.when(F.col("event_type") == m.event_type, get_value(m))
                for m in METRICS
            )
        )

    metric_events = filter_by_type(
        events, *(metric.event_type for metric in METRICS)
    ).select(
        select_by_event_type(lambda metric: metric.name).alias("fact"),
        F.col("date").alias("day"),
        select_by_event_type(lambda metric: F.col(metric.catalog.event_field)).alias(
            "name"
        ),
        F.lit(1).alias("event_count"),
    )
    counts = snapshot(
        union_all(
            [
                stored_facts.selectExpr(*key_columns, "event_count AS stored_count"),
                metric_events.filter("name IS NOT NULL"),
            ]
        )
        .groupBy(*key_columns)
        .agg(
            F.sum("stored_count").alias("stored_count"),
            F.sum("event_count").alias("event_count"),
        )
    )
    shared_days = (
        counts.groupBy("fact", "day")
        .agg(
            F.expr("count(stored_count) > 0 AND count(event_count) > 0").alias("shared")
        )
        .filter("shared")
    )
    status = (
        F.when(F.isnull("stored_count"), "missing_fact")
        .when(F.isnull("event_count"), "missing_events")
        .otherwise("differs")
    )
    # The broadcast side is small: at most three rows per calendar day.
    mismatches = counts.filter("NOT stored_count <=> event_count")
    return mismatches.join(
        F.broadcast(shared_days), ["fact", "day"], "left_semi"
    ).withColumn("status", status)


def _has_null(columns: list[str]) -> Column:
    return F.expr(" OR ".join(f"{name} IS NULL" for name in columns))


def _check_unique_key(
    table: str, rule: str, df: DataFrame, key_columns: list[str]
) -> DataFrame:
    return _summarize_violations(
        table,
        rule,
        df.groupBy(*key_columns).count(),
        F.when(~_has_null(key_columns), F.col("count") - 1),
    )


def _summarize_violations(
    table: str, rule: str, group_counts: DataFrame, violations: Column
) -> DataFrame:
    """Total the rows checked and the violations for one rule. Each input row represents ``count`` table rows."""
    return group_counts.select(
        F.lit(table).alias("table_name"),
        F.lit(rule).alias("rule"),
        total("count").alias("rows_checked"),
        total(violations).alias("violations"),
    )

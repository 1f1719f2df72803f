"""Build star schema change sets from Gold rows, for either a Parquet or a database warehouse."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from waybill.functions.frames import conform_to_schema, union_all
from waybill.functions.times import utc_date
from waybill.operators.ordered import new_id_upper_bound, with_new_ids
from waybill.schemas import DELAYS, METRICS, WAREHOUSE_SCHEMAS, Catalog, Metric
from waybill.sources.scratch import snapshot_with_count, snapshot_with_metrics


class ChangeSet(NamedTuple):
    """Rows to write to a warehouse table. They no longer depend on that table, so it is safe to modify.

    ``last_id`` is the maximum id in use after the write, and ``days`` holds the dates of fact rows as strings.
    """

    rows: DataFrame
    count: int
    last_id: int
    days: Sequence[str] = ()


class LoadStats(NamedTuple):
    """Statistics for :func:`prepare_fact_load` output. Days are strings, as bad clocks can exceed Python's range."""

    days: list[str]
    rows: int
    overflowing: int


def prepare_fact_load(
    gold: DataFrame, metric: Metric, snapshot_day: date | None = None
) -> DataFrame:
    """Convert Gold rows to fact load columns: ``day``, the dimension name, both measures, and ``overflow``.

    ``day`` comes from the row's ``date``, either typed or an ISO string. Delay and alert rows without one use
    ``snapshot_day``, which defaults to today in UTC. Orders without a date and rows without a name are
    dropped. Missing or null measures are stored as 0. Means are rounded to four decimal places, half away
    from zero. If a value then overflows its column type, the row cannot be stored: its measure is
    null, and ``overflow`` holds the original value.
    """
    column_types = {field.name: field.dataType for field in gold.schema}

    def col_or_null(name: str) -> Column:
        return F.col(name) if name in column_types else F.lit(None)

    day = (
        utc_date("date")
        if column_types.get("date") == TimestampType()
        else col_or_null("date").cast("date")
    )
    if not metric.always_daily:
        day = F.coalesce(day, F.lit(snapshot_day or datetime.now(UTC).date()))
    name_col = metric.catalog.event_field
    measures = cast_measures(metric, *map(col_or_null, metric.measures))
    return gold.select(day.alias("day"), name_col, *measures).filter(
        F.isnotnull("day") & F.isnotnull(name_col)
    )


def cast_measures(metric: Metric, count: Column, measure: Column) -> list[Column]:
    """Cast both measures to their storage types and add ``overflow``, as described in :func:`prepare_fact_load`."""
    typed_measure = F.coalesce(measure, F.lit(0)).try_cast(metric.fact_type)
    return [
        F.coalesce(count, F.lit(0)).cast("bigint").alias(metric.count_column),
        typed_measure.alias(metric.measure_column),
        F.when(typed_measure.isNull(), measure.cast("double")).alias("overflow"),
    ]


def merge_measures(metric: Metric) -> list[Column]:
    """Aggregate several supplier facts into one set of :func:`cast_measures` columns. Means are weighted by count."""
    count, measure = metric.measures
    if metric != DELAYS:
        return cast_measures(metric, F.sum(count), F.sum(measure))
    # Round in integer ten-thousandths, because decimal division would round twice.
    scaled_sum = f"sum(CAST({measure} * 10000 AS decimal(10, 0)) * {count})"
    mean = f"(2 * {scaled_sum} + int(sign({scaled_sum})) * abs(sum({count}))) div (2 * nullif(sum({count}), 0)) * 0.0001"
    return cast_measures(
        metric, F.sum(count), F.expr(f"if(count(*) = 1, max({measure}), {mean})")
    )


def drop_overflow_rows(load_df: DataFrame) -> DataFrame:
    """Drop the rows from :func:`prepare_fact_load` whose measure overflows its column type."""
    return load_df.filter("overflow IS NULL").drop("overflow")


def overflowing(load_df: DataFrame, metric: Metric) -> DataFrame:
    """Return the overflow rows with their ``fact``, ``day``, ``name``, ``event_count`` and original ``measure``."""
    return load_df.filter("overflow IS NOT NULL").selectExpr(
        f"'{metric.name}' AS fact",
        "day",
        f"{metric.catalog.event_field} AS name",
        f"{metric.count_column} AS event_count",
        "overflow AS measure",
    )


def extents(loads: Mapping[Metric, DataFrame]) -> dict[Metric, LoadStats]:
    """Compute statistics for all loads in one job. Only one row per metric and day is collected to the driver."""
    load_dfs = [
        df.selectExpr(f"'{m.name}' AS fact", "string(day) AS day", "overflow")
        for m, df in loads.items()
    ]
    count_exprs = F.count("*").alias("rows"), F.count("overflow").alias("overflowing")
    daily_counts = (
        union_all(load_dfs).groupBy("fact", "day").agg(*count_exprs).collect()
        if load_dfs
        else []
    )

    def build_stats(rows: list[Row]) -> LoadStats:
        return LoadStats(
            [row.day for row in rows],
            sum(row.rows for row in rows),
            sum(row.overflowing for row in rows),
        )

    return {
        metric: build_stats([row for row in daily_counts if row.fact == metric.name])
        for metric in loads
    }


def get_max_ids(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Return the maximum id in use for each warehouse table, or 0 if the table is empty or not provided.

    A catalog id is in use if any fact references it, even when the catalog row is missing. Reusing it for a
    new name would attribute those orphan facts to the wrong supplier or SKU.
    """
    catalogs = {metric.fact_table: metric.catalog for metric in METRICS}

    def select_ids(table: str, df: DataFrame) -> DataFrame:
        id_cols = {table: "id"} | (
            {catalogs[table].table: catalogs[table].owner_column}
            if table in catalogs
            else {}
        )
        return df.select(
            *(
                F.col(column).cast("bigint").alias(name)
                for name, column in id_cols.items()
            )
        )

    if not tables:
        return dict.fromkeys(WAREHOUSE_SCHEMAS, 0)
    ids = conform_to_schema(
        union_all(select_ids(*item) for item in tables.items()),
        dict.fromkeys(WAREHOUSE_SCHEMAS, "bigint"),
    )
    return (
        ids.select(
            *(
                F.greatest(F.max(name), F.lit(0)).alias(name)
                for name in WAREHOUSE_SCHEMAS
            )
        )
        .first()
        .asDict()
    )


def build_new_catalog_entries(
    catalog: Catalog, dim_df: DataFrame, sources: Iterable[DataFrame], last_id: int
) -> ChangeSet:
    """Build catalog rows, with ids above ``last_id``, for the names in ``sources`` that are missing from ``dim_df``.

    Names are matched exactly, so the empty string and case or whitespace variants each get their own entry.
    """
    name_col = catalog.name_column
    names = union_all(
        df.selectExpr(f"{catalog.event_field} AS {name_col}") for df in sources
    )
    new_names, count = snapshot_with_count(
        names.dropna().distinct().join(dim_df, name_col, "left_anti")
    )
    new_entries = with_new_ids(
        new_names.selectExpr("bigint(NULL) AS id", name_col), [name_col], last_id, count
    )
    return ChangeSet(
        new_entries, count, new_id_upper_bound(new_entries, last_id, count)
    )


def with_dimension_id(
    load_df: DataFrame, catalog: Catalog, dim_df: DataFrame
) -> DataFrame:
    """Replace each row's name with its dimension id, using the lowest id if the name has duplicate entries."""
    id_lookup = dim_df.groupBy(
        F.col(catalog.name_column).alias(catalog.event_field)
    ).agg(F.min("id").alias(catalog.owner_column))
    return load_df.join(id_lookup, catalog.event_field).drop(catalog.event_field)


def with_dimension_name(
    facts: DataFrame, catalog: Catalog, dim_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``supplier`` or ``sku`` to fact rows. By default, facts with no matching dimension row are dropped."""
    name_lookup = dim_df.select(
        F.col("id").alias(catalog.owner_column),
        F.col(catalog.name_column).alias(catalog.event_field),
    )
    return facts.join(name_lookup, catalog.owner_column, how)


def build_fact_upserts(
    metric: Metric,
    load_df: DataFrame,
    row_count: int,
    target_df: DataFrame,
    last_id: int,
    load_time: datetime,
) -> ChangeSet:
    """Build upserts for the rows of ``load_df`` (``row_count`` in total) that are new or differ from ``target_df``.

    An update overwrites both measures, rather than adding to them, and preserves ``id`` and
    ``created_at``. An insert gets an id above ``last_id`` and ``load_time`` as its ``created_at``. Duplicate keys
    (day and dimension id) fail the load, since a DataFrame is unordered and last-write-wins is undefined.
    """
    duplicate_error = F.raise_error(
        f"a load of {metric.fact_table} holds two rows for one day and name"
    )
    unique_df = load_df.groupBy(*metric.fact_key).agg(
        *(
            F.when(F.count("*") == 1, F.max(name))
            .otherwise(duplicate_error)
            .alias(name)
            for name in metric.measures
        )
    )
    existing_df = target_df.select(
        "id", *metric.fact_key, "created_at", F.struct(*metric.measures).alias("before")
    )
    joined_df = unique_df.join(existing_df, metric.fact_key, "left")
    changed_df = joined_df.filter(~F.equal_null("before", F.struct(*metric.measures)))
    numbered_df = with_new_ids(
        changed_df.select(*metric.fact_schema), metric.fact_key, last_id, row_count
    )
    upserts, stats = snapshot_with_metrics(
        numbered_df.withColumn(
            "created_at", F.coalesce("created_at", F.lit(load_time))
        ),
        count=F.count("*"),
        last_id=F.greatest(F.max("id"), F.lit(last_id)),
        days=F.concat_ws(" ", F.collect_set(F.col("day").cast("string"))),
    )
    return ChangeSet(upserts, stats["count"], stats["last_id"], stats["days"].split())

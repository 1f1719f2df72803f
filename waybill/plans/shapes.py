"""Schema inference and wide tables for JSON records with varying keys, to discover and retain all source fields.

Every key becomes a column with a sanitized, unique name. The original ``key`` is stored in the column metadata,
so :func:`map_keys_to_columns` can recover it in a later session.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from waybill.functions.records import (
    is_strict_json_object,
    extract_json_members,
    json_value_type,
    source_text,
)
from waybill.operators.decoding import decode_lines
from waybill.operators.silver import to_partitioned_silver
from waybill.schemas import EVENT_SCHEMA, LINEAGE_SCHEMA
from waybill.sources.scratch import snapshot

# Approximate limit on the number of columns that Spark's planner can handle.
MAX_COLUMNS = 50_000

_LINE_KEY_COLUMNS = ("file_name", "line_no")


def describe_fields(objects: DataFrame) -> DataFrame:
    """Return the inferred common type and the record and file counts for each key in the ``members`` column."""
    column_type = F.expr("""CASE WHEN min(kind) = max(kind) THEN min(kind)
                WHEN min(kind) = 'integer' AND max(kind) = 'number' THEN 'number'
                ELSE 'string' END""")
    file_stats = (
        objects.select("file_name", F.inline("members"))
        .groupBy(
            F.col("key").alias("field"),
            json_value_type(F.col("source")).alias("kind"),
            "file_name",
        )
        .agg(
            F.count("*").alias("records"),
            F.expr("bool_or(try_cast(source AS bigint) IS NULL)").alias("unfit"),
        )
    )
    return file_stats.groupBy("field").agg(
        column_type.alias("column_type"),
        F.sum("records").alias("records"),
        F.expr("sum(if(kind IS NULL, 0, records))").alias("non_null"),
        F.count_distinct("file_name").alias("files"),
        F.expr("bool_or(kind <=> 'integer' AND unfit)").alias("beyond_64_bits"),
    )


def unify_schemas(lines: DataFrame, path: str) -> DataFrame:
    """Write a new table at ``path`` with a row per JSON object and a column per key, and return field statistics.

    Missing keys become null. Mixed-type values, objects, arrays and integers beyond 64 bits are stored as strings.
    """
    objects = lines.filter(is_strict_json_object(F.col("line_text")))
    objects = snapshot(
        objects.select(
            *_LINE_KEY_COLUMNS, extract_json_members("line_text").alias("members")
        )
    )
    fields = snapshot(describe_fields(objects))
    stored_type = """CASE WHEN beyond_64_bits THEN 'string' WHEN column_type = 'integer' THEN 'bigint'
                          WHEN column_type = 'number' THEN 'double' WHEN column_type = 'boolean' THEN 'boolean'
                          ELSE 'string' END"""
    _expand_members(
        objects, fields.selectExpr("field", stored_type), _LINE_KEY_COLUMNS
    ).write.parquet(path)
    return fields.drop("beyond_64_bits")


def load_with_extra_fields(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write valid lines to new ``bronze`` and ``silver`` tables in ``output_dir``, and return the stored Silver.

    Each key outside the event schema becomes a column: numeric if all its values are numbers, otherwise string.
    Events that differ only in an extra column are not treated as duplicates in Silver.
    """
    extra_fields = F.filter(
        extract_json_members("raw"), lambda member: ~member["key"].isin(*EVENT_SCHEMA)
    ).alias("members")
    records = snapshot(
        decode_lines(lines)
        .filter("reason IS NULL")
        .select(*EVENT_SCHEMA, *_LINE_KEY_COLUMNS, "ingest_date", extra_fields)
    )
    stored_type = """CASE WHEN column_type = 'integer' AND NOT beyond_64_bits THEN 'bigint'
                          WHEN column_type IN ('integer', 'number') THEN 'double' ELSE 'string' END"""
    wide = _expand_members(
        records,
        describe_fields(records).selectExpr("field", stored_type),
        [*EVENT_SCHEMA, *LINEAGE_SCHEMA, "date"],
    )
    bronze = _write_and_reload(
        wide.hint("rebalance", "ingest_date"), f"{output_dir}/bronze", "ingest_date"
    )
    return _write_and_reload(
        to_partitioned_silver(bronze, "date"), f"{output_dir}/silver", "date"
    )


def map_keys_to_columns(df: DataFrame) -> dict[str, str]:
    """Map each original JSON key to its column name in a wide table."""
    return {
        field.metadata["key"]: field.name
        for field in df.schema
        if "key" in field.metadata
    }


def unpivot_extra_fields(silver: DataFrame) -> DataFrame:
    """Unpivot wide Silver to one row per event and non-null extra field. Events with none get one row of nulls."""
    string_columns = {
        field.name for field in silver.schema if field.dataType == StringType()
    }

    def build_entry(key: str, name: str) -> Column:
        values = (F.lit(None), name) if name in string_columns else (name, F.lit(None))
        return F.struct(F.lit(key), *values).cast(entry_type)

    entry_type = "struct<field: string, number_value: double, text_value: string>"
    entries = F.array(
        *(build_entry(*pair) for pair in map_keys_to_columns(silver).items())
    ).cast(f"array<{entry_type}>")
    non_null = F.filter(
        entries,
        lambda entry: entry["number_value"].isNotNull()
        | entry["text_value"].isNotNull(),
    )
    return silver.select("event_id", "timestamp", F.inline_outer(non_null))


def _expand_members(
    df: DataFrame, key_types: DataFrame, reserved_names: Iterable[str]
) -> DataFrame:
    """Replace ``members`` with one typed column for each (key, type) row in ``key_types``."""
    keys = sorted(key_types.take(MAX_COLUMNS + 1))
    if len(keys) > MAX_COLUMNS:
        raise ValueError(
            f"the records use over {MAX_COLUMNS} different keys, and no table can have a column for each"
        )
    used_names = set(reserved_names)
    values = F.col("members")
    columns = [
        values[key]
        .cast(dtype)
        .alias(_unique_column_name(key, used_names), metadata={"key": key})
        for key, dtype in keys
    ]
    members_map = F.map_from_arrays(
        "members.key", F.transform("members.source", source_text)
    )
    return df.withColumn("members", members_map).select(
        *df.drop("members").columns, *columns
    )


def _write_and_reload(df: DataFrame, path: str, partition_column: str) -> DataFrame:
    df.write.partitionBy(partition_column).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _unique_column_name(key: str, used_names: set[str]) -> str:
    """Sanitize a key into a case-insensitively unique column name, and record it in ``used_names``."""
    base_name = name = re.sub(r"\W", "_", key, flags=re.ASCII).lstrip("_") or "key"
    suffix = 1
    while name.lower() in used_names:
        suffix += 1
        name = f"{base_name}_{suffix}"
    used_names.add(name.lower())
    return name

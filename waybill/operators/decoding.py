"""Decode raw messages and file lines into typed events, with a rejection reason for each invalid record."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.frames import conform_to_schema, evaluate_once
from waybill.functions.records import (
    is_blank,
    is_integer_or_null,
    is_strict_json_object,
    extract_json_members,
    source_text,
    with_strict_json_object,
)
from waybill.functions.times import parse_instant, parse_instant_strict, utc_date
from waybill.schemas import EVENT_SCHEMA, REJECT_SCHEMA

MALFORMED = "malformed"
BAD_TYPE = "bad_type"
BAD_TIMESTAMP = "bad_timestamp"

_INTEGER_FIELDS = ("qty", "threshold")
# Matches the start of an array, object, infinity, fraction or negative zero as reserialized by the parser.
_RESERIALIZED_PATTERN = r'(?dm)^(?:[\[{"]|-?\d++\.|0$)'


def decode_records(
    records: DataFrame, extra_fields: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Parse the event fields from column ``raw`` and add ``reason``, which is null for a valid record.

    The rejection reason is the first that applies:

    * ``malformed``: null, not UTF-8, or not exactly one strict JSON object;
    * ``bad_type``: ``qty`` or ``threshold`` is neither null nor a 64-bit integer literal;
    * ``bad_timestamp``: ``timestamp`` is neither null nor an ISO 8601 string with an offset.

    Missing keys become null, duplicate keys take the last value, and a non-string value in a text field keeps
    its original JSON text. Keys that are neither event fields nor ``extra_fields`` are ignored.
    With ``strict``, a bad timestamp fails the query instead, with an error that includes the value.
    """
    text_fields = [
        name for name in (*EVENT_SCHEMA, *extra_fields) if name not in _INTEGER_FIELDS
    ]
    json_schema = dict.fromkeys(text_fields, "string") | dict.fromkeys(
        _INTEGER_FIELDS, "variant"
    )
    text_df = records.withColumn(
        "_text", F.try_validate_utf8(F.col("raw").cast("string"))
    )
    json_df = with_strict_json_object(text_df, "_record", F.col("_text"), json_schema)

    record = F.col("_record")
    parse_timestamp = parse_instant_strict if strict else parse_instant
    parsed_df = json_df.withColumn(
        "_record", evaluate_once(_extract_original_fields(text_fields))
    )
    parsed_df = parsed_df.withColumn(
        "_instant", evaluate_once(parse_timestamp(record["timestamp"]))
    )
    reason = (
        F.when(record.isNull(), MALFORMED)
        .when(~record["_well_typed"], BAD_TYPE)
        .when(record["timestamp"].isNotNull() & F.isnull("_instant"), BAD_TIMESTAMP)
    )
    fields = {name: record[name] for name in (*EVENT_SCHEMA, *extra_fields)}
    fields |= {"timestamp": F.col("_instant"), "reason": reason}
    return parsed_df.withColumns(fields).drop("_text", "_record", "_instant")


def _extract_original_fields(text_fields: Sequence[str]) -> Column:
    """Return a struct of the ``_record`` fields and a ``_well_typed`` flag, or null if ``_text`` is malformed.

    Spark's parser reserializes numbers and nested values in text fields, and rejects some valid JSON, such as
    deeply nested or very long values. Only those rare records are reparsed token by token.
    """
    record = F.col("_record")
    field_names = [*text_fields, *_INTEGER_FIELDS, "_well_typed"]

    def build_struct(
        texts: list[Column], integers: list[Column], type_checks: list[Column]
    ) -> Column:
        values = [
            *texts,
            *(value.try_cast("bigint") for value in integers),
            reduce(and_, type_checks),
        ]
        return F.struct(
            *(
                value.alias(name)
                for value, name in zip(values, field_names, strict=True)
            )
        )

    def parse_members(members: Column) -> Column:
        integers = [
            F.when(members[name] != "null", members[name]) for name in _INTEGER_FIELDS
        ]
        type_checks = [
            value.isNull() | value.try_cast("bigint").isNotNull() for value in integers
        ]
        return build_struct(
            [source_text(members[name]) for name in text_fields], integers, type_checks
        )

    texts = [record[name] for name in text_fields]
    variants = [record[name] for name in _INTEGER_FIELDS]
    maybe_reserialized = F.concat_ws("\n", *texts).rlike(_RESERIALIZED_PATTERN)
    needs_reparse = F.when(
        record.isNull(), is_strict_json_object(F.col("_text"))
    ).otherwise(maybe_reserialized)
    return F.when(
        needs_reparse,
        F.transform(
            F.array(F.map_from_entries(extract_json_members("_text"))), parse_members
        )[0],
    ).when(
        record.isNotNull(),
        build_struct(texts, variants, list(map(is_integer_or_null, variants))),
    )


def decode_messages(
    messages: DataFrame, extra_fields: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Decode topic messages, setting ``ingest_date`` to the UTC date the broker received each one."""
    raw_df = messages.withColumnRenamed("payload", "raw").withColumn(
        "ingest_date", utc_date("received_at")
    )
    return decode_records(raw_df, extra_fields, strict)


def decode_lines(lines: DataFrame, extra_fields: Sequence[str] = ()) -> DataFrame:
    """Decode non-blank file lines, setting ``ingest_date`` to the UTC date each one landed."""
    raw_df = lines.filter(~is_blank(F.col("line_text"))).withColumnRenamed(
        "line_text", "raw"
    )
    return decode_records(
        raw_df.withColumn("ingest_date", utc_date("landed_at")), extra_fields
    )


def filter_valid(records: DataFrame) -> DataFrame:
    """Return the decoded records that passed validation."""
    return records.filter("reason IS NULL").drop("reason", "raw")


def require_valid(records: DataFrame) -> DataFrame:
    """Like :func:`filter_valid`, but fail the query on the first invalid record."""
    error_msg = F.concat(
        "reason", F.lit(" record: "), F.make_valid_utf8(F.expr("nvl(string(raw), '')"))
    )
    return records.filter(F.isnull(F.assert_true(F.isnull("reason"), error_msg))).drop(
        "reason", "raw"
    )


def rejected(records: DataFrame) -> DataFrame:
    """Return invalid messages or lines with their source position, rejection reason and original bytes."""
    return conform_to_schema(
        with_source_position(records.filter("reason IS NOT NULL")), REJECT_SCHEMA
    )


def with_source_position(records: DataFrame) -> DataFrame:
    """Add ``source``, ``origin`` and ``position``, which identify messages and file lines in a common format."""
    available_cols = set(records.columns)
    partition, offset, file, line = (
        F.col(name) if name in available_cols else F.lit(None)
        for name in ("partition_no", "msg_offset", "file_name", "line_no")
    )
    return records.withColumns(
        {
            "source": F.when(offset.isNull(), "file").otherwise("topic"),
            "origin": F.coalesce(partition.cast("string"), file),
            "position": F.coalesce(offset, line),
        }
    )

"""Strict JSON parsing and serialization.

Spark's JSON reader is permissive: it accepts single quotes, ``NaN`` and trailing content after the first object.
An event feed needs strict parsing, or the second of two concatenated messages would be silently dropped.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.frames import evaluate_once
from waybill.schemas import Schema, to_ddl

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)
)
_JSON_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[{}\[\],:]|[^\s"{}\[\],:]++'


def with_strict_json_object(
    df: DataFrame, col_name: str, text: Column, schema: Schema
) -> DataFrame:
    """Parse ``text`` with ``schema`` into struct column ``col_name``; null unless it is one strict JSON object."""
    envelope_df = df.withColumn(
        col_name, evaluate_once(_parse_in_envelope(text, schema))
    )
    return envelope_df.withColumn(
        col_name, evaluate_once(_unwrap_envelope(F.col(col_name), text))
    )


def is_strict_json_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one strict JSON object, regardless of value types, depth or length."""
    return _unwrap_envelope(
        _parse_in_envelope(text, {}, **_UNLIMITED_JSON_OPTIONS), text
    ).isNotNull()


def _parse_in_envelope(text: Column, schema: Schema, **options: str) -> Column:
    """Parse ``text`` as the first element of an array, followed by a sentinel holding its checksum.

    The sentinel is the second and last element only if ``text`` contains exactly one JSON value.
    """
    return F.from_json(
        F.concat(
            F.lit('{"__items__":['),
            text,
            F.lit(',{"__seal__":"'),
            _checksum(text),
            F.lit('"}]}'),
        ),
        f"__items__ array<struct<{to_ddl(schema | {'__seal__': 'string'})}>>, __error__ string",
        _STRICT_JSON_OPTIONS | options | {"columnNameOfCorruptRecord": "__error__"},
    )


def _unwrap_envelope(envelope: Column, text: Column) -> Column:
    items = envelope["__items__"]
    has_valid_sentinel = (F.size(items) == 2) & (
        F.get(items, 1)["__seal__"] == _checksum(text)
    )
    return F.when(envelope["__error__"].isNull() & has_valid_sentinel, F.get(items, 0))


def _checksum(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def is_integer_or_null(value: Column) -> Column:
    """Check whether a variant is SQL null, JSON null, or an integer literal that fits in 64 bits."""
    return value.isNull() | F.schema_of_variant(value).isin("BIGINT", "VOID")


def extract_json_members(text: str) -> Column:
    """Extract the top-level ``key`` and ``source`` pairs from the strict JSON object in column ``text``.

    ``source`` is the raw JSON value with whitespace between tokens removed. Spark's parser would normalize
    it, e.g. ``1.50`` to ``1.5``. For duplicate keys, only the last pair is kept.
    """
    # Token positions of the opening brace, each top-level comma and the closing brace.
    delimiters = """aggregate(tokens, (0 AS depth, 1 AS at, array(1) AS cuts), (state, token) -> (
        state.depth + CASE WHEN token IN ('{', '[') THEN 1 WHEN token IN ('}', ']') THEN -1 ELSE 0 END AS depth,
        state.at + 1 AS at,
        if(state.depth = 1 AND token IN (',', '}') AND state.at > 2, concat(state.cuts, array(state.at)), state.cuts)
            AS cuts)).cuts"""
    pairs = f"""transform(slice(cuts, 2, size(cuts)), (cut, i) -> (
        {_unquote("tokens[cuts[i]]")} AS key,
        array_join(slice(tokens, cuts[i] + 3, cut - cuts[i] - 3), '') AS source))"""
    deduped = """if(size(array_distinct(pairs.key)) = size(pairs), pairs,
        filter(pairs, (pair, i) -> NOT array_contains(slice(pairs.key, i + 2, size(pairs)), pair.key)))"""
    tokens = f"regexp_extract_all({text}, r'{_JSON_TOKEN_PATTERN}', 0)"
    return F.expr(
        _bind_once(
            "tokens",
            tokens,
            _bind_once("pairs", _bind_once("cuts", delimiters, pairs), deduped),
        )
    )


def _bind_once(name: str, value: str, body: str) -> str:
    """Build SQL that binds ``value`` to ``name``, evaluating it once however often ``body`` references it."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _unquote(token: str) -> str:
    return f"from_json(concat('[', {token}, ']'), 'array<string>')[0]"


def source_text(source: Column) -> Column:
    """Convert a raw value from :func:`extract_json_members` to text.

    Strings are unescaped, JSON null becomes SQL null, and other values are unchanged.
    """
    unquoted = F.from_json(
        F.concat(F.lit("["), source, F.lit("]")),
        "array<string>",
        _UNLIMITED_JSON_OPTIONS,
    )[0]
    return F.when(source.startswith('"'), unquoted).when(source != "null", source)


def json_value_type(source: Column) -> Column:
    """Return the JSON type of a raw value from :func:`extract_json_members`, or null for a JSON null."""
    return (
        F.when(source.startswith('"'), "string")
        .when(source.isin("true", "false"), "boolean")
        .when(source.startswith("{"), "object")
        .when(source.startswith("["), "array")
        .when(source.rlike(r"^-?\d+$"), "integer")
        .when(source != "null", "number")
    )


def to_json_message(columns: Iterable[str]) -> Column:
    """Serialize ``columns`` as a JSON object with microsecond-precision UTC timestamps, omitting nulls."""
    options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"}
    return F.to_json(F.struct(*columns), options)


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return F.btrim(line, F.lit(" \t")) == ""

"""Secret scanning with a trigram inverted index.

The index is partitioned by document: each row holds a shard of documents and the posting lists of their
trigrams. Searches therefore need no shuffle, and common trigrams cannot produce oversized rows. Each rule is
compiled to a Boolean query that Spark evaluates on the posting lists, and the rule's regex then runs only on
the candidates. The index can be written as Parquet and reused when the rules change.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, MapType, StructType

from waybill.llm import corpus
from waybill.llm.shards import (
    ASCII_LOWER,
    change_mask,
    parent_indices,
    iter_shards,
    to_bytes,
    to_lists,
)
from waybill.llm.trigram_queries import All, Query, build_trigram_query

_POSTINGS_TYPE = MapType(IntegerType(), ArrayType(IntegerType()))
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})

Span = tuple[str, int, int]


class Rule(NamedTuple):
    """A detection rule: capture ``group`` of ``pattern`` is a secret if it has at least ``min_length`` characters.

    Patterns are Python regexes with ASCII character classes and case folding. With ``whole_match``, ``min_length``
    still applies to the group, but the reported span covers the whole match.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0
    whole_match: bool = False


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Match through the END line or, if the key is truncated, through its last Base64 line.
_PRIVATE_KEY_PATTERN = (
    r"-----BEGIN (?:[A-Z]{2,10} )?PRIVATE KEY(?: BLOCK)?-----"
    r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]+-----|(?:(?:\s|\\[rn])++[A-Za-z0-9+/=]{16,})*+)"
)

# The base rules, followed by rules for other publicly documented credential formats.
RULES = (
    *BASE_RULES,
    Rule("private_key", _PRIVATE_KEY_PATTERN),
    Rule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"(?i)bearer +([\w.~+/-]{20,}=*)", group=1),
    Rule("url_password", r"://[^\s:/@]+:([^\s/@]{3,})@", group=1),
)


def scan_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return ``doc_id`` and the secret ``spans`` (``kind``, ``start``, exclusive ``end``) for each input row.

    Offsets are in code points. By default a span covers only the secret, e.g. the value of an assignment. Each rule
    finds its leftmost non-overlapping matches; spans from different rules may overlap. Spans are sorted by start, then
    by rule. Null text is treated as empty and has no spans. Rows are independent, so ids may be null or duplicated.
    """
    return search_index(build_trigram_index(docs), rules)


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each :func:`scan_secrets` span with ``mask``, preserving all rows and columns. Requires no shuffle.

    Overlapping spans share one mask. Text without secrets, including null or empty text, is unchanged.
    """

    def redact_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, spans_per_doc in _scan_candidates(batches, rules):
            masked_texts = [
                _mask_spans(text.as_py(), spans, mask) if spans else None
                for text, spans in zip(shard["text"], spans_per_doc)
            ]
            yield pa.record_batch(
                {"row": shard["row"], "masked": pa.array(masked_texts, pa.string())}
            )

    packed_rows = docs.select(F.struct("*").alias("row"), corpus.text())
    schema = StructType().add("row", docs.schema.toNullable()).add("masked", "string")
    return corpus.unpack_with_text(
        find_candidates(_index_rows(packed_rows), rules).mapInArrow(
            redact_batches, schema
        ),
        F.col("masked"),
    )


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Build an index with one row per shard: ``docs``, and ``postings`` mapping trigrams to positions in ``docs``."""
    return _index_rows(docs.select(corpus.doc_id(), corpus.text()))


def find_candidates(index: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each indexed document with a ``suspected`` array that flags which rules could match it."""
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    posting_lists = F.array(
        *(
            F.lit(None) if query is None else _lookup_postings(query)
            for query in queries
        )
    )
    candidate_flags = F.transform(
        "lists",
        lambda postings: postings.isNull()
        | F.array_contains(postings, F.col("position")),
    )
    return (
        index.select("docs", posting_lists.cast("array<array<int>>").alias("lists"))
        .select("lists", F.posexplode("docs").alias("position", "doc"))
        .select("doc.*", candidate_flags.alias("suspected"))
    )


def search_index(index: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Run :func:`scan_secrets` on an index from :func:`build_trigram_index`.

    A rule with no required trigrams falls back to a full scan.
    """

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, spans_per_doc in _scan_candidates(batches, rules):
            yield pa.record_batch(
                {
                    "doc_id": shard["doc_id"],
                    "spans": pa.array(spans_per_doc, pa.list_(_SPAN_TYPE)),
                }
            )

    schema = "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
    return find_candidates(index, rules).mapInArrow(scan_batches, schema)


def _index_rows(df: DataFrame) -> DataFrame:
    schema = (
        StructType()
        .add("docs", ArrayType(df.schema.toNullable()))
        .add("postings", _POSTINGS_TYPE)
    )
    return df.mapInArrow(_index_shards, schema)


def _lookup_postings(query: Query) -> Column:
    if isinstance(query, bytes):
        return F.coalesce(
            F.try_element_at("postings", F.lit(int.from_bytes(query))), F.array()
        )
    return reduce(
        F.array_intersect if isinstance(query, All) else F.array_union,
        map(_lookup_postings, query.parts),
    )


def _index_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in iter_shards(batches):
        data, offsets = to_bytes(shard["text"])
        lowercased = ASCII_LOWER.take(data).astype(np.int64)
        doc_idx = parent_indices(offsets)
        packed_postings = (
            lowercased[:-2] << 48
            | lowercased[1:-1] << 40
            | lowercased[2:] << 32
            | doc_idx[2:]
        )
        packed_postings = np.sort(packed_postings[doc_idx[:-2] == doc_idx[2:]])
        packed_postings = packed_postings[change_mask(packed_postings)]
        trigrams = (packed_postings >> 32).astype(np.int32)
        list_starts = np.flatnonzero(change_mask(trigrams))
        posting_lists = to_lists(
            packed_postings.astype(np.int32),
            np.append(list_starts, len(packed_postings)),
        )
        yield pa.record_batch(
            {
                "docs": to_lists(shard.to_struct_array(), np.array([0, len(shard)])),
                "postings": pa.MapArray.from_arrays(
                    [0, len(list_starts)], trigrams[list_starts], posting_lists
                ),
            }
        )


def _scan_candidates(
    batches: Iterable[pa.RecordBatch], rules: Sequence[Rule]
) -> Iterator[tuple[pa.RecordBatch, list[list[Span]]]]:
    """Run the candidate rules on each text, and yield each shard with its matched spans per document."""
    compiled_rules = [(rule, re.compile(rule.pattern, re.ASCII)) for rule in rules]

    def find_spans(text: str, candidate_flags: list[bool]) -> list[Span]:
        spans = [
            (rule.kind, *match.span(0 if rule.whole_match else rule.group))
            for (rule, pattern), is_candidate in zip(compiled_rules, candidate_flags)
            if is_candidate
            for match in pattern.finditer(text)
            if len(match[rule.group] or "") >= rule.min_length
        ]
        return sorted(spans, key=lambda span: span[1])

    for shard in iter_shards(batches):
        yield shard, list(
            map(find_spans, shard["text"].to_pylist(), shard["suspected"].to_pylist())
        )


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    unmasked_parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            unmasked_parts.append(text[cursor:start])
        cursor = max(cursor, end)
    return mask.join([*unmasked_parts, text[cursor:]])

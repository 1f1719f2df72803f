"""Exact substring deduplication with suffix arrays: remove all occurrences of long substrings repeated in the corpus.

A *window* is a substring of ``length`` bytes. A suffix array finds the repeated windows within a shard, so
Spark only has to co-locate identical windows while keeping each shard small:

1. Each window has an *anchor* (minimizer), the minimum hash of its fixed-size substrings. Identical windows
   share an anchor, as do most adjacent windows, so a text splits into a few *segments* with one anchor each.
2. If an anchor occurs once, its windows are unique. Every other anchor is assigned a *bucket* (the ``home``
   column) based on one of its occurrences. A duplicated passage's anchors share a bucket, so it is shuffled intact.
3. Buckets are packed into shards, and each shard's suffix array is built by induced sorting.
4. A *hot* anchor occurs in enough segments to skew its bucket. Its segments are deduplicated and given a
   dedicated shard. If too many remain, the same steps are repeated on them with longer anchors, up to the full
   window length.

Hashes are only used for partitioning. Window equality is always checked on the actual bytes.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.frames import evaluate_once, union_all
from waybill.llm import corpus
from waybill.llm.induced_sorting import compute_permuted_lcp, build_suffix_array
from waybill.llm.shards import (
    change_mask,
    splitmix64,
    sizes_to_offsets,
    concat_ranges,
    find_runs,
    iter_shards,
    to_bytes,
)
from waybill.operators.skew import join_lookup
from waybill.sources.scratch import snapshot_with_count, snapshot_with_cleanup, snapshot

# The maximum number of windows per segment, and the number of windows of one text that a bucket represents.
_WINDOWS_PER_BUCKET = 4096
_SORT_BYTES = 1 << 19
_SCAN_BYTES = 1 << 17
_SEPARATOR = 1
# Approximate anchors per bucket. A hot anchor with a dedicated shard can thus have this many times ``crowd`` segments.
_HOT_ANCHORS_PER_SHARD = 32
_RANGE_SCHEMA = "first int, last int"


def find_repeated_spans(
    docs: DataFrame, length: int = 400, crowd: int = 128
) -> DataFrame:
    """Find and remove the bytes covered by any ``length``-byte substring that also occurs at another position.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges, as ``start``
    and exclusive ``end`` in UTF-8 bytes) and ``kept`` (the remaining bytes; a span may split a character).
    All occurrences are removed, including those that overlap within a text. Matches never cross document boundaries.

    Null text is treated as empty. Ids are passed through and may be null or duplicated; duplicate rows count as
    repeats. ``crowd`` is the maximum number of segments an anchor may add to a bucket and only affects the query plan.
    """
    texts = docs.select(corpus.doc_id(), corpus.row_key(), _text_bytes())
    spans = snapshot_with_cleanup(
        docs.sparkSession, lambda: _find_covered_spans(docs, length, crowd)
    )
    joined = corpus.join_results(texts, spans).withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    return joined.select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        "spans",
        _text_outside_spans(),
    )


def drop_repeated_spans(
    docs: DataFrame, length: int = 400, crowd: int = 128
) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_spans` from each text, preserving all rows and columns.

    A character is removed exactly when its first byte is, so the result is always valid UTF-8. Null text stays null
    and fully repeated text becomes empty; deduplicate documents first to keep one copy of each.
    """
    spans = snapshot_with_cleanup(
        docs.sparkSession, lambda: _find_covered_spans(docs, length, crowd)
    )
    joined = corpus.join_results(corpus.pack_keyed_rows(docs), spans).select(
        "row", "row.text", "spans"
    )
    aligned_spans = F.transform(
        "spans",
        lambda span: F.struct(
            *(
                _next_char_boundary(span[field]).alias(field)
                for field in ("start", "end")
            )
        ),
    )
    joined = joined.select(
        "row", "spans", evaluate_once(_text_bytes()).alias("text")
    ).withColumn("spans", aligned_spans)
    return corpus.unpack_with_text(joined, _text_outside_spans().cast("string"))


def _text_bytes() -> Column:
    return corpus.text().cast("binary").alias("text")


def _next_char_boundary(offset: Column) -> Column:
    """Return the first character boundary at or after ``offset``, skipping UTF-8 continuation bytes (0x80-0xBF)."""
    lookahead_hex = F.hex(F.substring("text", offset + 1, 3))
    return offset + (
        F.length(F.regexp_extract(lookahead_hex, "^([89AB].)*", 0)) / 2
    ).cast("int")


def _find_covered_spans(docs: DataFrame, length: int, crowd: int) -> DataFrame:
    if length < 1:
        raise ValueError("length must be at least 1")
    texts = docs.select(corpus.row_key(), _text_bytes())
    byte_ranges = _merge_intervals(
        _find_repeated_windows(texts, length, crowd).withColumn(
            "last", F.col("last") + (length - 1)
        ),
        "key",
    )
    return byte_ranges.groupBy("key").agg(
        F.expr(
            "sort_array(collect_list(struct(first AS start, last + 1 AS end)))"
        ).alias("spans")
    )


def _text_outside_spans() -> Column:
    # array_join supports strings but not binary values. Casting between the two preserves the bytes.
    return F.expr(
        """binary(array_join(zip_with(
               array_prepend(spans.end, 0), array_append(spans.start, length(text)),
               (begin, stop) -> string(substring(text, begin + 1, stop - begin))), ''))"""
    ).alias("kept")


def _find_repeated_windows(texts: DataFrame, length: int, crowd: int) -> DataFrame:
    """Return the start offsets of all repeated windows, as inclusive ``first`` to ``last`` ranges per text ``key``."""
    fragments = texts.filter(F.length("text") >= length).selectExpr(
        "struct(key, 0 AS first) AS piece", "text"
    )
    sort_inputs, duplicate_windows = [], []
    for anchor_size in sorted(
        {length - length * 2 // 3, length - length // 16, length}
    ):
        passages, n_hot_segments = snapshot_with_count(
            _build_passages(fragments, length, anchor_size, crowd), F.isnull("home")
        )
        sort_inputs.append(passages.dropna(subset="home").drop("anchor"))
        if not n_hot_segments:
            break
        hot_segments = passages.filter(F.isnull("home"))
        distinct_segments = snapshot(
            hot_segments.groupBy(F.col("anchor").alias("home"), "text").agg(
                F.min(F.struct("key", "first")).alias("piece"),
                F.count("*").alias("copies"),
            )
        )
        duplicate_windows.append(
            _find_duplicate_segment_windows(hot_segments, distinct_segments, length)
        )
        # Once the anchor covers the full window, its distinct segments can only differ in length.
        is_oversized = (
            F.col("count") > _HOT_ANCHORS_PER_SHARD * crowd
            if anchor_size < length
            else F.lit(False)
        )
        oversized_buckets, n_oversized = snapshot_with_count(
            distinct_segments.groupBy("home").count().filter(is_oversized)
        )
        sort_inputs.append(
            distinct_segments.join(oversized_buckets, "home", "left_anti").select(
                "piece.*", "home", "text"
            )
        )
        if not n_oversized:
            break
        fragments = distinct_segments.join(
            oversized_buckets, "home", "left_semi"
        ).select("piece", "text")
    partitioned = (
        union_all(sort_inputs).repartition("home").sortWithinPartitions("home")
    )
    repeated_windows = partitioned.mapInArrow(
        partial(_sort_shards, length=length), f"key {corpus.KEY_TYPE}, {_RANGE_SCHEMA}"
    )
    return union_all([repeated_windows, *duplicate_windows])


def _find_duplicate_segment_windows(
    segments: DataFrame, distinct_segments: DataFrame, length: int
) -> DataFrame:
    """Return the windows of duplicate segments, which shards cannot detect as repeats after deduplication.

    Subtracting the singletons from all segments avoids a join on heavily duplicated text.
    """
    singletons = distinct_segments.filter("copies = 1").select(
        "piece.*", "text", F.lit(True).alias("single")
    )
    last = F.col("first") + F.length("text") - length
    grouped_ranges = union_all([segments, singletons]).groupBy(
        "key", "first", last.alias("last")
    )
    return (
        grouped_ranges.agg(F.max("single").alias("single"))
        .filter(F.isnull("single"))
        .drop("single")
    )


def _merge_intervals(
    intervals: DataFrame, partition_col: str, alike: str | None = None
) -> DataFrame:
    """Merge overlapping or adjacent ranges within a text. Column ``alike``, if given, must be equal and non-null."""
    window_spec = Window.partitionBy(partition_col).orderBy("first", "last")
    extends_previous = (
        F.col("first")
        <= F.max("last").over(window_spec.rowsBetween(Window.unboundedPreceding, -1))
        + 1
    )
    if alike:
        extends_previous &= F.lag(alike).over(window_spec) == F.col(alike)
    return (
        intervals.withColumn("opens", ~F.coalesce(extends_previous, F.lit(False)))
        .withColumn("run", F.count_if("opens").over(window_spec))
        .groupBy("run", *intervals.drop("first", "last").columns)
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .drop("run")
    )


def _build_passages(
    fragments: DataFrame, length: int, size: int, crowd: int
) -> DataFrame:
    """Return the ``text`` and position of each run of segments in one bucket, and of each segment of a hot ``anchor``.

    A fragment is all or part of a text; its ``piece`` column holds the row key and start offset. A passage
    contains only the windows of its own segments.
    """
    schema = f"piece {dict(fragments.dtypes)['piece']}, {_RANGE_SCHEMA}, anchor long, twice boolean"
    segments = snapshot(
        fragments.mapInArrow(partial(_split_segments, length=length, size=size), schema)
    )
    anchor_buckets = (
        segments.groupBy("anchor")
        .agg(
            F.count("*").alias("segments"),
            F.max("twice").alias("twice"),
            F.min(
                F.xxhash64("piece", F.expr(f"first div {_WINDOWS_PER_BUCKET}"))
            ).alias("home"),
        )
        .filter("segments > 1 OR twice")
        .select(
            "anchor", F.when(F.col("segments") <= crowd, F.col("home")).alias("home")
        )
    )
    candidates = join_lookup(segments, anchor_buckets, "anchor").withColumn(
        "anchor", F.when(F.isnull("home"), F.col("anchor"))
    )
    ranges_agg = F.collect_list(F.struct("first", "last", "home", "anchor")).alias(
        "cuts"
    )
    fragment_ranges = (
        _merge_intervals(candidates.drop("twice"), "piece", alike="home")
        .groupBy("piece")
        .agg(ranges_agg)
    )
    passage_expr = f"substring(text, first + 1, last - first + {length}) AS text"
    return (
        corpus.join_results(fragments, fragment_ranges, "piece", "inner")
        .select("piece", "text", F.inline("cuts"))
        .selectExpr(
            "piece.key", "piece.first + first AS first", "home", "anchor", passage_expr
        )
    )


def _split_segments(
    batches: Iterable[pa.RecordBatch], length: int, size: int
) -> Iterator[pa.RecordBatch]:
    """Split each fragment into segments, setting ``twice`` if the anchor occurs more than once in the segment."""
    hashes_per_window = length - size + 1
    for shard in iter_shards(batches, _SCAN_BYTES):
        data, offsets = to_bytes(shard["text"])
        n_windows = np.diff(offsets) - length + 1
        n_blocks = -(-n_windows // _WINDOWS_PER_BUCKET)
        row_idx = np.repeat(np.arange(len(shard)), n_blocks)
        boundaries = np.union1d(
            offsets[row_idx] + concat_ranges(0, n_blocks) * _WINDOWS_PER_BUCKET,
            offsets[:-1] + n_windows,
        )
        # Scan very long texts in overlapping chunks.
        for chunk_start in range(0, len(data) - length + 1, _SCAN_BYTES):
            hashes = _hash_substrings(
                data[chunk_start : chunk_start + _SCAN_BYTES + length - 1], size
            )
            anchors = _sliding_minimum(hashes, hashes_per_window)
            is_start = change_mask(anchors)
            is_start[
                boundaries[
                    (boundaries >= chunk_start)
                    & (boundaries < chunk_start + len(anchors))
                ]
                - chunk_start
            ] = True
            first = np.flatnonzero(is_start)
            last = np.append(first[1:], len(anchors)) - 1
            anchor_counts = np.add.reduceat(
                hashes[: len(anchors)] == anchors, first, dtype=np.int32
            )
            anchor_counts += (
                sliding_window_view(hashes, hashes_per_window)[last, 1:]
                == anchors[last, None]
            ).sum(axis=1)

            row_idx = np.searchsorted(offsets, chunk_start + first, "right") - 1
            first, last, anchor = (
                first + chunk_start - offsets[row_idx],
                last + chunk_start - offsets[row_idx],
                anchors[first],
            )
            columns = [
                shard["piece"].take(row_idx),
                first.astype(np.int32),
                last.astype(np.int32),
                anchor,
                anchor_counts > 1,
            ]
            yield pa.record_batch(
                columns, ["piece", "first", "last", "anchor", "twice"]
            ).filter(first < n_windows[row_idx])


def _hash_substrings(data: np.ndarray, size: int) -> np.ndarray:
    """Hash every substring of ``size`` bytes using prefix doubling."""
    hashes = splitmix64(np.arange(256)).take(data)
    prefix_length = 1
    while prefix_length < size:
        step = min(prefix_length, size - prefix_length)
        hashes = (hashes[:-step] ^ (hashes[:-step] >> np.uint64(29))) * np.uint64(
            0xBF58476D1CE4E5B9
        ) + hashes[step:]
        prefix_length += step
    return hashes.view(np.int64)


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def _sort_shards(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Pack whole buckets into shards and yield each shard's repeated windows. Input must be sorted by ``home``."""
    shard, shard_bytes = [], 0
    for _, bucket in groupby(
        (row for batch in iter_shards(batches) for row in batch.to_pylist()),
        itemgetter("home"),
    ):
        for passage in bucket:
            shard.append(passage)
            shard_bytes += len(passage["text"])
        if shard_bytes >= _SORT_BYTES:
            yield _find_repeats_in_shard(shard, length)
            shard, shard_bytes = [], 0
    if shard:
        yield _find_repeats_in_shard(shard, length)


def _find_repeats_in_shard(passages: list[dict], length: int) -> pa.RecordBatch:
    sizes = np.array([len(passage["text"]) for passage in passages])
    offsets = sizes_to_offsets(sizes + 1)
    concatenated = b"\0".join(passage["text"] for passage in passages) + b"\0"
    symbols = np.frombuffer(concatenated, np.uint8).astype(np.int16) + (_SEPARATOR + 1)
    symbols[offsets[1:] - 1] = _SEPARATOR
    symbols[-1] = 0

    prev_suffix, plcp = compute_permuted_lcp(symbols, build_suffix_array(symbols))
    # Windows never contain a separator, so any matching substring is also a valid window.
    starts = concat_ranges(offsets[:-1], sizes - length + 1)
    starts = starts[plcp[starts] >= length]
    is_repeated = np.zeros(len(symbols), bool)
    is_repeated[starts] = is_repeated[prev_suffix[starts]] = True

    starts, run_lengths = find_runs(is_repeated, offsets)
    row_idx = np.searchsorted(offsets, starts, "right") - 1
    first = (
        starts
        - offsets[row_idx]
        + np.array([passage["first"] for passage in passages])[row_idx]
    )
    keys = pa.array(
        [passage["key"] for passage in passages],
        pa.struct({"id": pa.int64(), "variant": pa.int64()}),
    )
    return pa.record_batch(
        {
            "key": keys.take(row_idx),
            "first": first.astype(np.int32),
            "last": (first + run_lengths - 1).astype(np.int32),
        }
    )

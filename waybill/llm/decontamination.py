"""Benchmark decontamination with suffix arrays of the training text.

A word-level suffix array is built for each corpus shard and binary-searched for the benchmark's suffixes. On the
benchmark side, this gives the length and position of each suffix's longest exact match. On the corpus side, each
match of a full *window* is extended to its maximal length and counted toward its document's contamination.
A window is ``window`` consecutive words of a benchmark item, or the entire item if it is shorter.

Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. They are compared exactly,
without hashing. The benchmark is broadcast in size-limited blocks, so the search never shuffles the corpus.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.frames import union_all
from waybill.llm import corpus
from waybill.llm.shards import (
    change_mask,
    chunk_slices,
    parent_indices,
    sharded_udf,
    concat_ranges,
    iter_shards,
    split_words,
    to_lists,
    to_struct,
)

BLOCK_BYTES = 4 << 20

_SHARD_BYTES = 2 << 20
_OCCURRENCE_BATCH_SIZE = 1 << 20
_IS_WORD_BYTE = np.array(
    [byte > 0x7F or bytes([byte]).isalnum() for byte in range(256)]
)
_MATCH_TYPE = "struct<start: long, length: long, item_id: string, item_start: long>"
_MATCH_RESULT_TYPE = f"struct<n_words: long, matches: array<{_MATCH_TYPE}>>"
_ITEM_END_MARKER = -1


class _BenchmarkBlock(NamedTuple):
    """A block of encoded benchmark items. ``symbols`` index ``vocabulary``, with an end marker after each item."""

    ids: pa.Array
    vocabulary: pa.Array
    symbols: np.ndarray
    offsets: np.ndarray


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    percent: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per input row describing its overlap with ``benchmark`` (``item_id``, ``text``).

    The columns are ``doc_id``, ``n_words``, ``matches``, ``n_hit`` (the number of words covered by any match) and
    ``contaminated`` (``n_hit`` is positive and at least ``percent`` percent of ``n_words``). Each match is maximal
    and has a ``start`` and ``length`` in document words, a string ``item_id`` and an ``item_start``.

    Null text is treated as empty in both inputs. Rows are evaluated independently, so ids may be null or duplicated.
    Benchmark items are deduplicated, and items with a null id still match. ``block_bytes`` is the approximate limit
    on benchmark text per broadcast; each additional block requires another scan of the corpus.
    """
    return _flag_contaminated(docs, benchmark, window, percent, block_bytes).drop(
        "row", "key"
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    percent: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop rows flagged by :func:`detect_contamination`, keeping all columns. ``percent=0`` drops any matching row."""
    return (
        _flag_contaminated(docs, benchmark, window, percent, block_bytes)
        .filter("NOT contaminated")
        .select("row.*")
    )


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Find each benchmark suffix's longest exact match in any document, omitting suffixes with no match.

    ``item_id`` and ``item_start`` identify the suffix; ``length``, ``doc_id`` and ``start`` describe the match.
    Positions and lengths are in words. Ties are broken by lowest ``doc_id``, then lowest ``start``. Results for
    items with the same id are aggregated together.
    """

    def search_partition(
        block: Broadcast, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for shard in iter_shards(batches, _SHARD_BYTES):
            yield _find_longest_in_shard(shard, _BenchmarkBlock(*block.value))

    texts = docs.select(corpus.doc_id(), corpus.text())
    schema = "item_id string, item_start long, length long, doc_id long, start long"
    matches = union_all(
        texts.mapInArrow(partial(search_partition, block), schema)
        for block in _broadcast_blocks(benchmark, block_bytes)
    )
    best_match = F.min(F.struct(-F.col("length"), "length", "doc_id", "start")).alias(
        "best"
    )
    suffix_cols = ("item_id", "item_start")
    return (
        matches.groupBy(*suffix_cols)
        .agg(best_match)
        .select(*suffix_cols, "best.length", "best.doc_id", "best.start")
    )


def _flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int, percent: int, block_bytes: int
) -> DataFrame:
    if window < 1:
        raise ValueError("window must be at least 1")

    def match_block(block: Broadcast) -> Column:
        match_udf = sharded_udf(
            lambda texts: _find_matches(texts, _BenchmarkBlock(*block.value), window),
            _MATCH_RESULT_TYPE,
            _SHARD_BYTES,
        )
        return match_udf(corpus.text())

    first_result, *other_results = map(
        match_block, _broadcast_blocks(benchmark, block_bytes)
    )
    doc_matches = corpus.pack_keyed_rows(
        docs, corpus.doc_id(), first_result.alias("found")
    ).select("row", "key", "doc_id", "found.*")
    if other_results:
        extra_matches = union_all(
            docs.select(corpus.row_key(), F.explode(result["matches"]).alias("match"))
            for result in other_results
        )
        doc_matches = doc_matches.join(
            extra_matches.groupBy("key").agg(F.collect_set("match").alias("more")),
            "key",
            "left",
        )
        doc_matches = doc_matches.withColumn(
            "matches", F.concat("matches", F.coalesce("more", F.array()))
        ).drop("more")
    n_covered_words = F.expr(
        """aggregate(matches, (0L AS words, 0L AS end), (seen, match) -> (
               seen.words + greatest(match.start + match.length - greatest(match.start, seen.end), 0) AS words,
               greatest(match.start + match.length, seen.end) AS end)).words"""
    )
    return (
        doc_matches.withColumn("matches", F.sort_array("matches"))
        .withColumn("n_hit", n_covered_words)
        .withColumn(
            "contaminated",
            (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words")),
        )
    )


def _broadcast_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[Broadcast]:
    """Split the benchmark by size and yield a broadcast of each :class:`_BenchmarkBlock` (always at least one)."""
    items = benchmark.select(F.col("item_id").cast("string"), corpus.text()).distinct()
    (total_bytes,) = items.select(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()
    n_blocks = math.ceil((total_bytes or 1) / block_bytes)
    for block_idx in range(n_blocks):
        table = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_idx
        ).toArrow()
        yield benchmark.sparkSession.sparkContext.broadcast(tuple(_encode_items(table)))


def _encode_items(table: pa.Table) -> _BenchmarkBlock:
    words, offsets = split_words(table["text"].combine_chunks(), _IS_WORD_BYTE)
    encoded = words.dictionary_encode()
    symbols = np.insert(encoded.indices.to_numpy(), offsets[1:], _ITEM_END_MARKER)
    return _BenchmarkBlock(
        table["item_id"].combine_chunks(),
        encoded.dictionary,
        symbols,
        offsets + np.arange(len(offsets)),
    )


def _encode_shard(
    texts: pa.Array, block: _BenchmarkBlock
) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts with the block's vocabulary, adding an end marker to each. Return the symbols and text offsets."""
    words, offsets = split_words(texts, _IS_WORD_BYTE)
    symbols = np.insert(
        pc.index_in(words, block.vocabulary).fill_null(-1).to_numpy(), offsets[1:], -1
    )
    # End markers and out-of-vocabulary words never match. Unique symbols let their suffixes sort in the first pass.
    unmatched = np.flatnonzero(symbols < 0)
    symbols[unmatched] = len(block.vocabulary) + np.arange(len(unmatched))
    return symbols, offsets + np.arange(len(offsets))


def _find_longest_in_shard(
    shard: pa.RecordBatch, block: _BenchmarkBlock
) -> pa.RecordBatch:
    shard = shard.sort_by("doc_id", null_placement="at_start")
    symbols, offsets = _encode_shard(shard["text"], block)
    suffixes = _build_suffix_array(symbols)
    item_idx = parent_indices(block.offsets)
    queries = np.arange(len(block.symbols))
    low, high, lengths = _search_suffix_array(
        symbols, suffixes, block, queries, block.offsets[item_idx + 1] - 1 - queries
    )
    ranges, range_idx = np.unique(
        np.stack([low, high], axis=1), axis=0, return_inverse=True
    )
    shard_pos = np.array(
        [suffixes[start:stop].min() for start, stop in ranges], np.int64
    )[range_idx]
    row_idx = np.searchsorted(offsets, shard_pos, "right") - 1
    columns = [
        block.ids.take(item_idx),
        queries - block.offsets[item_idx],
        lengths,
        shard["doc_id"].take(row_idx),
    ]
    names = ["item_id", "item_start", "length", "doc_id", "start"]
    return pa.record_batch([*columns, shard_pos - offsets[row_idx]], names).filter(
        lengths > 0
    )


def _find_matches(texts: pa.Array, block: _BenchmarkBlock, window: int) -> pa.Array:
    symbols, offsets = _encode_shard(texts, block)
    shard_pos, block_pos, lengths = _find_maximal_matches(
        symbols, _build_suffix_array(symbols), block, window
    )
    order = np.argsort(shard_pos)
    shard_pos = shard_pos[order]
    block_pos = block_pos[order]
    lengths = lengths[order]
    item_idx = np.searchsorted(block.offsets, block_pos, "right") - 1
    match_offsets = np.searchsorted(shard_pos, offsets)
    matches = to_struct(
        start=shard_pos - offsets[parent_indices(match_offsets)],
        length=lengths,
        item_id=block.ids.take(item_idx),
        item_start=block_pos - block.offsets[item_idx],
    )
    return to_struct(
        n_words=np.diff(offsets) - 1, matches=to_lists(matches, match_offsets)
    )


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes. The last symbol must be unique."""
    size = len(symbols)
    suffixes = np.arange(size)
    tied = np.arange(size)
    rank = np.empty(size, np.int64)
    keys, step = symbols, 1
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = starts = suffixes[tied[order]]
        is_group_start = change_mask(keys[order])
        rank[starts] = np.maximum.accumulate(tied * is_group_start)
        still_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied = tied[still_tied]
        starts = starts[still_tied]
        keys = rank[starts] * size + rank[starts + step]
        step = step * 2
    return suffixes


def _find_maximal_matches(
    symbols: np.ndarray, suffixes: np.ndarray, block: _BenchmarkBlock, window: int
) -> np.ndarray:
    """Return the maximal matches as a (3, n) array of shard positions, block positions and lengths."""
    n_words = np.diff(block.offsets) - 1
    n_windows = np.maximum(n_words - window + 1, n_words > 0)
    queries = concat_ranges(block.offsets[:-1], n_windows)
    min_lengths = np.repeat(np.minimum(n_words, window), n_windows)
    low, high, prefix_lengths = _search_suffix_array(
        symbols, suffixes, block, queries, min_lengths
    )

    matches = [np.empty((3, 0), np.int64)]
    counts = (high - low) * (prefix_lengths == min_lengths)
    for chunk in chunk_slices(counts, _OCCURRENCE_BATCH_SIZE):
        shard_pos = suffixes[concat_ranges(low[chunk], counts[chunk])]
        hits = np.stack(
            [
                shard_pos,
                np.repeat(queries[chunk], counts[chunk]),
                np.repeat(min_lengths[chunk], counts[chunk]),
            ]
        )
        # Keep only left-maximal hits: if the preceding word also matches, the hit is part of a longer match.
        hits = hits[:, symbols[shard_pos - 1] != block.symbols[hits[1] - 1]]
        (shard_pos, block_pos, lengths), active = hits, np.arange(hits.shape[1])
        while len(active):
            active_lengths = lengths[active]
            active = active[
                symbols[shard_pos[active] + active_lengths]
                == block.symbols[block_pos[active] + active_lengths]
            ]
            lengths[active] += 1
        matches.append(hits)
    return np.concatenate(matches, axis=1)


def _search_suffix_array(
    symbols: np.ndarray,
    suffixes: np.ndarray,
    block: _BenchmarkBlock,
    queries: np.ndarray,
    max_lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the suffix array range and length of each query suffix's longest match, up to ``max_lengths`` words.

    Each additional word narrows the range with two binary searches.
    """
    low = np.zeros_like(queries)
    high = np.full_like(queries, len(suffixes))
    lengths = np.zeros_like(queries)
    active, depth = np.flatnonzero(max_lengths > 0), 0
    while len(active):
        targets = block.symbols[queries[active] + depth]
        start = _lower_bound(
            symbols[depth:], suffixes, targets, low[active], high[active]
        )
        stop = _lower_bound(symbols[depth:], suffixes, targets + 1, start, high[active])
        active, depth = active[start < stop], depth + 1
        low[active], high[active], lengths[active] = (
            start[start < stop],
            stop[start < stop],
            depth,
        )
        active = active[max_lengths[active] > depth]
    return low, high, lengths


def _lower_bound(
    symbols: np.ndarray,
    suffixes: np.ndarray,
    targets: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """Find the first suffix in each range whose leading symbol is >= its target, using vectorized binary search."""
    low, high, active = low.copy(), high.copy(), np.flatnonzero(low < high)
    while len(active):
        mid = (low[active] + high[active]) // 2
        is_below = symbols[suffixes[mid]] < targets[active]
        low[active[is_below]], high[active[~is_below]] = (
            mid[is_below] + 1,
            mid[~is_below],
        )
        active = active[low[active] < high[active]]
    return low

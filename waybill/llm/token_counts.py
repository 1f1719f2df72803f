"""Count tokens per document without materializing token ids.

A byte-level BPE tokenizer first splits text into *pre-tokens*, such as a word with its leading space, and never
merges across their boundaries. Each distinct pre-token is therefore tokenized once for the whole corpus, and a
document's token count is the sum of its pre-token frequencies weighted by their BPE piece counts.

The corpus is scanned twice and never shuffled: once for its distinct pre-tokens, and once for the frequencies.
"""

import json
import re
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from waybill.llm import corpus
from waybill.llm.shards import (
    change_mask,
    parent_indices,
    iter_shards,
    to_binary,
    to_bytes,
    to_code_points,
)
from waybill.sources.scratch import snapshot_with_cleanup, snapshot

# Contraction suffixes that byte-level pre-tokenizers split off together with their apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# One sample per character class: letter, digit, other. A character that joins none in a pre-token is whitespace.
_CLASS_SAMPLES = "a1!"
_SPACE_CLASS = len(_CLASS_SAMPLES)
_MAX_COMMON_PRETOKEN_BYTES = 32
_PARTIAL_COUNTS_SCHEMA = "row long, doc_id long, n_bytes long, pretoken string, n long"


def token_counts(
    docs: DataFrame, tokenizer_file: str | Path, n_common: int = 400_000
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each input row, using a byte-level BPE tokenizer.

    Counts match the ``tokenizers`` library with no tokens added and no truncation. A special token that appears
    in the text counts as one token. Null text is treated as empty. Ids may be null or duplicated.

    Piece counts for the ``n_common`` most frequent short pre-tokens are broadcast and joined map-side, which
    keeps hot keys out of the shuffle join used for the rest. The parameter affects only the query plan.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    specials = _get_special_tokens(json.loads(tokenizer_json))

    def compute_totals() -> DataFrame:
        shard_counts = docs.select(corpus.text()).mapInArrow(
            partial(_count_pretokens, specials=specials), "pretoken string, n long"
        )
        piece_counts = snapshot(
            _with_piece_counts(
                shard_counts.groupBy("pretoken").agg(F.sum("n").alias("count")),
                tokenizer_json,
                specials,
            )
        )
        join_common = partial(
            _compute_partial_counts,
            specials=specials,
            common=_broadcast_common_pretokens(piece_counts, n_common),
        )
        # A single task writes all partial counts for a row, so they share a row id even if the task is retried.
        indexed_docs = docs.select(
            F.monotonically_increasing_id().alias("row"), corpus.doc_id(), corpus.text()
        )
        partial_counts = snapshot(
            indexed_docs.mapInArrow(join_common, _PARTIAL_COUNTS_SCHEMA)
        )
        rare_counts = partial_counts.join(
            piece_counts.hint("merge"), "pretoken"
        ).withColumn("n", F.col("n") * F.col("pieces"))
        all_counts = partial_counts.filter(F.isnull("pretoken")).union(
            rare_counts.select(partial_counts.columns)
        )
        return (
            all_counts.groupBy("row", "doc_id", "n_bytes")
            .agg(F.sum("n").alias("n_tokens"))
            .drop("row")
        )

    return snapshot_with_cleanup(docs.sparkSession, compute_totals)


def _get_special_tokens(config: dict) -> list[str]:
    """Return the added tokens, longest first. Raise if the tokenizer splits text differently from this module."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    has_match_options = any(
        token[option]
        for token in added_tokens
        for option in ("lstrip", "rstrip", "single_word")
    )
    if not is_plain_byte_level or has_match_options or config["normalizer"]:
        raise ValueError(
            "only byte-level tokenizers that leave the text as it is are supported"
        )
    return sorted((token["content"] for token in added_tokens), key=len, reverse=True)


def _with_piece_counts(
    pretokens: DataFrame, tokenizer_json: str, specials: list[str]
) -> DataFrame:
    tokenizer_broadcast = pretokens.sparkSession.sparkContext.broadcast(tokenizer_json)

    def count_pieces(batches):
        tokenizer = Tokenizer.from_str(tokenizer_broadcast.value)
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        tokenize = tokenizer.model.tokenize
        for batch in batches:
            texts = batch["pretoken"].to_pylist()
            piece_counts = [
                1 if text in specials else len(tokenize(pre_tokenize(text)[0][0]))
                for text in texts
            ]
            yield batch.append_column("pieces", pa.array(piece_counts, pa.int64()))

    return pretokens.mapInArrow(
        count_pieces, "pretoken string, count long, pieces long"
    )


def _broadcast_common_pretokens(piece_counts: DataFrame, n_common: int) -> Broadcast:
    """Broadcast an Arrow table (``pretoken``, ``pieces``) of up to ``n_common`` most frequent short pre-tokens."""
    short_pretokens = piece_counts.filter(
        F.octet_length("pretoken") <= _MAX_COMMON_PRETOKEN_BYTES
    )
    common = short_pretokens.filter(
        F.col("count") > _count_at_rank(short_pretokens, n_common + 1)
    )
    return piece_counts.sparkSession.sparkContext.broadcast(
        common.select("pretoken", "pieces").toArrow().combine_chunks()
    )


def _count_at_rank(pretokens: DataFrame, rank: int) -> int:
    """Return a count threshold exceeded by fewer than ``rank`` pre-tokens, using a histogram of at most 252 bins."""
    bins = pretokens.groupBy(F.floor(4 * F.log2("count"))).agg(
        F.max("count").alias("top"), F.count("*").alias("n")
    )
    for max_count, n_pretokens in sorted(
        bins.select("top", "n").collect(), reverse=True
    ):
        rank -= n_pretokens
        if rank <= 0:
            return max_count
    return 0


def _count_pretokens(
    batches: Iterable[pa.RecordBatch], specials: list[str]
) -> Iterator[pa.RecordBatch]:
    for _, pretokens, _ in _pretokenize_shards(batches, specials):
        yield pa.record_batch(
            {
                "pretoken": pretokens.dictionary,
                "n": np.bincount(pretokens.indices.to_numpy()),
            }
        )


def _compute_partial_counts(
    batches: Iterable[pa.RecordBatch], specials: list[str], common: Broadcast
) -> Iterator[pa.RecordBatch]:
    """For each row, yield one token subtotal for its common pre-tokens and the frequency of each rare pre-token."""
    for shard, pretokens, offsets in _pretokenize_shards(batches, specials):
        pairs, frequencies = np.unique(
            parent_indices(offsets) << 32 | pretokens.indices.to_numpy(),
            return_counts=True,
        )
        row_indices = pairs >> 32
        pretoken_indices = pairs & 0xFFFFFFFF
        piece_counts = _lookup_piece_counts(pretokens.dictionary, common.value)[
            pretoken_indices
        ]
        subtotals = np.bincount(
            row_indices, frequencies * piece_counts, len(shard)
        ).astype(np.int64)
        is_rare = piece_counts == 0

        rows = shard.drop_columns("text").append_column(
            "n_bytes", pc.binary_length(shard["text"]).cast(pa.int64())
        )
        names = [*rows.column_names, "pretoken", "n"]
        yield pa.record_batch(
            [*rows.columns, pa.nulls(len(rows), pa.string()), subtotals], names
        )
        rare_pretokens = pretokens.dictionary.take(pretoken_indices[is_rare])
        yield pa.record_batch(
            [
                *rows.take(row_indices[is_rare]).columns,
                rare_pretokens,
                frequencies[is_rare],
            ],
            names,
        )


def _lookup_piece_counts(distinct_pretokens: pa.Array, common: pa.Table) -> np.ndarray:
    """Return the piece count of each distinct pre-token in a shard, or 0 if it is not in ``common``."""
    # Build the hash table on the shard, since it is the smaller side.
    indices = (
        pc.index_in(common["pretoken"], distinct_pretokens).fill_null(-1).to_numpy()
    )
    piece_counts = np.zeros(len(distinct_pretokens), np.int64)
    piece_counts[indices[indices >= 0]] = common["pieces"].to_numpy()[indices >= 0]
    return piece_counts


def _pretokenize_shards(
    batches: Iterable[pa.RecordBatch], specials: list[str]
) -> Iterator[tuple[pa.RecordBatch, pa.DictionaryArray, np.ndarray]]:
    """Yield each shard with its pre-tokens in text order and the per-text offsets into them."""
    char_classes = np.full(0x110000, -1, np.int8)
    special_pattern = re.compile("|".join(map(re.escape, specials)) or "(?!)")
    for shard in iter_shards(batches):
        code_points, offsets = to_code_points(shard["text"])
        _update_char_classes(char_classes, code_points)
        special_spans = [
            (start + match.start(), start + match.end())
            for start, text in zip(offsets, shard["text"].to_pylist())
            for match in special_pattern.finditer(text)
        ]
        pretoken_offsets = _find_pretoken_offsets(
            code_points, char_classes.take(code_points), offsets, special_spans
        )

        data, _ = to_bytes(shard["text"])
        byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        pretokens = (
            to_binary(data, byte_offsets[pretoken_offsets])
            .cast(pa.string())
            .dictionary_encode()
        )
        yield shard, pretokens, np.searchsorted(pretoken_offsets, offsets)


def _update_char_classes(char_classes: np.ndarray, code_points: np.ndarray) -> None:
    """Classify unseen characters with the tokenizer library, whose Unicode tables may differ from Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for code_point in np.unique(code_points[char_classes.take(code_points) < 0]):
        matching_classes = (
            char_class
            for char_class, sample in enumerate(_CLASS_SAMPLES)
            if len(pre_tokenize(sample + chr(code_point))) == 1
        )
        char_classes[code_point] = next(matching_classes, _SPACE_CLASS)


def _find_pretoken_offsets(
    code_points: np.ndarray,
    char_classes: np.ndarray,
    offsets: np.ndarray,
    specials: list[tuple[int, int]],
) -> np.ndarray:
    """Return a shard's pre-token offsets, splitting by character class and handling leading spaces and contractions."""
    hard_boundaries = np.zeros(len(code_points) + 1, bool)
    hard_boundaries[offsets] = hard_boundaries[np.array(specials, int)] = True
    boundaries = hard_boundaries | np.append(change_mask(char_classes), True)

    # Split off the last whitespace character before a non-whitespace run. A plain space attaches to that run.
    leading_spaces = np.flatnonzero(
        (char_classes[:-1] == _SPACE_CLASS)
        & (char_classes[1:] != _SPACE_CLASS)
        & ~hard_boundaries[1:-1]
    )
    boundaries[leading_spaces] = True
    boundaries[leading_spaces[code_points[leading_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((code_points == ord("'")) & boundaries[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for step, letter in enumerate(suffix, 1):
            matches = matches[~hard_boundaries[matches + step]]
            matches = matches[code_points[matches + step] == ord(letter)]
        boundaries[matches + 1], boundaries[matches + 1 + len(suffix)] = False, True
    for start, end in specials:
        boundaries[start + 1 : end] = False
    return np.flatnonzero(boundaries)

"""Normalize leetspeak, inserted separators and repeated characters with a noisy-channel model.

Each character has a few candidate decodings, each with a cost: keep it, substitute a similar-looking letter, or
delete it if it is a separator or a repeat. The candidates form a lattice, and the Viterbi algorithm finds the
path with the lowest combined channel and character language model cost. The language model is trained on the
unobfuscated words of the whole corpus, regardless of language.

The model's context resets at each word boundary, so a text's lattice splits into independent *spans*. Each
distinct span is decoded once per shard, and unambiguous spans skip the search.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from waybill.llm import corpus
from waybill.llm.shards import (
    change_mask,
    chunk_slices,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
    iter_shards,
    to_binary,
    to_bytes,
    to_code_points,
)

# Maps each leetspeak character to the letters it can represent.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
}
# Characters inserted between letters to obfuscate a word.
SEPARATORS = " .-_*~\u00ad\u200b"

# Channel cost of each candidate decoding, in nats.
_AS_SIGN = 2.0
_AS_LOOKALIKE = 1.5
_AS_SEPARATOR = 0.7
_AS_DOUBLE = 5.0
_AS_STRETCH = 0.7
# Log-likelihood gain above which two adjacent fragments become candidates for merging into one word.
_AS_SPLIT = 10.0

_NGRAM_ORDER = 5
_SYMBOL_BITS = 12
_SLOT_BITS = 21
_SMOOTHING = 4.0
_UNSEEN_PROBABILITY = 1e-3
_BOUNDARY = 1
_DROPPED = -1
# Longer spans are decoded in chunks of this length to limit the number of Viterbi steps.
_STRETCH = 128
_CHARS_PER_BATCH = 1 << 17

_LETTER, _SIGN, _SEPARATOR = 1, 2, 3
_ASCII_CHAR_CLASSES = np.array(
    [
        (
            _LETTER
            if char.isalpha()
            else (
                _SIGN
                if char in LEET_SUBSTITUTIONS
                else _SEPARATOR if char in SEPARATORS else 0
            )
        )
        for char in map(chr, range(128))
    ],
    np.int8,
)
_SUBSTITUTION_TABLE = np.array(
    [
        [*map(ord, LEET_SUBSTITUTIONS.get(chr(code), "").ljust(2, "\0"))]
        for code in range(128)
    ],
    np.int32,
)


def count_char_ngrams(docs: DataFrame) -> np.ndarray:
    """Build the character language model: the corpus's 1- to 5-gram counts, hashed into an 8 MB table."""
    slot_totals = (
        docs.select(corpus.text())
        .mapInArrow(_count_ngrams, "slot int, n double")
        .groupBy("slot")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(1 << _SLOT_BITS, np.float32)
    counts[slot_totals[0].to_numpy()] = slot_totals[1].to_numpy()
    return counts


def deobfuscate(texts: pa.Array, counts: np.ndarray) -> pa.Array:
    """Return the most likely lowercase decoding of each text under the n-gram model ``counts``."""
    codes, offsets = to_code_points(pc.utf8_lower(texts))
    starts, sizes, span_ids, span_codes, span_offsets = _deduplicate_spans(
        codes, offsets, counts
    )
    needs_decoding = np.logical_or.reduceat(
        _is_ambiguous(span_codes, span_offsets), span_offsets[:-1]
    )
    needs_decoding &= np.logical_or.reduceat(
        _classify_chars(span_codes) == _LETTER, span_offsets[:-1]
    )

    decoded = span_codes.copy()
    ambiguous_ids = np.flatnonzero(needs_decoding)
    lengths = np.diff(span_offsets)[ambiguous_ids]
    for chunk in chunk_slices(lengths, _CHARS_PER_BATCH):
        positions = concat_ranges(span_offsets[ambiguous_ids[chunk]], lengths[chunk])
        decoded[positions] = _viterbi(
            span_codes[positions], sizes_to_offsets(lengths[chunk]), counts
        )

    codes = codes.copy()
    changed = np.logical_or.reduceat(decoded != span_codes, span_offsets[:-1])[span_ids]
    codes[concat_ranges(starts[changed], sizes[changed])] = decoded[
        concat_ranges(span_offsets[span_ids[changed]], sizes[changed])
    ]
    offsets = offsets - np.searchsorted(np.flatnonzero(codes == _DROPPED), offsets)
    joined_text = codes[codes != _DROPPED].tobytes().decode("utf-32-le")
    return pa.array(
        [joined_text[start:end] for start, end in zip(offsets, offsets[1:])],
        pa.string(),
    )


def extract_letter_runs(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return each run of letters as binary-encoded code points, along with per-text offsets into the runs."""
    codes, offsets = to_code_points(texts)
    is_letter = _classify_chars(codes) == _LETTER
    starts, sizes = find_runs(is_letter, offsets)
    return to_binary(codes[is_letter], sizes_to_offsets(sizes)), np.searchsorted(
        starts, offsets
    )


def _classify_chars(codes: np.ndarray) -> np.ndarray:
    classes = _ASCII_CHAR_CLASSES.take(codes, mode="clip")
    non_ascii_idx = np.flatnonzero(codes > 127)
    non_ascii_codes = codes[non_ascii_idx]
    classes[non_ascii_idx] = np.strings.isalpha(
        non_ascii_codes.view("U1")
    ) + _SEPARATOR * np.isin(non_ascii_codes, [*map(ord, SEPARATORS)])
    return classes


def _deduplicate_spans(
    codes: np.ndarray, offsets: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return each span's start, size and dictionary index, followed by the distinct spans' code points and offsets.

    A span is a run of letters and leetspeak characters, including any single non-space separators between them.
    Spaces and separator runs are included only between isolated characters, as in "t. h. i. s", or between
    fragments that the model ``counts`` scores as much more likely to be one word, as in "wo rd".
    """
    classes = _classify_chars(codes)
    in_span = (classes == _LETTER) | (classes == _SIGN)
    starts, sizes = find_runs(in_span, offsets)
    gap_starts = (starts + sizes)[:-1]
    gap_sizes = starts[1:] - gap_starts
    can_merge = ~np.logical_or.reduceat(classes == 0, starts)[:-1]
    can_merge &= np.diff(np.searchsorted(offsets, starts, "right")) == 0
    should_merge = can_merge & (
        ((sizes[:-1] == 1) & (sizes[1:] == 1))
        | ((gap_sizes == 1) & (codes[gap_starts] != ord(" ")))
    )
    if counts is not None:
        has_letter = np.logical_or.reduceat(classes == _LETTER, starts)
        left_idx = np.flatnonzero(
            can_merge & ~should_merge & has_letter[:-1] & has_letter[1:]
        )
        should_merge[left_idx] = (
            _compute_merge_gains(
                to_binary(codes[in_span], sizes_to_offsets(sizes)), left_idx, counts
            )
            > _AS_SPLIT
        )
    in_span[concat_ranges(gap_starts[should_merge], gap_sizes[should_merge])] = True

    starts, sizes = find_runs(in_span, offsets)
    if len(long_spans := np.flatnonzero(sizes > _STRETCH)):
        n_splits = sizes[long_spans] // _STRETCH
        starts, sizes = find_runs(
            in_span,
            np.append(
                offsets,
                np.repeat(starts[long_spans], n_splits)
                + concat_ranges(1, n_splits) * _STRETCH,
            ),
        )
    encoded = to_binary(codes[in_span], sizes_to_offsets(sizes)).dictionary_encode()
    data, byte_offsets = to_bytes(encoded.dictionary)
    return (
        starts,
        sizes,
        encoded.indices.to_numpy(),
        data.view(np.int32),
        byte_offsets // 4,
    )


def _compute_merge_gains(
    fragments: pa.Array, left_idx: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood gain, in nats, of merging each fragment in ``left_idx`` with the next one.

    Leetspeak characters are scored as letters.
    """
    encoded = fragments.dictionary_encode()
    (data, byte_offsets), fragment_ids = to_bytes(
        encoded.dictionary
    ), encoded.indices.to_numpy().astype(np.int64)
    codes = data.view(np.int32)
    starts = byte_offsets[:-1] // 4
    ends = byte_offsets[1:] // 4
    symbols = _encode_symbols(
        np.where(
            _classify_chars(codes) == _SIGN,
            _SUBSTITUTION_TABLE[:, 0].take(codes, mode="clip"),
            codes,
        )
    )
    pairs = pa.array(
        fragment_ids[left_idx] << 32 | fragment_ids[left_idx + 1]
    ).dictionary_encode()
    first_ids, second_ids = np.divmod(pairs.dictionary.to_numpy(), 1 << 32)

    def get_symbols(positions: np.ndarray) -> np.ndarray:
        return np.where(
            (starts <= positions) & (positions < ends),
            symbols.take(positions, mode="clip"),
            _BOUNDARY,
        )

    end_histories = split_histories = np.full(len(starts), _BOUNDARY)
    for lag in range(_NGRAM_ORDER - 1, 0, -1):
        end_histories = _extend_histories(end_histories, get_symbols(ends - lag))
    gains = _neg_log_prob(counts, end_histories, split_histories)[first_ids]
    merged_histories = end_histories[first_ids]
    for step in range(_NGRAM_ORDER - 1):
        prefix_symbols = get_symbols(starts + step)
        next_symbols = prefix_symbols[second_ids]
        step_gains = _neg_log_prob(counts, split_histories, prefix_symbols)[
            second_ids
        ] - _neg_log_prob(counts, merged_histories, next_symbols)
        # The word may continue in a third fragment, so do not penalize an unlikely word ending.
        gains += np.where(
            next_symbols == _BOUNDARY, np.maximum(step_gains, 0), step_gains
        )
        split_histories = _extend_histories(split_histories, prefix_symbols)
        merged_histories = _extend_histories(merged_histories, next_symbols)
    return gains[pairs.indices.to_numpy()]


def _extend_histories(histories: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    return np.where(
        symbols == _BOUNDARY,
        _BOUNDARY,
        _ngram_suffix(histories << _SYMBOL_BITS | symbols, _NGRAM_ORDER - 1),
    )


def _flag_repeats(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_repeat = ~change_mask(codes)
    is_repeat[offsets[:-1]] = False
    return is_repeat


def _is_ambiguous(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return (_classify_chars(codes) != _LETTER) | _flag_repeats(codes, offsets)


def _encode_symbols(codes: np.ndarray) -> np.ndarray:
    return codes.astype(np.int64) % ((1 << _SYMBOL_BITS) - 2) + 2


def _ngram_suffix(ngrams: np.ndarray, size: int) -> np.ndarray:
    return ngrams & ((1 << size * _SYMBOL_BITS) - 1)


def _hash_to_slots(ngrams: np.ndarray) -> np.ndarray:
    """Hash n-grams to slots in the count table. The empty n-gram maps to slot 0, the total character count."""
    return (
        (ngrams.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        >> np.uint64(64 - _SLOT_BITS)
    ).view(np.int64)


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << _SLOT_BITS)
    for shard in iter_shards(batches):
        _, _, span_ids, codes, offsets = _deduplicate_spans(
            *to_code_points(pc.utf8_lower(shard["text"]))
        )
        is_alphabetic = np.logical_and.reduceat(
            _classify_chars(codes) == _LETTER, offsets[:-1]
        )
        symbols = np.insert(_encode_symbols(codes), offsets[1:], _BOUNDARY)
        offsets = offsets + np.arange(len(offsets))
        weights = (np.bincount(span_ids) * is_alphabetic.astype(float))[
            parent_indices(offsets)
        ]
        pos_in_span = concat_ranges(0, np.diff(offsets))
        counts[0] += weights.sum()
        ngrams = np.zeros(len(symbols), np.int64)
        for lag in range(_NGRAM_ORDER):
            # An n-gram may include the preceding word boundary but must not cross it.
            ngrams |= np.roll(symbols, lag) << lag * _SYMBOL_BITS
            np.add.at(
                counts, _hash_to_slots(ngrams), weights * (pos_in_span + 1 >= lag)
            )
    slots = np.flatnonzero(counts)
    yield pa.record_batch({"slot": slots.astype(np.int32), "n": counts[slots]})


def _neg_log_prob(
    counts: np.ndarray, histories: np.ndarray, symbols: np.ndarray
) -> np.ndarray:
    """Return -log P(symbol | history), smoothing each n-gram order with the next lower order."""
    probability = np.full(len(symbols), _UNSEEN_PROBABILITY, np.float32)
    for size in range(_NGRAM_ORDER):
        context = _ngram_suffix(histories, size)
        context_counts = counts.take(_hash_to_slots(context))
        if size > 1:
            context_counts *= context != _ngram_suffix(histories, size - 1)
        # Hash collisions can make an n-gram's count exceed its context's count, so cap it.
        ngram_counts = np.minimum(
            counts.take(_hash_to_slots(context << _SYMBOL_BITS | symbols)),
            context_counts,
        )
        probability = (ngram_counts + _SMOOTHING * probability) / (
            context_counts + _SMOOTHING
        )
    return np.where(
        (symbols == _BOUNDARY) & (histories == _BOUNDARY),
        0,
        -np.log(np.maximum(probability, 1e-12)),
    )


def _build_lattice(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the candidate decodings, their costs, and per-character offsets into both arrays."""
    classes = _classify_chars(codes)
    is_repeat = _flag_repeats(codes, offsets)
    is_elongated = is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))
    substitutions = _SUBSTITUTION_TABLE.take(codes, axis=0, mode="clip")
    candidates = np.column_stack(
        [codes, substitutions, np.full(len(codes), _DROPPED, np.int32)]
    )
    costs = np.column_stack(
        [
            np.where((classes == _SIGN) & ~is_repeat, _AS_SIGN, 0),
            np.where(substitutions > 0, _AS_LOOKALIKE, np.inf),
            np.select(
                [classes == _SEPARATOR, is_elongated, is_repeat],
                [_AS_SEPARATOR, _AS_STRETCH, _AS_DOUBLE],
                np.inf,
            ),
        ]
    )
    is_valid = np.isfinite(costs)
    return candidates[is_valid], costs[is_valid], sizes_to_offsets(is_valid.sum(axis=1))


def _viterbi(codes: np.ndarray, offsets: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Decode each character along the minimum-cost path through its span, vectorized across spans."""
    # A newline sentinel after each span terminates its last word and leaves a single final state.
    codes = np.insert(codes, offsets[1:], ord("\n"))
    offsets = offsets + np.arange(len(offsets))
    candidates, arc_costs, arc_offsets = _build_lattice(codes, offsets)
    symbols = np.where(
        _classify_chars(np.maximum(candidates, 0)) == _LETTER,
        _encode_symbols(candidates),
        _BOUNDARY,
    )
    n_arcs = np.diff(arc_offsets)

    pos, trellis = offsets[:-1], []
    history = np.full(len(pos), _BOUNDARY)
    cost = np.zeros(len(pos))
    backpointers = np.arange(len(pos))
    while len(pos):
        state = np.repeat(np.arange(len(pos)), n_arcs[pos])
        arc = concat_ranges(arc_offsets[pos], n_arcs[pos])
        pos = pos[state]
        history = history[state]
        symbol = symbols[arc]
        is_emitted = candidates[arc] != _DROPPED
        cost = (
            cost[state]
            + arc_costs[arc]
            + is_emitted * _neg_log_prob(counts, history, symbol)
        )
        history = np.where(is_emitted, _extend_histories(history, symbol), history)

        best = _select_best_paths(pos, history, cost)
        finished = codes[pos[best]] == ord("\n")
        trellis.append(
            (pos[best], arc[best], backpointers[state[best]], np.flatnonzero(finished))
        )
        backpointers = np.flatnonzero(~finished)
        pos = pos[best[backpointers]] + 1
        history = history[best[backpointers]]
        cost = cost[best[backpointers]]

    decoded, path = np.empty_like(codes), backpointers
    for pos, arc, backpointers, finished in reversed(trellis):
        path = np.append(path, finished)
        decoded[pos[path]], path = candidates[arc[path]], backpointers[path]
    return np.delete(decoded, offsets[1:] - 1)


def _select_best_paths(
    pos: np.ndarray, history: np.ndarray, cost: np.ndarray
) -> np.ndarray:
    """Return the index of the minimum-cost path for each (position, history) state."""
    order = np.lexsort((cost, history, pos))
    return order[change_mask(pos[order]) | change_mask(history[order])]

"""Build a shard's suffix array by induced sorting, and its permuted longest common prefix (PLCP) array.

Sorting uses the linear-time SA-IS algorithm (Nong, Zhang and Chan, 2009). A suffix is *S-type* if it sorts before
the next suffix in the text, and *L-type* otherwise. An S-type suffix preceded by an L-type suffix is *leftmost
S-type* (LMS). Once the LMS suffixes are sorted, two scans induce the positions of all other suffixes.

``symbols`` must be an array of non-negative integers ending with a unique 0 sentinel.
"""

import numpy as np

from waybill.llm.shards import change_mask, sizes_to_offsets, concat_ranges

# Above this many suffixes per distinct symbol, inducing a bucket at a time is faster than a suffix at a time.
_WIDE_BUCKETS = 400


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order."""
    if len(symbols) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(symbols)
    is_lms = is_s_type & change_mask(is_s_type)
    is_lms[0] = False
    lms = np.flatnonzero(is_lms).astype(np.int32)

    # Inducing from the LMS suffixes in any order sorts them by their LMS substrings.
    partially_sorted = _induced_sort(symbols, is_s_type, lms)
    substring_order = (np.cumsum(is_lms, dtype=np.int32) - 1)[
        partially_sorted[is_lms[partially_sorted]]
    ]
    ranks = _rank_lms_substrings(symbols, lms, substring_order)
    order = (
        substring_order if ranks.max() + 1 == len(lms) else build_suffix_array(ranks)
    )
    return _induced_sort(symbols, is_s_type, lms[order])


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes. All suffixes starting in a run of equal symbols have the same type."""
    run_starts = np.flatnonzero(change_mask(symbols))
    run_symbols = symbols[run_starts]
    return np.repeat(
        np.append(run_symbols[:-1] < run_symbols[1:], True),
        np.diff(run_starts, append=len(symbols)),
    )


def _rank_lms_substrings(
    symbols: np.ndarray, lms: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the reduced string: the dense rank of each LMS substring."""
    starts = lms[order]
    sizes = (np.diff(lms, append=lms[-1]) + 1)[order]
    is_new = change_mask(sizes)
    tied = np.flatnonzero(~is_new)
    differs = (
        symbols[concat_ranges(starts[tied], sizes[tied])]
        != symbols[concat_ranges(starts[tied - 1], sizes[tied])]
    )
    is_new[tied] = np.logical_or.reduceat(differs, sizes_to_offsets(sizes[tied])[:-1])
    ranks = np.empty(len(lms), np.int32)
    ranks[order] = np.cumsum(is_new) - 1
    return ranks


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, lms: np.ndarray
) -> np.ndarray:
    """Place ``lms`` at the bucket tails, then induce L-type suffixes left to right and S-type right to left."""
    bucket_sizes = np.bincount(symbols)
    bounds = sizes_to_offsets(bucket_sizes)
    lms_counts = np.bincount(symbols[lms], minlength=len(bucket_sizes))
    suffixes = np.zeros(len(symbols), np.int32)
    suffixes[concat_ranges(bounds[1:] - lms_counts, lms_counts)] = lms[
        np.argsort(symbols[lms], kind="stable")
    ]

    scan = (
        _scan_buckets
        if len(symbols) > _WIDE_BUCKETS * np.count_nonzero(bucket_sizes)
        else _scan_suffixes
    )
    # The right-to-left pass reuses the left-to-right scan with the array and alphabet reversed.
    scan(suffixes, np.insert(np.where(is_s_type, -1, symbols), 0, -1), bounds)
    scan(
        suffixes[::-1],
        np.insert(np.where(is_s_type, len(bucket_sizes) - 1 - symbols, -1), 0, -1),
        bounds[-1] - bounds[::-1],
    )
    return suffixes


def _scan_suffixes(
    suffixes: np.ndarray, bucket_before: np.ndarray, bounds: np.ndarray
) -> None:
    """Insert each suffix's text predecessor at its bucket head, skipping those where ``bucket_before`` is -1."""
    slots = memoryview(suffixes)
    buckets = memoryview(bucket_before)
    heads = bounds.tolist()
    for suffix in slots:
        bucket = buckets[suffix]
        if bucket >= 0:
            slots[heads[bucket]] = suffix - 1
            heads[bucket] += 1


def _scan_buckets(
    suffixes: np.ndarray, bucket_before: np.ndarray, bounds: np.ndarray
) -> None:
    """Like :func:`_scan_suffixes`, but process all suffixes added to a bucket since its last read as one batch."""
    heads = bounds[:-1].copy()

    def induce_predecessors(batch: np.ndarray) -> None:
        batch = batch[bucket_before[batch] >= 0]
        buckets = bucket_before[batch]
        counts = np.bincount(buckets, minlength=len(heads))
        suffixes[concat_ranges(heads, counts)] = (
            batch[np.argsort(buckets, kind="stable")] - 1
        )
        np.add(heads, counts, out=heads)

    for bucket in np.flatnonzero(np.diff(bounds)):
        cursor = bounds[bucket]
        while cursor < heads[bucket]:
            batch, cursor = suffixes[cursor : heads[bucket]], heads[bucket]
            induce_predecessors(batch)
        induce_predecessors(suffixes[cursor : bounds[bucket + 1]])


def compute_permuted_lcp(
    symbols: np.ndarray, suffixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's predecessor in the suffix array and the length of their common prefix, in text order.

    If both are preceded by the same symbol, the LCP is one less than at the previous text position. Only the remaining
    (irreducible) values are computed directly (Kärkkäinen, Manzini and Puglisi, 2009), eight bytes at a time.
    """
    size = len(symbols)
    symbols_per_word = 8 // symbols.itemsize
    predecessors = np.empty(size, np.int32)
    predecessors[suffixes] = np.roll(suffixes, 1)
    padded = np.append(symbols, np.zeros(symbols_per_word, symbols.dtype))
    words = np.ndarray(size, "<u8", padded, strides=(symbols.itemsize,))

    ends = np.arange(size, dtype=np.int32)
    starts = np.flatnonzero(np.roll(symbols, 1) != symbols[predecessors - 1]).astype(
        np.int32
    )
    pos, pred_pos = starts, predecessors[starts]
    while len(starts):
        diff_bits = words[pos] ^ words[pred_pos]
        n_equal_bits = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1)))
        ends[starts] = pos + n_equal_bits // (8 * symbols.itemsize)
        matching = np.flatnonzero(diff_bits == 0)
        starts = starts[matching]
        pos = pos[matching] + symbols_per_word
        pred_pos = pred_pos[matching] + symbols_per_word
    return predecessors, np.maximum.accumulate(ends) - np.arange(size, dtype=np.int32)

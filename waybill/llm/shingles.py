"""Task-local word shingling: shingle sets, MinHash signatures, and exact Jaccard comparisons.

Text is split on ASCII whitespace, with A-Z lowercased. Each shingle is represented by a 64-bit hash of its words.
"""

import numpy as np
import pyarrow as pa

from waybill.llm.shards import (
    NOT_SPACE,
    change_mask,
    hash_ngrams,
    splitmix64,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    split_words,
    to_binary,
    to_struct,
    hash_words,
)

SKETCH_TYPE = "struct<n_shingles: long, digest: binary, signature: binary>"
BYTES_PER_MINHASH = 2

_MAX_MATRIX_CELLS = 1 << 22


def build_shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingles and the per-text offsets.

    A text with at least one word but fewer than ``size`` yields a single shingle.
    """
    words, offsets = split_words(texts, NOT_SPACE)
    n_words = np.diff(offsets)
    padded_offsets = sizes_to_offsets(n_words + size - 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], n_words)] = hash_words(words)

    counts = np.maximum(n_words - size + 1, n_words > 0)
    shingles = hash_ngrams(padded, size)[concat_ranges(padded_offsets[:-1], counts)]
    offsets = sizes_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    distinct = np.flatnonzero(
        change_mask(shingles) | change_mask(parent_indices(offsets))
    )
    return shingles[distinct].view(np.int64), np.searchsorted(distinct, offsets)


def sketch(texts: pa.Array, size: int, n_minhashes: int) -> pa.Array:
    """Compute each text's shingle count, a 128-bit digest of its shingle set, and its MinHash signature."""
    shingles, offsets = build_shingle_sets(texts, size)
    non_empty = np.diff(offsets) > 0
    starts = offsets[:-1][non_empty]
    digests = np.stack(
        [
            np.add.reduceat(values, starts)
            for values in (shingles.view(np.uint64), splitmix64(shingles))
        ],
        1,
    )

    hashes32 = shingles.astype(np.uint32)
    minhashes = np.empty((len(starts), n_minhashes), np.uint32)
    for index, multiplier in enumerate(
        splitmix64(np.arange(n_minhashes)).astype(np.uint32) | 1
    ):
        minhashes[:, index] = np.minimum.reduceat(hashes32 * multiplier, starts)
    return to_struct(
        n_shingles=np.diff(offsets),
        digest=to_binary(digests.ravel(), sizes_to_offsets(non_empty * 2)),
        signature=to_binary(
            splitmix64(minhashes.ravel()).astype(np.uint16),
            sizes_to_offsets(non_empty * n_minhashes),
        ),
    )


def are_similar(left: pa.Array, right: pa.Array, size: int, percent: int) -> np.ndarray:
    """Return whether the shingle sets of each text pair have a Jaccard similarity of at least ``percent``."""
    shingle_sets = [
        np.split(values, offsets[1:-1])
        for values, offsets in (
            build_shingle_sets(side, size) for side in (left, right)
        )
    ]
    intersections = np.array(
        [len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(*shingle_sets)]
    )
    return 100 * intersections >= percent * (
        np.array([len(a) + len(b) for a, b in zip(*shingle_sets)]) - intersections
    )


def find_cross_group_edges(
    texts: pa.Array, groups: np.ndarray, size: int, percent: int
) -> pa.Table:
    """Compare all cross-group pairs and return edges ``(a, b)`` spanning each connected component of similar texts."""
    shingles, offsets = build_shingle_sets(texts, size)
    intersections = _intersection_sizes(shingles, parent_indices(offsets), groups)
    sizes = np.diff(offsets)
    adjacency = (
        100 * intersections >= percent * (sizes[:, None] + sizes - intersections)
    ) & (groups[:, None] != groups)

    component_roots = np.full(len(groups), -1)
    for root in np.flatnonzero(adjacency.any(axis=1)):
        frontier = [root] if component_roots[root] < 0 else []
        while len(frontier):
            component_roots[frontier] = root
            frontier = np.flatnonzero(
                adjacency[frontier].any(axis=0) & (component_roots < 0)
            )
    visited = component_roots >= 0
    return pa.table({"a": groups[component_roots[visited]], "b": groups[visited]})


def _intersection_sizes(
    shingles: np.ndarray, rows: np.ndarray, groups: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes between rows of different groups by multiplying incidence matrices."""
    order = np.argsort(shingles)
    rows = rows[order]
    run_starts = np.flatnonzero(change_mask(shingles[order]))
    doc_freqs = np.diff(run_starts, append=len(rows))
    is_cross_group = np.minimum.reduceat(
        groups[rows], run_starts
    ) != np.maximum.reduceat(groups[rows], run_starts)
    rows = rows[np.repeat(is_cross_group, doc_freqs)]
    offsets = sizes_to_offsets(doc_freqs[is_cross_group])

    intersections = np.zeros((len(groups), len(groups)), np.int64)
    chunk_size = _MAX_MATRIX_CELLS // len(groups)
    for start in range(0, len(offsets) - 1, chunk_size):
        column_offsets = offsets[start : start + chunk_size + 1]
        incidence = np.zeros((len(groups), len(column_offsets) - 1), np.float32)
        incidence[
            rows[column_offsets[0] : column_offsets[-1]], parent_indices(column_offsets)
        ] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections

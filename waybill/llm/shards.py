"""Array helpers for tasks. A shard is a run of texts laid end to end, small enough to work on in memory.

``offsets`` always means n + 1 rising positions, with item ``i`` lying from ``offsets[i]`` to ``offsets[i + 1]``.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SHARD_BYTES = 1 << 20

ASCII_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into runs whose sizes sum to ``limit`` at most. A larger item is a run of its own."""
    ends, start = np.cumsum(sizes), 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
        )
        yield slice(start, stop)
        start = stop


def _text_chunk_slices(texts: pa.Array, limit: int) -> Iterator[slice]:
    # Each row counts for some bytes of its own, which bounds the rows of a shard of empty texts too.
    yield from chunk_slices(
        pc.binary_length(texts).to_numpy().astype(np.int64) + 256, limit
    )
    # A worker outlives its task, and Arrow would keep its greatest use of memory for as long.
    pa.default_memory_pool().release_unused()


def iter_shards(
    batches: Iterable[pa.RecordBatch], limit: int = SHARD_BYTES
) -> Iterator[pa.RecordBatch]:
    """Batches cut down to about ``limit`` bytes of their ``text`` column. No text is split."""
    for batch in batches:
        for rows in _text_chunk_slices(batch["text"], limit):
            yield batch[rows]


def sharded_udf(
    function: Callable[[pa.Array], pa.Array], result_type: str, limit: int = SHARD_BYTES
) -> Callable[[Column], Column]:
    """A column function that hands texts, which must not be null, to ``function`` one shard at a time."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[rows]) for rows in _text_chunk_slices(texts, limit)]
        )

    return F.arrow_udf(apply, result_type)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """The offsets of items of these sizes."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For every position, the item that it lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The integer ranges with these starts and sizes, end to end."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def change_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it. The first does."""
    return np.concatenate(([True], values[1:] != values[:-1]))[: len(values)]


def find_runs(marked: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and sizes of the maximal runs of marked positions. No run crosses into the next item."""
    joined = np.zeros(len(marked) + 1, bool)
    joined[1:-1] = marked[1:] & marked[:-1]
    joined[offsets] = False
    starts = np.flatnonzero(marked & ~joined[:-1])
    return starts, np.flatnonzero(marked & ~joined[1:]) + 1 - starts


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of string or binary values, end to end, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary value for each item of an array."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """One list for each item of an array."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_struct(**fields: np.ndarray | pa.Array) -> pa.Array:
    """One struct for each row of some named arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of strings, end to end, and their offsets."""
    joined = to_bytes(texts)[0].tobytes().decode()
    return np.frombuffer(joined.encode("utf-32-le"), np.int32), sizes_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def split_words(
    texts: pa.Array, in_word: np.ndarray, lower: bool = True
) -> tuple[pa.Array, np.ndarray]:
    """The runs of the bytes that the table ``in_word`` marks, by default with A-Z lowered, and each text's offsets."""
    data, offsets = to_bytes(texts)
    marked = in_word.take(data)
    starts, sizes = find_runs(marked, offsets)
    letters = ASCII_LOWER.take(data[marked]) if lower else data[marked]
    return to_binary(letters, sizes_to_offsets(sizes)), np.searchsorted(starts, offsets)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers into 64 well-spread bits, one to one (SplitMix64)."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each non-empty string, the same in every process."""
    encoded = words.dictionary_encode()
    data, offsets = to_bytes(encoded.dictionary)
    placed = splitmix64(concat_ranges(0, np.diff(offsets)) << 8 | data)
    return splitmix64(np.add.reduceat(placed, offsets[:-1])).take(
        encoded.indices.to_numpy()
    )


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive hashes."""
    count = max(len(hashes) - size + 1, 0)
    grams = hashes[:count]
    for step in range(1, size):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + hashes[step : step + count]
    return splitmix64(grams)

"""A k-nearest-neighbour (kNN) quality classifier in a latent semantic space.

Each text is represented as a bag of hashed terms: words, word shapes, repetition flags, line lengths and
document length. Terms are weighted by corpus-wide inverse document frequency (IDF) and projected onto the top
singular vectors of the labelled examples. The example vectors are broadcast. Documents are compared with all
examples by blockwise matrix multiplication and scored by a cosine-weighted vote of their nearest neighbours.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm import corpus
from waybill.llm.shards import (
    NOT_SPACE,
    change_mask,
    hash_ngrams,
    splitmix64,
    parent_indices,
    sharded_udf,
    find_runs,
    iter_shards,
    split_words,
    to_bytes,
    to_lists,
    hash_words,
)

# (Hash bucket count, weight) for each feature family. Style is more predictive than topic or length.
_FEATURE_FAMILIES = {
    "word": (512, 0.5),
    "shape": (384, 1.0),
    "repeat": (8, 1.0),
    "line": (24, 0.2),
    "size": (24, 0.2),
}
_N_TERMS = sum(n_buckets for n_buckets, _ in _FEATURE_FAMILIES.values())
_BLOCK_ROWS = 256
# Byte lookup table for word shapes: lowercase and non-ASCII map to "a", uppercase to "A" and digits to "0".
_CHAR_SHAPE_TABLE = np.arange(256)
_CHAR_SHAPE_TABLE[ord("a") : ord("z") + 1] = _CHAR_SHAPE_TABLE[0x80:] = ord("a")
_CHAR_SHAPE_TABLE[ord("A") : ord("Z") + 1] = ord("A")
_CHAR_SHAPE_TABLE[ord("0") : ord("9") + 1] = ord("0")


class QualityModel(NamedTuple):
    """``projection`` maps term weights to the latent space; ``vectors`` holds the projected, L2-normalized examples."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = 8192, dimensions: int = 64
) -> QualityModel:
    """Fit the model on up to ``max_examples`` documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

    The limit bounds the model size and the data collected to the driver. Document frequencies use all of ``docs``.
    """
    term_counts = (
        docs.select(corpus.text())
        .mapInArrow(_count_document_frequencies, "term long, n long")
        .groupBy("term")
        .sum("n")
    )
    doc_freqs = np.zeros(_N_TERMS + 1)
    for term, n in term_counts.collect():
        doc_freqs[term] = n
    idf = 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))

    def vectorize(texts: pa.Array) -> pa.Array:
        return to_lists(
            _compute_term_weights(texts).ravel(), np.arange(len(texts) + 1) * _N_TERMS
        )

    examples = corpus.sample_labelled_examples(docs, labels, max_examples)
    examples = examples.select(
        "doc_id",
        "label",
        sharded_udf(vectorize, "array<float>")(F.col("text")).alias("weights"),
    )
    examples = examples.toArrow().sort_by("doc_id")
    term_weights = (
        examples["weights"].combine_chunks().flatten().to_numpy().reshape(-1, _N_TERMS)
    )

    tfidf = _l2_normalize(term_weights * idf.astype(np.float32))
    eigenvalues, eigenvectors = np.linalg.eigh((tfidf.T @ tfidf).astype(np.float64))
    projection = idf[:, None] * eigenvectors[:, eigenvalues > 1e-4][:, -dimensions:]
    return QualityModel(
        projection,
        _l2_normalize(term_weights @ projection),
        examples["label"].to_numpy().astype(np.float64),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = 9
) -> DataFrame:
    """Return ``doc_id`` and ``score``, the weighted fraction of neighbours labelled 1, for each input row.

    Only the text is scored, so ids may be null or duplicated. Null text is treated as empty. All examples tied with
    the k-th neighbour vote. A text with no similar example gets the mean label, or 0.5 if the model has no examples.
    """
    return docs.select(
        corpus.doc_id(),
        _build_score_column(docs.sparkSession, model, neighbours).alias("score"),
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7, neighbours: int = 9
) -> DataFrame:
    """Keep rows whose :func:`score_quality` score is at least ``threshold``, preserving all columns."""
    return docs.filter(
        _build_score_column(docs.sparkSession, model, neighbours) >= threshold
    )


def _build_score_column(
    spark: SparkSession, model: QualityModel, neighbours: int
) -> Column:
    broadcast_model = spark.sparkContext.broadcast(tuple(model))

    def score_texts(texts: pa.Array) -> pa.Array:
        local_model = QualityModel(*broadcast_model.value)
        vectors = _l2_normalize(_compute_term_weights(texts) @ local_model.projection)
        blocks = np.split(vectors, range(_BLOCK_ROWS, len(vectors), _BLOCK_ROWS))
        return pa.array(
            np.concatenate(
                [_knn_vote(block, local_model, neighbours) for block in blocks]
            )
        )

    return sharded_udf(score_texts, "double")(corpus.text())


def _knn_vote(vectors: np.ndarray, model: QualityModel, neighbours: int) -> np.ndarray:
    if not len(model.labels):
        return np.full(len(vectors), 0.5)
    similarities = vectors @ model.vectors.T
    kth = -min(neighbours, len(model.labels))
    kth_similarity = np.partition(similarities, kth, axis=1)[:, kth, None]
    row_idx, example_idx = np.nonzero(
        similarities > np.maximum(kth_similarity - 1e-9, 1e-9)
    )
    weights = similarities[row_idx, example_idx]
    positive_weight, total_weight = (
        np.bincount(row_idx, w, len(vectors))
        for w in (weights * model.labels[example_idx], weights)
    )
    return np.divide(
        positive_weight,
        total_weight,
        out=np.full(len(vectors), model.labels.mean()),
        where=total_weight > 0,
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count each term's document frequency within a partition. An extra final term holds the document count."""
    counts = np.zeros(_N_TERMS + 1, np.int64)
    for shard in iter_shards(batches):
        counts += np.append(
            np.count_nonzero(_compute_term_weights(shard["text"]), axis=0), len(shard)
        )
    yield pa.record_batch({"term": np.arange(len(counts)), "n": counts})


def _compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return one row per text with the weighted square root of each term's relative frequency within its family."""
    family_features = []
    for family, (row_idx, terms) in _extract_terms(texts).items():
        n_buckets, weight = _FEATURE_FAMILIES[family]
        flat_idx = row_idx * n_buckets + (terms % n_buckets).astype(np.int64)
        counts = np.bincount(flat_idx, minlength=len(texts) * n_buckets).reshape(
            -1, n_buckets
        )
        family_features.append(
            weight
            * np.sqrt(
                counts / np.maximum(counts.sum(axis=1, keepdims=True), 1),
                dtype=np.float32,
            )
        )
    return np.hstack(family_features)


def _extract_terms(texts: pa.Array) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Return the row index and value of every term occurrence, keyed by feature family."""
    words, word_offsets = split_words(texts, NOT_SPACE, lower=False)
    row_idx = parent_indices(word_offsets)
    word_hashes = hash_words(words)
    word_bytes, bounds = to_bytes(words)
    word_lengths = np.diff(bounds)
    first, middle, last = (
        _CHAR_SHAPE_TABLE[word_bytes[pos]]
        for pos in (bounds[:-1], bounds[:-1] + word_lengths // 2, bounds[1:] - 1)
    )

    # Salt the hashes with the row index so words and trigrams only count as duplicates within the same text.
    salted_hashes = word_hashes + splitmix64(row_idx)
    trigram_hashes = hash_ngrams(np.append(salted_hashes, np.zeros(2, np.uint64)), 3)
    data, offsets = to_bytes(texts)
    line_starts, line_lengths = find_runs(data != ord("\n"), offsets)
    return {
        "word": (row_idx, word_hashes),
        "shape": (
            row_idx,
            splitmix64(
                first << 24 | middle << 16 | last << 8 | _log2_bucket(word_lengths)
            ),
        ),
        "repeat": (
            row_idx,
            ~change_mask(salted_hashes)
            + 2 * _flag_duplicates(salted_hashes)
            + 4 * _flag_duplicates(trigram_hashes),
        ),
        "line": (
            np.searchsorted(offsets, line_starts, "right") - 1,
            _log2_bucket(line_lengths),
        ),
        "size": (np.arange(len(texts)), _log2_bucket(np.diff(word_offsets))),
    }


def _log2_bucket(counts: np.ndarray) -> np.ndarray:
    return np.minimum(np.frexp(counts)[1], 23)


def _flag_duplicates(values: np.ndarray) -> np.ndarray:
    # Dictionary indices are assigned in order of first occurrence.
    return ~change_mask(
        np.maximum.accumulate(pa.array(values).dictionary_encode().indices.to_numpy())
    )

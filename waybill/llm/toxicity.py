"""Toxicity scoring that is robust to obfuscated spelling.

Text is first normalized by :mod:`waybill.llm.deobfuscation`. The resulting words and their stems are then scored
by a sparse logistic regression with non-negative weights: a lexicon learned from labelled documents. Since no
word lowers the score, an insult cannot be hidden by padding it with harmless text.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm import corpus
from waybill.llm.deobfuscation import (
    count_char_ngrams,
    extract_letter_runs,
    deobfuscate,
)
from waybill.llm.shards import (
    splitmix64,
    parent_indices,
    sharded_udf,
    concat_ranges,
    iter_shards,
    to_bytes,
)
from waybill.sources.scratch import snapshot, temporary_snapshots

_STEM_LENGTHS = (3, 4, 5, 6, 7)
# Cap on per-document term frequency; further occurrences add no signal.
_MAX_TERM_FREQUENCY = 2
# A lexicon candidate must be more than this many times as frequent in toxic examples as in clean ones.
_MIN_LIFT = 4
_PENALTY, _DROPOUT, _STEPS = 0.1, 0.5, 400


class ToxicityModel(NamedTuple):
    """A character n-gram model and a lexicon of sorted term hashes (``terms``) with their ``weights``."""

    characters: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_cells: int = 1_000_000,
) -> ToxicityModel:
    """Fit the character n-gram model on all ``docs`` and the lexicon on ``labels`` (``doc_id``, ``label``).

    The lexicon is fitted on at most ``max_examples`` labelled documents, using as many top-ranked terms as fit
    in ``max_cells`` non-zero entries of the document-term matrix. Only that matrix is collected to the driver.
    """
    spark = docs.sparkSession
    char_model = count_char_ngrams(docs)
    with temporary_snapshots(spark):
        examples = corpus.sample_labelled_examples(docs, labels, max_examples)
        examples = snapshot(
            examples.withColumn("text", deobfuscate_text(spark, char_model))
        )
        example_labels = examples.select("doc_id", "label").toArrow().sort_by("doc_id")
        doc_ids, is_toxic = (column.to_numpy() for column in example_labels.columns)
        doc_terms = examples.mapInArrow(
            _extract_example_terms, "doc_id long, label int, term long, times long"
        )
        candidates = _select_candidate_terms(
            doc_terms, int(is_toxic.sum()), int((1 - is_toxic).sum()), max_cells
        )
        cells = doc_terms.join(
            F.broadcast(spark.createDataFrame(candidates.select(["term"]))), "term"
        ).toArrow()
    cells = cells.sort_by([("doc_id", "ascending"), ("term", "ascending")])
    terms = candidates["term"].to_numpy()
    rows = np.searchsorted(doc_ids, cells["doc_id"].to_numpy())
    columns = np.searchsorted(terms, cells["term"].to_numpy())
    weights, bias = _fit_logistic(
        rows, columns, cells["times"].to_numpy(), is_toxic, len(terms)
    )
    # Dropout inflates the weights, so shrink them, most strongly for terms with few or mostly clean examples.
    weights *= candidates["toxic"].to_numpy() / (candidates["cells"].to_numpy() + 2)
    return ToxicityModel(char_model, terms[weights > 0], weights[weights > 0], bias)


def deobfuscate_text(spark: SparkSession, char_model: np.ndarray) -> Column:
    """Return the ``text`` column lowercased and deobfuscated with ``char_model``. Null text is treated as empty."""
    model_broadcast = spark.sparkContext.broadcast(char_model)
    return sharded_udf(
        lambda texts: deobfuscate(texts, model_broadcast.value), "string"
    )(corpus.text())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability that the text is toxic, for each input row.

    The score depends only on the text, so ids may be null or duplicated. Text with no lexicon terms, including
    null or empty text, gets the minimum score, which is below 0.5. A model trained without toxic examples gives
    every text that score.
    """
    return docs.select(
        corpus.doc_id(), _score_column(docs.sparkSession, model).alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that :func:`score_toxicity` scores below ``threshold``, preserving all columns."""
    return docs.filter(_score_column(docs.sparkSession, model) < threshold)


def _score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    model_broadcast = spark.sparkContext.broadcast(tuple(model))

    def score(texts: pa.Array) -> pa.Array:
        char_model, lexicon, weights, bias = model_broadcast.value
        rows, terms, frequencies = _extract_terms(
            deobfuscate(texts, char_model), lexicon
        )
        weighted_sums = np.bincount(
            rows, frequencies * weights[np.searchsorted(lexicon, terms)], len(texts)
        )
        return pa.array(_sigmoid(bias + weighted_sums))

    return sharded_udf(score, "double")(corpus.text())


def _extract_terms(
    texts: pa.Array, lexicon: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, hash and capped frequency of each text's terms. A stem counts once per distinct word."""
    words, offsets = extract_letter_runs(texts)
    encoded = words.dictionary_encode()
    data, byte_offsets = to_bytes(encoded.dictionary)
    starts = byte_offsets[:-1, None] // 4
    sizes = np.diff(byte_offsets) // 4
    prefix_sums = np.cumsum(
        np.insert(
            splitmix64(concat_ranges(0, sizes) << 21 | data.view(np.int32)) << 1, 0, 0
        )
    ).view(np.int64)
    # One row per distinct word: the word hash (odd), then its stem hashes (even, or 0 if the word is too short).
    hashes = (
        prefix_sums[
            starts
            + np.column_stack(
                [sizes, *(size * (sizes > size) for size in _STEM_LENGTHS)]
            )
        ]
        - prefix_sums[starts]
    )
    hashes[:, 0] += 1
    terms, term_indices = np.unique(hashes, return_inverse=True)
    term_mask = (
        terms != 0 if lexicon is None else np.isin(terms, lexicon, assume_unique=True)
    )

    word_indices = encoded.indices.to_numpy()
    row_bits = parent_indices(offsets) << 32
    row_word_pairs, _ = np.unique(row_bits | word_indices, return_counts=True)
    row_stem_pairs = (row_word_pairs >> 32 << 32)[:, None] | term_indices[
        row_word_pairs & 0xFFFFFFFF, 1:
    ]
    pairs = np.append(row_bits | term_indices[word_indices, 0], row_stem_pairs)
    pairs, frequencies = np.unique(
        pairs[term_mask[pairs & 0xFFFFFFFF]], return_counts=True
    )
    return (
        pairs >> 32,
        terms[pairs & 0xFFFFFFFF],
        np.minimum(frequencies, _MAX_TERM_FREQUENCY),
    )


def _extract_example_terms(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for shard in iter_shards(batches):
        rows, terms, frequencies = _extract_terms(shard["text"])
        yield pa.record_batch(
            {
                "doc_id": shard["doc_id"].take(rows),
                "label": shard["label"].take(rows),
                "term": terms,
                "times": frequencies,
            }
        )


def _select_candidate_terms(
    doc_terms: DataFrame, n_toxic: int, n_clean: int, max_cells: int
) -> pa.Table:
    """Return lexicon candidates sorted by ``term``, with their total (``cells``) and ``toxic`` document counts."""
    # Keep a stem only if different words in one toxic text share it. Otherwise the full word is the better feature.
    is_useful = F.expr("bool_or(term & 1 = 1 OR (label = 1 AND times > 1))").alias(
        "useful"
    )
    counts = doc_terms.groupBy("term").agg(
        F.sum("label").alias("toxic"), F.count("*").alias("cells"), is_useful
    )
    lift = (
        (F.col("toxic") + 0.5)
        / (n_toxic + 1)
        / ((F.col("cells") - F.col("toxic") + 0.5) / (n_clean + 1))
    )
    candidates = counts.filter("useful AND toxic > 1").filter(lift > _MIN_LIFT)
    ranked = (
        candidates.orderBy(F.desc(F.col("toxic") * F.log(lift)), "term")
        .limit(max_cells // 2)
        .toArrow()
    )
    return ranked.filter(np.cumsum(ranked["cells"].to_numpy()) <= max_cells).sort_by(
        "term"
    )


def _fit_logistic(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    n_terms: int,
) -> tuple[np.ndarray, float]:
    """Fit non-negative, L1-regularized weights with projected AdaGrad, along with a negative bias.

    Each step applies dropout to the matrix entries, so an insult gets weight even if it always co-occurs with others.
    """
    weights = np.zeros(n_terms)
    squared_grad_sum = np.full(n_terms, 1e-8)
    bias = -2.0
    rng = np.random.default_rng(0)
    for _ in range(_STEPS):
        masked_values = values * (rng.random(len(values)) >= _DROPOUT)
        scores = _sigmoid(
            bias + np.bincount(rows, masked_values * weights[columns], len(labels))
        )
        errors = scores - labels
        gradient = (
            np.bincount(columns, masked_values * errors[rows], n_terms) + _PENALTY
        )
        squared_grad_sum += gradient**2
        weights = np.maximum(weights - gradient / np.sqrt(squared_grad_sum), 0)
        bias = min(
            bias - 0.05 * errors.sum() / max((scores * (1 - scores)).sum(), 1), -1.0
        )
    return weights, float(bias)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))

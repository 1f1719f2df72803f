"""Predefined queries built on the corpus operators. Each takes ``(spark, data_dir)`` and processes full tables.

The data directory contains ``documents``, ``labels``, ``benchmark`` and ``embeddings``, each as ``<name>.parquet``.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.decontamination import detect_contamination
from waybill.llm.line_templates import build_line_report
from waybill.llm.mixing import (
    MixtureConfig,
    keyword_topic,
    build_sampling_plan,
    word_count,
)
from waybill.llm.near_duplicates import find_near_duplicates
from waybill.llm.nearest_neighbours import find_nearest_neighbours
from waybill.llm.quality import fit_quality, score_quality
from waybill.llm.repeated_spans import find_repeated_spans
from waybill.llm.secret_scan import BASE_RULES, RULES, scan_secrets
from waybill.llm.token_counts import token_counts
from waybill.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from waybill.session import SETTINGS, apply_default_settings
from waybill.sources.scratch import snapshot

# Sample half of all tokens, weighting each source, language and topic by the square root of its size.
BALANCED_MIXTURE = MixtureConfig({"source": None, "lang": None, "topic": None})

# Spark sizes batches by row count, so documents produce on-heap and off-heap buffers of tens of megabytes.
TEXT_SPARK_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory, applying any long-text settings not already set on the session."""
    return apply_default_settings(spark, SETTINGS | TEXT_SPARK_CONF).read.parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, the items it matches and the positions of its exact matches."""
    contamination = detect_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids = F.sort_array(F.array_distinct(F.array_compact("matches.item_id")))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size(item_ids).alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
        F.coalesce(F.array_max("matches.length"), F.lit(0)).alias("longest_match"),
        F.to_json("matches").alias("matches"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the documents for model evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = _in_fold(2, of=4)
    model = fit_quality(
        docs, _read_labels(spark, data_dir, "quality").filter(~is_holdout)
    )
    return _to_predictions(score_quality(docs, model), is_holdout, threshold=0.7)


def build_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the corpus, excluding the labels that :func:`toxicity_scores` holds out."""
    return fit_toxicity(
        docs,
        _read_labels(docs.sparkSession, data_dir, "toxic").filter(
            ~_is_toxicity_holdout()
        ),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the documents for model evaluation."""
    docs = read_table(spark, data_dir, "documents")
    return _to_predictions(
        score_toxicity(docs, build_toxicity_model(docs, data_dir)),
        _is_toxicity_holdout(),
        threshold=0.5,
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the base rule matches.

    Base rule spans cover the whole match, so an assignment's span starts at its keyword.
    """
    base_kinds = [rule.kind for rule in BASE_RULES]
    rules = [rule._replace(whole_match=rule in BASE_RULES) for rule in RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return scan_secrets(read_table(spark, data_dir, "documents"), rules).select(
        "doc_id",
        *(_array_size(filter_spans(kind)).alias(f"n_{kind}") for kind in base_kinds),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Each document's tokens under ``byte_bpe_50k.json``, by default from the folder ``TOKENIZER_DIR``."""
    tokenizer_file = Path(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    counts = token_counts(read_table(spark, data_dir, "documents"), tokenizer_file)
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and how much of each document is in repeated 400-byte substrings, with a digest of the rest."""
    return find_repeated_spans(
        read_table(spark, data_dir, "documents"), length=400
    ).select(
        "doc_id",
        "n_bytes",
        F.aggregate(
            "spans",
            F.lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        ).alias("n_removed"),
        _array_size(F.col("spans")).alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        (F.size("spans") > 0).alias("has_repeats"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def template_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines whose template recurs across documents, and report which lines were dropped."""
    return build_line_report(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_lines",
        _array_size(F.col("dropped_lines")).alias("n_dropped"),
        F.concat_ws(",", F.col("dropped_lines").cast("array<string>")).alias(
            "dropped_lines"
        ),
        "text",
    )


def with_topic_and_tokens(docs: DataFrame) -> DataFrame:
    """Add or overwrite the ``topic`` and ``n_tokens`` columns used by :data:`BALANCED_MIXTURE`."""
    return docs.withColumns({"topic": keyword_topic(), "n_tokens": word_count()})


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability under :data:`BALANCED_MIXTURE` and whether it is sampled."""
    docs = with_topic_and_tokens(read_table(spark, data_dir, "documents"))
    return build_sampling_plan(
        snapshot(docs.select("doc_id", *BALANCED_MIXTURE.targets, "n_tokens")),
        BALANCED_MIXTURE,
    )


def _array_size(values: Column) -> Column:
    return F.size(values).cast("long")


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _is_toxicity_holdout() -> Column:
    return _in_fold(0, of=5)


def _read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def _to_predictions(
    scores: DataFrame, is_holdout: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted.alias("predicted")
    )

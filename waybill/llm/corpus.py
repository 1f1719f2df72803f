"""Corpus helpers shared by all operators: text access, row keys and labelled example sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.sources.scratch import snapshot_with_count

KEY_TYPE = "struct<id: long, variant: long>"
BROADCAST_KEYS = 500_000


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the ``text`` column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def row_key() -> Column:
    """Build a key for joining results back to their source rows, so results need not include the text.

    The key is never null and distinguishes different texts with the same id. Identical texts with different ids
    get different keys, which avoids join skew. Fully duplicated rows share a key and each get the same results.
    Texts with the same id are distinguished by a 64-bit hash, since much of a corpus may have no id at all.
    """
    variant = F.xxhash64(text(), doc_id()).alias("variant")
    return F.struct(F.coalesce(doc_id(), F.lit(-1)).alias("id"), variant).alias("key")


def pack_keyed_rows(docs: DataFrame, *columns: Column) -> DataFrame:
    """Select ``key`` and ``columns``, nesting the original columns in a ``row`` struct to avoid name collisions."""
    return docs.select(F.struct("*").alias("row"), row_key(), *columns)


def unpack_with_text(rows: DataFrame, new_text: Column) -> DataFrame:
    """Expand the ``row`` struct, replacing its text with ``new_text`` unless ``new_text`` is null."""
    return rows.select(
        F.col("row").withField("text", F.coalesce(new_text, "row.text")).alias("row")
    ).select("row.*")


def join_results(
    rows: DataFrame, results: DataFrame, on: str = "key", how: str = "left"
) -> DataFrame:
    """Join full-text rows to ``results``, which has at most one small row per join key.

    Results grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the texts.
    """
    return rows.join(results.hint("shuffle_hash"), on, how)


def filter_by_key(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter rows with a ``"semi"`` or ``"anti"`` join on ``key``. Broadcast small key sets to avoid a shuffle."""
    keys, n_keys = snapshot_with_count(keys.select("key"))
    return rows.join(
        keys.hint("broadcast" if n_keys <= BROADCAST_KEYS else "shuffle_hash"),
        "key",
        how,
    )


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` documents by id hash, returning their ``text`` and binary ``label``.

    ``labels`` has ``doc_id`` and ``label`` columns. Null labels are ignored. Duplicate ids are resolved by taking
    the maximum label and the minimum text.
    """
    doc_labels = (
        labels.select(
            doc_id(), (F.col("label").cast("int") > 0).cast("int").alias("label")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select(doc_id()), "doc_id", "left_semi")
    )
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples = docs.select(doc_id(), text()).join(F.broadcast(sampled_labels), "doc_id")
    return examples.groupBy("doc_id", "label").agg(F.min("text").alias("text"))

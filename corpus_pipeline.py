"""Five-stage pipeline that turns raw documents into a training data mixture.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. Labels and
the benchmark are read from the data directory. Every stage except the last preserves its input columns.
Null and empty texts pass through the first four stages but have no tokens, so the fifth never samples them.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.cli import add_path_arguments, write_result
from waybill.llm.decontamination import decontaminate
from waybill.llm.line_templates import drop_recurring_lines
from waybill.llm.mixing import sample_mixture
from waybill.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from waybill.llm.queries import (
    BALANCED_MIXTURE,
    read_table,
    build_toxicity_model,
    with_topic_and_tokens,
)
from waybill.llm.toxicity import drop_toxic
from waybill.session import build_session
from waybill.sources.scratch import snapshot_with_cleanup, snapshot


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents whose deobfuscated text has a toxicity score of at least 0.5."""
    return drop_toxic(docs, build_toxicity_model(docs, data_dir))


def remove_template_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop lines whose template occurs in at least five documents. Keeps every row and recomputes ``n_chars``.

    Near-duplicates also share lines, but the next stage deduplicates them, so each near-duplicate group
    counts as a single document here.
    """
    cleaned_df = drop_recurring_lines(docs, near_copies=SimilarityConfig())
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group, and deduplicate identical rows."""
    return drop_near_duplicates(docs)


def remove_contaminated_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that are at least 5% benchmark text."""
    return decontaminate(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw a sample that balances sources, languages and topics. Adds ``topic`` and ``n_tokens``."""
    return sample_mixture(with_topic_and_tokens(docs), BALANCED_MIXTURE)


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_template_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated_documents),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table of a data directory.

    Each stage's output is written as Parquet under ``spark.checkpoint.dir`` and read back, so losing an executor
    never forces an earlier stage to be recomputed. Only the final output is retained there.
    """

    def run_stages() -> DataFrame:
        docs = read_table(spark, data_dir, "documents")
        for index, (_, stage) in enumerate(STAGES):
            docs = stage(spark, snapshot(docs) if index else docs, data_dir)
        return docs

    return snapshot_with_cleanup(spark, run_stages)


if __name__ == "__main__":
    options = add_path_arguments(ArgumentParser(description=run.__doc__)).parse_args()
    write_result(build_session(), run, options.data_dir, options.output)

"""Queries that ingest raw records into Bronze or replay stored events to a topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.operators.decoding import decode_messages, require_valid
from waybill.plans.ingest import load_lines, load_messages, replay
from waybill.plans.shapes import (
    load_with_extra_fields,
    unpivot_extra_fields,
    unify_schemas,
)
from waybill.queries.common import new_lake, query
from waybill.schemas import EVENT_SCHEMA
from waybill.sources.dataset import read_events, read_table, stream_table
from waybill.sources.scratch import new_scratch_path
from waybill.sources.topic import TableTopic
from waybill.streaming.ingest import topic_to_bronze
from waybill.streaming.strict import StrictIngestion, Strictness


@query
def ingest_topic_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into Bronze and return the accepted messages as stored."""
    lake = new_lake(spark)
    topic_to_bronze(
        lake, stream_table(spark, data_dir, "topic_messages")
    ).awaitTermination()
    return lake.bronze.read().select(
        "partition_no", "msg_offset", *EVENT_SCHEMA, "ingest_date"
    )


@query
def ingest_topic_strict(
    spark: SparkSession, data_dir: str, flush_size: int = 10
) -> DataFrame:
    """Stream the topic into Bronze in all-or-nothing flushes, and return the outcome of each flush."""
    ingestion = StrictIngestion(new_lake(spark), Strictness(flush_size))
    ingestion.run(stream_table(spark, data_dir, "topic_messages"))
    return ingestion.flushes()


@query
def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all messages and file lines with per-record validation, and return the raw rejects with their reasons."""
    lake = new_lake(spark)
    load_messages(lake, read_table(spark, data_dir, "topic_messages"))
    load_lines(lake, read_table(spark, data_dir, "landing_lines"))
    return lake.rejected_records.read().drop("ingest_date")


@query
def unify_event_shapes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the file lines, including unknown keys, to a wide table in a new ``folder`` and return field statistics."""
    return unify_schemas(
        read_table(spark, data_dir, "landing_lines"),
        folder or new_scratch_path(spark, "wide-records"),
    )


@query
def extra_fields_to_silver(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store unknown keys as Bronze and Silver columns in a new ``folder``, and return their values unpivoted."""
    lines = read_table(spark, data_dir, "landing_lines")
    return unpivot_extra_fields(
        load_with_extra_fields(lines, folder or new_scratch_path(spark, "wide-events"))
    )


@query
def replay_events_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every cleaned event to a new topic table, and return each message with its decoded event."""
    topic = TableTopic(spark, new_scratch_path(spark, "topic"))
    replay(read_events(spark, data_dir), topic)
    messages = topic.read().withColumn("message", F.col("payload").cast("string"))
    return require_valid(decode_messages(messages)).select(*EVENT_SCHEMA, "message")

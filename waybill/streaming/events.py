"""Decoding and deduplication of event streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.records import to_json_message
from waybill.operators.decoding import decode_messages, filter_valid
from waybill.operators.silver import filter_by_type, to_typed_events
from waybill.schemas import EVENT_SCHEMA


def decode_topic_events(messages: DataFrame) -> DataFrame:
    """Decode valid topic messages into events with the Bronze event schema."""
    return filter_valid(decode_messages(messages)).select(*EVENT_SCHEMA)


def deduplicate_events(events: DataFrame, *event_types: str) -> DataFrame:
    """Return the first occurrence of each complete, timestamped event of the given types, however late it arrives.

    The state store retains an entry for every event indefinitely. To limit its size, other types are filtered
    out first, and the deduplication key is a 32-byte SHA-256 digest rather than the event's eleven fields.
    """
    valid_df = to_typed_events(filter_by_type(events, *event_types)).filter(
        "timestamp IS NOT NULL"
    )
    digest = F.unhex(F.sha2(to_json_message(EVENT_SCHEMA), 256)).alias("digest")
    return (
        valid_df.select(*EVENT_SCHEMA, digest).dropDuplicates(["digest"]).drop("digest")
    )

"""Event topics backed by Kafka, or by a Parquet table when no broker is available.

Both stream the columns ``partition_no``, ``msg_offset``, ``received_at`` and ``payload``, and both publish
unkeyed messages from a ``payload`` column.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.frames import conform_to_schema
from waybill.schemas import MESSAGE_SCHEMA, to_ddl
from waybill.sources.files import stream_parquet
from waybill.sources.table import Table

# Split a large backlog across micro-batches, and a high-volume topic partition across tasks.
_MESSAGES_PER_BATCH = 1_000_000_000
_MESSAGES_PER_TASK = 500_000


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic, read from the earliest offset unless resuming from a checkpoint."""

    spark: SparkSession
    servers: str = "localhost:9092"
    name: str = "supplychain_events"
    messages_per_batch: int | None = None

    def stream(self) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": self.messages_per_batch or _MESSAGES_PER_BATCH,
            "maxRecordsPerPartition": _MESSAGES_PER_TASK,
        }
        with _require_kafka_connector():
            return from_kafka(
                self.spark.readStream.format("kafka").options(**options).load()
            )

    def publish(self, messages: DataFrame) -> None:
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        with _require_kafka_connector():
            messages.select(F.col("payload").alias("value")).write.format(
                "kafka"
            ).options(**options).save()


@dataclass(frozen=True)
class TableTopic:
    """A topic backed by a Parquet table, used to replay an archive or run without a broker."""

    spark: SparkSession
    path: str
    files_per_batch: int | None = None

    def read(self) -> DataFrame:
        return Table(self.spark, self.path, MESSAGE_SCHEMA).read()

    def stream(self) -> DataFrame:
        return stream_parquet(
            self.spark, self.path, to_ddl(MESSAGE_SCHEMA), self.files_per_batch
        )

    def publish(self, messages: DataFrame) -> None:
        """Append messages without a shuffle: each task writes a new topic partition and assigns its own offsets."""
        (next_partition_no,) = (
            self.read().selectExpr("nvl(max(partition_no) + 1, 0)").first()
        )
        # The lower 33 bits of monotonically_increasing_id() hold the row number within a task.
        records = messages.select(
            (F.spark_partition_id().cast("bigint") + next_partition_no).alias(
                "partition_no"
            ),
            (F.monotonically_increasing_id() % 2**33).alias("msg_offset"),
            F.current_timestamp().alias("received_at"),
            "payload",
        )
        conform_to_schema(records, MESSAGE_SCHEMA).write.parquet(
            self.path, mode="append"
        )


Topic = KafkaTopic | TableTopic


def from_kafka(records: DataFrame) -> DataFrame:
    """Map Spark's Kafka source columns to the message schema. Keys and headers are ignored."""
    return records.select(
        F.col("partition").cast("bigint").alias("partition_no"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("received_at"),
        F.col("value").alias("payload"),
    )


@contextmanager
def _require_kafka_connector() -> Iterator[None]:
    try:
        yield
    except AnalysisException as error:
        if "Failed to find data source: kafka" not in str(error):
            raise
        raise RuntimeError(
            "Spark's Kafka connector is not installed; submit with "
            "--packages org.apache.spark:spark-sql-kafka-0-10_2.13:<your Spark version>"
        ) from error

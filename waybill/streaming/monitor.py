"""Base class for monitors, which transform a stream and update a lake table on each micro-batch."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from waybill.schemas import Schema
from waybill.sources.lake import Lake
from waybill.streaming.events import decode_topic_events
from waybill.streaming.runner import MicroBatch, start


class Monitor(ABC):
    """Maintain the lake table ``monitors/<name>`` from a stream, resuming from a checkpoint after restarts.

    The table contains ``columns``, plus the ``partition`` and ``bookkeeping`` columns; :meth:`read` returns
    only ``columns``. By default, the rows changed by each batch are upserted on ``key``.
    """

    name: ClassVar[str]
    columns: ClassVar[Schema]
    key: ClassVar[tuple[str, ...]] = ()
    required: ClassVar[str | None] = None
    partition: ClassVar[Schema] = {"day": "date"}
    bookkeeping: ClassVar[Schema] = {}
    output_mode: ClassVar[str] = "update"

    def __init__(self, lake: Lake):
        self.lake = lake
        schema = self.columns | self.bookkeeping | self.partition
        self.table = lake.table(
            f"monitors/{self.name}", schema, *self.partition, required=self.required
        )

    @abstractmethod
    def transform(self, events: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to :meth:`store`."""

    def store(self, batch: MicroBatch) -> None:
        self.table.upsert(batch.rows, self.key)

    def watch(
        self, events: DataFrame, trigger_seconds: float | None = None
    ) -> StreamingQuery:
        """Start a query on raw events that runs every ``trigger_seconds``, or stops once caught up if unset."""
        checkpoint = self.lake.checkpoint(self.name)
        return start(
            self.transform(events),
            self.store,
            checkpoint,
            trigger_seconds,
            self.output_mode,
            stateful=True,
        )

    def watch_topic(
        self, messages: DataFrame, trigger_seconds: float | None = None
    ) -> StreamingQuery:
        """Like :meth:`watch`, for a stream of topic messages."""
        return self.watch(decode_topic_events(messages), trigger_seconds)

    def read(self) -> DataFrame:
        """Return the current contents of the monitor's table."""
        return self.table.read().select(*self.columns)

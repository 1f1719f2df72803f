"""Strict ingestion: write each partition's messages to Bronze in all-or-nothing flushes."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.frames import empty_df, union_all
from waybill.functions.times import floor_div
from waybill.operators.decoding import decode_messages, rejected, require_valid
from waybill.operators.ordered import with_exclusive_cumsum
from waybill.schemas import MESSAGE_SCHEMA
from waybill.session import run_in_parallel
from waybill.sources.lake import Lake
from waybill.sources.scratch import snapshot, temporary_snapshots
from waybill.streaming.runner import MicroBatch, start

# Rejection reason for a valid message whose flush contains an invalid message.
REJECTED_FLUSH = "refused_flush"

_MESSAGE_KEY_COLUMNS = ["partition_no", "msg_offset"]
_OFFSETS_PER_BLOCK = 100_000
_PENDING_SCHEMA = MESSAGE_SCHEMA | {
    "closed": "boolean",
    "step": "bigint",
    "slot": "string",
}
_FLUSH_SCHEMA = {
    "partition_no": "bigint",
    "first_offset": "bigint",
    "last_offset": "bigint",
    "messages": "bigint",
    "stored_rows": "bigint",
    "earliest_event": "timestamp",
    "latest_event": "timestamp",
    "bad_offset": "bigint",
    "reason": "string",
}


class RejectedFlushError(RuntimeError):
    """Raised when a flush contains an invalid message."""


@dataclass(frozen=True)
class Strictness:
    """The number of messages per flush, and whether a rejected flush fails the run or is only quarantined."""

    flush_size: int = 10
    stop_at_refusal: bool = False


class StrictIngestion:
    """Streams a topic into a lake's Bronze table in flushes, recording an audit row for each flush.

    Messages that do not yet fill a flush are buffered in a table with two slots. Each step reads one slot and
    writes the other as its final action, so an interrupted step can be retried with its input unchanged.
    """

    def __init__(self, lake: Lake, flush_policy: Strictness = Strictness()):
        self.lake, self.strictness = lake, flush_policy
        self._flushes = lake.table(
            "strict/flushes", _FLUSH_SCHEMA | {"ingest_date": "date"}, "ingest_date"
        )
        self._waiting = lake.table("strict/waiting", _PENDING_SCHEMA, "slot")

    def run(self, messages: DataFrame, trigger_seconds: float | None = None) -> None:
        """Ingest a batch every ``trigger_seconds``. If None, drain the topic and close any partial flushes."""

        # Reserve two step numbers after each batch's own step for closing partial flushes.
        def write_batch(batch: MicroBatch) -> None:
            self._flush(3 * batch.id, batch.rows)

        start(
            messages,
            write_batch,
            self.lake.checkpoint("topic_to_bronze"),
            trigger_seconds,
        ).awaitTermination()
        step, slot, pending = self._state()
        if trigger_seconds is None and not pending.isEmpty():
            with temporary_snapshots(self.lake.spark):
                if step % 3 == 0:
                    self._leave(
                        step + 1,
                        slot,
                        snapshot(pending).withColumn("closed", F.lit(True)),
                    )
                self._flush(
                    step - step % 3 + 2, empty_df(self.lake.spark, MESSAGE_SCHEMA)
                )

    def flushes(self) -> DataFrame:
        """Return each flush's write statistics or, if rejected, its first invalid offset and rejection reason."""
        return self._flushes.read().select(*_FLUSH_SCHEMA)

    def _state(self) -> tuple[int, str, DataFrame]:
        """Return the last committed step, its slot, and its pending messages."""
        step, slot = max(
            self._waiting.read().select("step", "slot").distinct().collect(),
            default=(-1, "b"),
        )
        return (
            step,
            slot,
            self._waiting.read([slot])
            .dropna(subset="msg_offset")
            .select(*MESSAGE_SCHEMA, "closed"),
        )

    def _leave(self, step: int, read_slot: str, pending: DataFrame) -> None:
        # Add a sentinel row so the step is recorded even when no messages are pending.
        state_df = union_all([pending, pending.sparkSession.range(1).select()])
        write_slot = "a" if read_slot == "b" else "b"
        self._waiting.replace_partitions(
            state_df.withColumns({"step": F.lit(step), "slot": F.lit(write_slot)})
        )

    def _flush(self, step: int, new_messages: DataFrame) -> None:
        committed_step, slot, pending = self._state()
        if committed_step >= step:
            return
        messages = new_messages.withColumn("closed", F.lit(False)).unionByName(pending)
        statuses = snapshot(_with_flush_status(messages, self.strictness.flush_size))
        due, first_error = statuses.filter("due"), None
        if self.strictness.stop_at_refusal:
            errors = due.dropna(subset="reason").groupBy("partition_no")
            errors = errors.agg(
                F.min(F.struct("msg_offset", "reason", "first_offset")).alias("refusal")
            )
            first_error = errors.orderBy("partition_no").first()
            due = due.join(errors, "partition_no", "left").filter(
                "nvl(first_offset <= refusal.first_offset, true)"
            )
        self._store(messages, due)
        if first_error:
            partition, (offset, reason, _) = first_error
            raise RejectedFlushError(
                f"the message at offset {offset} of partition {partition} is refused: {reason}"
            )
        self._leave(
            step,
            slot,
            snapshot(
                messages.join(
                    statuses.filter("NOT due"), _MESSAGE_KEY_COLUMNS, "left_semi"
                )
            ),
        )

    def _store(self, messages: DataFrame, statuses: DataFrame) -> None:
        accepted = messages.join(
            statuses.filter("accepted"), _MESSAGE_KEY_COLUMNS, "left_semi"
        )
        rejects = messages.join(
            statuses.filter("NOT accepted"), _MESSAGE_KEY_COLUMNS
        ).withColumns(
            {
                "raw": F.col("payload"),
                "reason": F.coalesce("reason", F.lit(REJECTED_FLUSH)),
            }
        )
        flushes = statuses.groupBy("partition_no", "first_offset").agg(
            F.max("msg_offset").alias("last_offset"),
            F.count("*").alias("messages"),
            F.count_if("accepted").alias("stored_rows"),
            F.expr("min(timestamp) FILTER (WHERE accepted)").alias("earliest_event"),
            F.expr("max(timestamp) FILTER (WHERE accepted)").alias("latest_event"),
            F.expr("min(msg_offset) FILTER (WHERE reason IS NOT NULL)").alias(
                "bad_offset"
            ),
            F.expr(
                "min_by(reason, msg_offset) FILTER (WHERE reason IS NOT NULL)"
            ).alias("reason"),
            F.max("ingest_date").alias("ingest_date"),
        )
        events = require_valid(
            decode_messages(accepted, self.lake.extra_fields, strict=True)
        )
        writes = [
            (self.lake.bronze, events),
            (self.lake.rejected_records, rejected(rejects)),
            (self._flushes, flushes),
        ]
        run_in_parallel(
            self.lake.spark,
            {table.path: partial(table.append_missing, df) for table, df in writes},
        )


def _with_flush_status(messages: DataFrame, flush_size: int) -> DataFrame:
    """Return each message's rejection ``reason`` with its flush's ``first_offset``, ``due`` and ``accepted``."""
    metadata = snapshot(
        decode_messages(messages).select(
            *_MESSAGE_KEY_COLUMNS, "closed", "ingest_date", "timestamp", "reason"
        )
    )
    block = floor_div(F.col("msg_offset"), _OFFSETS_PER_BLOCK)
    indexed = with_exclusive_cumsum(
        metadata,
        "earlier",
        F.lit(1),
        [F.col("msg_offset")],
        block,
        ["partition_no", "closed"],
    )
    flush_window = Window.partitionBy(
        "partition_no", "closed", floor_div(F.col("earlier"), flush_size)
    )
    return indexed.withColumns(
        {
            "first_offset": F.min("msg_offset").over(flush_window),
            "due": F.col("closed") | (F.count("*").over(flush_window) == flush_size),
            "accepted": F.count("reason").over(flush_window) == 0,
        }
    )

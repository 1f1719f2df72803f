"""Start streaming queries that write their micro-batches with ``foreachBatch``."""

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waybill.session import cached, apply_default_settings
from waybill.sources.scratch import snapshot_with_count, temporary_snapshots
from waybill.sources.table import Table


@dataclass(frozen=True)
class MicroBatch:
    """A non-empty micro-batch that can be read repeatedly while it is being processed.

    Spark replays a batch if the query stopped before committing it. Only the first batch after a start can be
    a replay, so only that batch has ``may_repeat`` set and incurs the cost of checking for existing rows.
    """

    rows: DataFrame
    id: int
    may_repeat: bool

    def append(self, table: Table, df: DataFrame) -> int:
        """Append rows derived from this batch exactly once, adding a ``batch_id`` column."""
        output_df = df.withColumn("batch_id", F.lit(self.id))
        return (
            table.append_missing(output_df)
            if self.may_repeat
            else table.append(output_df)
        )


def start(
    stream: DataFrame,
    write_batch: Callable[[MicroBatch], object],
    checkpoint: str,
    trigger_seconds: float | None = None,
    output_mode: str = "append",
    stateful: bool = False,
) -> StreamingQuery:
    """Pass each non-empty micro-batch of ``stream`` to ``write_batch``, resuming from ``checkpoint``.

    ``trigger_seconds`` is the trigger interval. If it is None, the query processes all available data and stops.

    Batches of a ``stateful`` stream are materialized to storage and read back. This runs the stateful operators
    exactly once and lets ``write_batch`` run outside the stream's session, which disables adaptive query execution.
    """
    spark = apply_default_settings(stream.sparkSession)
    is_first_batch = True

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal is_first_batch
        may_be_replay, is_first_batch = is_first_batch, False
        with temporary_snapshots(spark), ExitStack() as stack:
            if stateful:
                materialized_df, row_count = snapshot_with_count(batch_df, reader=spark)
            else:
                materialized_df = stack.enter_context(cached(batch_df))
                row_count = materialized_df.count()
            if row_count:
                write_batch(MicroBatch(materialized_df, batch_id, may_be_replay))

    trigger = (
        {"availableNow": True}
        if trigger_seconds is None
        else {"processingTime": f"{trigger_seconds} seconds"}
    )
    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", checkpoint).start()

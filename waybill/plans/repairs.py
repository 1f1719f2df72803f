"""Reprocessing of rejected records from submitted corrections."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.frames import conform_to_schema
from waybill.operators.decoding import (
    decode_records,
    filter_valid,
    with_source_position,
)
from waybill.operators.gold import STACKED_MEASURES, stack_metrics
from waybill.plans.transform import (
    apply_arrivals,
    clean_arrivals,
    capture_restated_facts,
)
from waybill.schemas import METRICS, REJECT_KEY_SCHEMA
from waybill.sources.lake import Lake
from waybill.sources.scratch import snapshot_with_count, snapshot

_REJECT_KEY_COLUMNS = list(REJECT_KEY_SCHEMA)


def read_unresolved_rejects(lake: Lake) -> DataFrame:
    """Return the rejected records not yet repaired. Repaired ones remain in the table with their raw content."""
    return lake.rejected_records.read().join(
        lake.repaired_records.read(), _REJECT_KEY_COLUMNS, "left_anti"
    )


def apply_repairs(
    lake: Lake, repairs: DataFrame, load_time: datetime | None = None
) -> DataFrame:
    """Load the latest repair for each unresolved reject, if valid, and return the facts whose count changed.

    A repair has ``repair_id``, ``repaired_at`` and ``record_text``, and references its reject by ``partition_no`` and
    ``msg_offset`` or by ``file_name`` and ``line_no``. Its event is written to Bronze with the reject's source
    position and arrival day. Rejects are marked resolved last, so a rerun completes an interrupted load, and a
    source position already in Bronze is never written twice.
    """
    latest_repair = F.max(F.struct("repaired_at", "repair_id", "record_text")).alias(
        "newest"
    )
    pending_repairs = (
        with_source_position(repairs)
        .groupBy(*_REJECT_KEY_COLUMNS)
        .agg(latest_repair)
        .join(read_unresolved_rejects(lake).drop("raw", "reason"), _REJECT_KEY_COLUMNS)
    )
    candidates = pending_repairs.selectExpr(
        *_REJECT_KEY_COLUMNS,
        "newest.repair_id",
        "newest.record_text AS raw",
        "ingest_date",
        "if(source = 'topic', bigint(origin), NULL) AS partition_no",
        "if(source = 'topic', position, NULL) AS msg_offset",
        "if(source = 'file', origin, NULL) AS file_name",
        "if(source = 'file', position, NULL) AS line_no",
    )
    repaired, repaired_count = snapshot_with_count(
        filter_valid(decode_records(candidates, lake.extra_fields))
    )
    arrival_days = lake.bronze.days_of(repaired)

    def read_matching_bronze() -> DataFrame:
        return with_source_position(lake.bronze.read(arrival_days)).join(
            repaired, _REJECT_KEY_COLUMNS, "left_semi"
        )

    if (
        lake.bronze.append(
            repaired.join(read_matching_bronze(), _REJECT_KEY_COLUMNS, "left_anti")
        )
        == repaired_count
    ):
        arrivals = conform_to_schema(repaired, lake.bronze.schema)
    else:
        # Some source positions were already loaded, possibly by an older repair, so Bronze is the source of truth.
        arrivals = snapshot(read_matching_bronze().drop(*_REJECT_KEY_COLUMNS))

    with clean_arrivals(lake, arrivals) as cleaned:
        run_cycle = partial(apply_arrivals, lake, arrivals, load_time, cleaned)
        restated = capture_restated_facts(lake, METRICS, cleaned.days, run_cycle)
    report = snapshot(
        stack_metrics(restated, "fact").select(
            "fact", "day", "name", "count_before", *STACKED_MEASURES
        )
    )
    lake.repaired_records.append(repaired)
    return report

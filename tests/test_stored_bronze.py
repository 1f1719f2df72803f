import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import RAW_BRONZE_SCHEMA, at, bronze, day, order, write_table
from tests.comparison import assert_rows_equal, collect_rows
from tests.faults import list_data_files, stopped_at
from waybill.plans.compaction import compact, compact_and_verify, files_per_day


def bronze_schema_subset(*columns):
    return {name: RAW_BRONZE_SCHEMA[name] for name in columns}


@pytest.fixture
def flushed(spark, lake):
    """Return a bronze table with two daily partitions, each containing three files with identical rows."""
    bronze_df = bronze(
        spark, *(order(at(1), qty=n, ingest_date=day(1 + n % 2)) for n in range(40))
    )
    for _ in range(3):
        lake.bronze.append(bronze_df)
    return lake.bronze


def test_compaction_preserves_rows_and_skips_open_partitions(flushed):
    original_rows = collect_rows(flushed.read())
    report_df = compact_and_verify(flushed, before=day(2))
    assert_rows_equal(
        report_df, [(day(1), 60, 20, 1140, 3, 1), (day(2), 60, 20, 1200, 3, 3)]
    )
    assert compact(flushed) == [str(day(2))]
    assert compact(flushed) == []
    assert_rows_equal(flushed.read(), original_rows)


def test_compaction_preserves_empty_rows_duplicates_and_null_partition(spark, lake):
    for _ in range(2):
        lake.bronze.append(
            bronze(spark, {}, {}, {"event_id": ""}, {"ingest_date": None})
        )
    assert_rows_equal(compact_and_verify(lake.bronze), [(day(1), 6, 2, 0, 2, 1)])
    assert lake.bronze.read([None]).count() == 2


def test_compact_and_verify_also_compacts_recovered_files(flushed):
    with stopped_at(
        "bronze", after=lambda compacted_df: compacted_df.filter("qty = 0").limit(1)
    ):
        compact_and_verify(flushed)
    report_df = compact_and_verify(flushed).drop("files_before")
    assert_rows_equal(report_df, [(day(1), 60, 20, 1140, 1), (day(2), 60, 20, 1200, 1)])


def test_partition_above_target_size_is_split_into_multiple_files(flushed):
    max_partition_bytes = max(
        size for (size,) in collect_rows(files_per_day(flushed), "bytes")
    )
    compact(flushed, target_bytes=max_partition_bytes // 2 + 1)
    assert collect_rows(files_per_day(flushed), "files") == [(2,), (2,)]


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(spark, flushed):
    original_rows = collect_rows(flushed.read(), "qty")
    with stopped_at(
        "bronze", after=lambda compacted_df: compacted_df.filter("qty = 0").limit(1)
    ):
        compact(flushed)
    flushed.append(bronze(spark, order(at(1), qty=99)))
    compact(flushed)
    assert collect_rows(flushed.read(), "qty") == [*original_rows, (99,)]
    assert len(list_data_files(flushed)) == 2

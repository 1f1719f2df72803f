from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.builders import day, make_df
from tests.comparison import assert_rows_equal
from tests.faults import list_data_files, stopped_at
from waybill.session import run_in_parallel
from waybill.sources.scratch import (
    snapshot_with_count,
    get_scratch_dir,
    snapshot,
    temporary_snapshots,
)

SCHEMA = {"name": "string", "n": "bigint", "day": "date"}


@pytest.fixture
def table(lake):
    return lake.table("counts", SCHEMA, "day")


def test_missing_table_or_partition_reads_as_empty(spark, table):
    assert dict(table.read().dtypes) == SCHEMA
    assert_rows_equal(table.read(), [])
    assert table.append(make_df(spark, SCHEMA, [])) == 0
    assert table.append(make_df(spark, SCHEMA, [("A", 1, day(1)), ("B", 2, None)])) == 2
    assert_rows_equal(table.read([day(2)]), [])
    assert_rows_equal(table.read([]), [])
    assert_rows_equal(table.read([day(2), None]), [("B", 2, None)])


def test_append_missing_completes_a_partial_append(spark, table):
    rows = [("A", None, day(1))] * 3 + [("B", 1, day(2))]
    table.append(make_df(spark, SCHEMA, rows[:1]))
    assert table.append_missing(make_df(spark, SCHEMA, rows)) == 3
    assert table.append_missing(make_df(spark, SCHEMA, rows)) == 0
    assert_rows_equal(table.read(), rows)


def test_upsert_preserves_other_keys_and_does_not_rewrite_other_partitions(
    spark, table
):
    table.upsert(
        make_df(spark, SCHEMA, [("A", 1, day(1)), ("B", 2, day(1)), ("A", 3, day(2))]),
        ["name", "day"],
    )
    files_before = list_data_files(table, day(2))
    table.upsert(
        make_df(spark, SCHEMA, [("A", 9, day(1)), ("C", 4, day(1))]), ["name", "day"]
    )
    assert_rows_equal(
        table.read(),
        [("A", 9, day(1)), ("B", 2, day(1)), ("C", 4, day(1)), ("A", 3, day(2))],
    )
    assert list_data_files(table, day(2)) == files_before
    assert not list(Path(table.path, "_copies").iterdir())


def test_rows_lost_in_interrupted_overwrite_are_recovered_exactly_once(spark, table):
    table.append(make_df(spark, SCHEMA, [("A", 1, day(1)), ("B", 2, day(1))]))
    with stopped_at("counts", after=lambda df: df.filter("name = 'A'")):
        table.upsert(make_df(spark, SCHEMA, [("A", 5, day(1))]), ["name"])
    assert_rows_equal(table.read(), [("A", 5, day(1))])

    table.upsert(make_df(spark, SCHEMA, [("A", 6, day(1))]), ["name"])
    table.recover()
    assert_rows_equal(table.read(), [("A", 6, day(1)), ("B", 2, day(1))])


def test_snapshot_with_count_handles_empty_and_non_empty_input(spark):
    empty_df = (
        spark.range(10)
        .filter("id > 99")
        .groupBy("id")
        .count()
        .join(spark.range(5), "id")
    )
    assert snapshot_with_count(empty_df)[1] == 0
    assert snapshot_with_count(spark.range(7))[1] == 7


def test_temporary_snapshots_deletes_only_snapshots_created_in_its_context(spark):
    retained_df = snapshot(spark.range(1))
    with temporary_snapshots(spark):
        temp_df = run_in_parallel(spark, {"rows": lambda: snapshot(spark.range(1))})[
            "rows"
        ]
    assert [
        Path(urlparse(df.inputFiles()[0]).path).exists()
        for df in (retained_df, temp_df)
    ] == [True, False]


def test_scratch_dir_requires_checkpoint_dir_on_a_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_scratch_dir(
            SimpleNamespace(sparkContext=sc, conf={"spark.checkpoint.dir": "/shared/"})
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=sc, conf={}))


def test_rejects_table_path_with_glob_characters(spark, lake):
    with pytest.raises(ValueError, match="glob pattern"):
        lake.table("counts[1]", SCHEMA, "day").append(make_df(spark, SCHEMA, []))

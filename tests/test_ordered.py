"""Test the block-wise operators against the equivalent Spark window functions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal, collect_rows
from waybill.operators.ordered import (
    with_rank_by_count,
    with_new_ids,
    with_rank,
    with_preceding,
    with_row_number,
    with_exclusive_cumsum,
)


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(-300, 300).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 5 <> 0 THEN string(id % 7) END AS key",
        "nullif(pmod(xxhash64(id), 20) - 5, 0) AS value",
    )


@pytest.mark.parametrize(
    "hot_key_rows",
    [0, 150, 1000],
    ids=["all keys split", "one key split", "none split"],
)
def test_running_aggregates_match_window_across_blocks(rows, monkeypatch, hot_key_rows):
    monkeypatch.setattr("waybill.operators.ordered.HOT_KEY_ROWS", hot_key_rows)
    agg_funcs = {"total": F.sum, "least": F.min, "greatest": F.max}
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = rows.withColumns(
        {name: func("value").over(preceding_window) for name, func in agg_funcs.items()}
    )
    aggregates = {name: (func, F.col("value")) for name, func in agg_funcs.items()}
    assert_rows_equal(
        with_preceding(rows, ["key"], F.shiftright("id", 4), ["id"], **aggregates),
        collect_rows(expected_df),
    )


@pytest.mark.parametrize("block", ["-shiftright(value, 2)", None])
def test_with_rank_matches_window_rank(rows, block):
    expected_df = rows.withColumn(
        "position",
        F.expr("rank() OVER (ORDER BY value DESC NULLS LAST, key NULLS LAST)"),
    )
    ranked_df = with_rank(
        rows, descending=["value"], ascending=["key"], block=block and F.expr(block)
    )
    assert_rows_equal(ranked_df, collect_rows(expected_df))


def test_with_rank_by_count_matches_window_rank(rows):
    counts_df = rows.dropna()
    expected_df = counts_df.withColumn(
        "position", F.expr("rank() OVER (PARTITION BY key ORDER BY value DESC)")
    )
    assert_rows_equal(
        with_rank_by_count(counts_df, "value", ["key"]), collect_rows(expected_df)
    )


def test_exclusive_cumsum_accumulates_across_range_partitions(spark):
    cumsum_df = with_exclusive_cumsum(
        spark.range(200_000), "before", F.lit(1), [F.desc("id")]
    )
    assert collect_rows(cumsum_df.selectExpr("id + before").distinct()) == [(199_999,)]


def test_row_numbers_are_consecutive_across_days_and_name_prefixes(spark):
    df = spark.range(900).selectExpr(
        "id % 3 AS day", "translate(if(id < 3, '', string(id)), '12', 'Ａ📦') AS name"
    )
    expected_df = df.withColumn(
        "position", F.expr("row_number() OVER (ORDER BY day DESC, name)")
    )
    assert_rows_equal(with_row_number(df, "day", "name"), collect_rows(expected_df))


def test_new_ids_are_unique_nearly_dense_and_independent_of_partitioning(spark):
    count, last_id = 250_000, 1_000_000
    df = spark.range(count).selectExpr("id AS key", "if(id % 10 = 0, id, NULL) AS id")
    result_df = with_new_ids(df, ["key"], last_id, count)
    assert result_df.select("id").dropna().distinct().count() == count
    assert result_df.filter(
        f"if(key % 10 = 0, id <> key, id <= {last_id} OR id > {last_id + count})"
    ).isEmpty()
    assert result_df.exceptAll(
        with_new_ids(df.repartition(3), ["key"], last_id, count)
    ).isEmpty()

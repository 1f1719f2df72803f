"""Test the physical plan properties that determine whether a job scales to large, skewed inputs."""

import re

import pytest
from pyspark.sql import functions as F

from tests.builders import alert, at, bronze, day, make_delay_event, events, order
from tests.comparison import assert_rows_equal, collect_rows
from waybill.analytics import inventory, orders, quality
from waybill.operators.gold import aggregate_metric
from waybill.operators.ordered import with_preceding
from waybill.operators.serving import VIEWS, create_view
from waybill.operators.silver import to_partitioned_silver, to_silver
from waybill.operators.skew import join_lookup
from waybill.plans.transform import write_silver
from waybill.queries import QUERIES
from waybill.schemas import ORDERS
from waybill.session import apply_default_settings
from waybill.sources.dataset import read_table, read_tables, stream_table
from waybill.streaming.events import decode_topic_events
from waybill.streaming.figures import TopicHealth


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_event_type_filter_is_pushed_down_and_timestamp_is_parsed_once(
    spark, awkward_dir, plan_of
):
    plan = plan_of(QUERIES["sku_sourcing_concentration"](spark, awkward_dir))
    assert re.search(r"PushedFilters: .*EqualTo\(event_type,order_created\)", plan)
    assert plan.count("RLIKE") == 1


def test_messages_are_parsed_once_without_python_udfs(spark, awkward_dir, plan_of):
    plan = plan_of(
        decode_topic_events(read_table(spark, awkward_dir, "topic_messages"))
    )
    assert plan.count("VariantType") == 2
    assert "Python" not in plan


def test_gold_prunes_columns_and_partitions(spark, lake, plan_of):
    write_silver(lake.by_event_day, bronze(spark, order(at(1)), order(at(2))))
    plan = plan_of(
        aggregate_metric(lake.by_event_day.silver.read(), ORDERS).filter(
            F.col("date") == day(2)
        )
    )
    assert "ReadSchema: struct<event_type:string,supplier:string,qty:bigint>" in plan
    assert re.search(r"PartitionFilters: .*2026-03-02", plan)


@pytest.mark.parametrize(
    "name",
    [
        "approx_rolling_alerted_skus",
        "open_orders_daily",
        "orders_by_supplier",
        "orders_rolling_trend",
    ],
)
def test_time_series_reports_avoid_joins_on_skewed_keys(
    spark, awkward_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, awkward_dir))
    assert not re.search(
        r"CartesianProduct|NestedLoopJoin|Python|Left keys.*(sku|supplier)", plan
    )


def test_lookup_join_splits_skewed_partition(spark, plan_of):
    session = apply_default_settings(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(0, 100_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    joined_df = join_lookup(
        skewed_df, skewed_df.groupBy("key").count(), "key"
    ).selectExpr("max(xxhash64(*))")
    joined_df.collect()
    assert "skew=true" in plan_of(joined_df)


def test_stateful_stream_writes_batches_with_aqe_enabled(spark, lake, awkward_dir):
    aqe_settings = []

    class TopicHealthSpy(TopicHealth):
        def store(self, batch):
            aqe_settings.append(
                batch.rows.sparkSession.conf.get("spark.sql.adaptive.enabled")
            )

    TopicHealthSpy(lake).watch_topic(
        stream_table(spark, awkward_dir, "topic_messages")
    ).awaitTermination()
    assert aqe_settings == ["true"]


def test_defaults_do_not_override_explicit_settings(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.outputTimestampType", "INT96")
    assert (
        apply_default_settings(session).conf.get(
            "spark.sql.parquet.outputTimestampType"
        )
        == "INT96"
    )


@pytest.mark.parametrize(
    "report", [inventory.critical_delays, inventory.reorder_response]
)
def test_events_with_identical_timestamps_are_aggregated_before_windowing(
    spark, monkeypatch, plan_of, report
):
    input_row_counts = []

    def with_preceding_spy(df, *args, **aggregates):
        input_row_counts.append(df.count())
        return with_preceding(df, *args, **aggregates)

    monkeypatch.setattr(inventory, "with_preceding", with_preceding_spy)
    tied_events = [
        row
        for _ in range(200)
        for row in (alert(at(1)), order(at(1)), make_delay_event(at(1), at(2), at(4)))
    ]
    result_df = report(events(spark, *(row | {"sku": "K"} for row in tied_events)))
    assert result_df.count() == 200 and max(input_row_counts) <= 3
    assert not re.search(r"CartesianProduct|NestedLoopJoin|Python", plan_of(result_df))


def test_silver_is_shuffled_once(spark, plan_of):
    bronze_df = bronze(spark, *(order(at(1)) for _ in range(500)))
    for rows_per_bucket in (100, 1000):
        assert (
            len(
                re.findall(
                    r"^\(\d+\) Exchange",
                    plan_of(to_partitioned_silver(bronze_df, "date", rows_per_bucket)),
                    re.M,
                )
            )
            == 1
        )


def test_silver_partitions_stay_balanced_with_date_skew_and_duplicates(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = session.range(60_000).selectExpr(
        "string(if(id % 3 = 0, 0, id)) AS event_id",
        "'order_created' AS event_type",
        "format_string('2026-03-%02dT10:00:00Z', if(id % 3 = 2, 2 + id % 20, 1)) AS timestamp",
    )
    silver_df = to_partitioned_silver(skewed_df, "date", lane_rows=250)
    partition_sizes = [
        size for _, size in silver_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 1.7 * sum(partition_sizes) / 8
    assert_rows_equal(silver_df, collect_rows(to_silver(skewed_df)))
    # The 20,000 duplicate rows must be deduplicated before any shuffle.
    assert (
        max(map(float, re.findall(r"rowCount=([\d.E+]+)", plan_of(silver_df)))) < 41_000
    )


def test_rollup_does_not_expand_orders_per_grouping_level(spark, plan_of):
    rollup_df = orders.build_volume_rollup(
        events(spark, *(order(at(1), order_id=f"o{n % 150}") for n in range(200)))
    )
    assert [row[-3:] for row in collect_rows(rollup_df)] == [(200, 200, 150)] * 7
    assert (
        max(map(float, re.findall(r"rowCount=([\d.E+]+)", plan_of(rollup_df)))) <= 200
    )


def test_field_profile_stages_do_not_exceed_input_row_count(spark, plan_of):
    profile_df = quality.profile_fields(
        bronze(spark, *(order(at(1), order_id=f"o{n % 150}") for n in range(200)))
    )
    distinct_counts = {
        field: count for _, field, *_, count in collect_rows(profile_df) if count
    }
    assert distinct_counts == {
        "event_id": 200,
        "order_id": 150,
        "event_type": 1,
        "timestamp": 1,
        "supplier": 1,
        "qty": 1,
    }
    assert (
        max(map(float, re.findall(r"rowCount=([\d.E+]+)", plan_of(profile_df)))) <= 200
    )


def test_views_are_lazy_and_day_filter_is_pushed_down(spark, awkward_dir, plan_of):
    tables = read_tables(spark, awkward_dir)
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "defining views")
    views = {name: create_view(tables, name) for name in VIEWS}
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert sc.statusTracker().getJobIdsForGroup("defining views") == []
    assert "EqualTo(day,2026-03-08)" in plan_of(
        views["v_orders_created_daily"].filter(F.col("day") == day(8))
    )

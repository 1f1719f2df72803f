"""Command-line interface with one subcommand per job."""

import argparse
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from waybill.functions.times import in_date_range
from waybill.operators import serving
from waybill.plans import publish
from waybill.plans.arrival_days import (
    day_charts,
    day_kpis,
    stage_counts,
    transform_arrival_days,
)
from waybill.plans.compaction import compact
from waybill.plans.ingest import load_files, replay
from waybill.plans.repairs import apply_repairs
from waybill.plans.spellings import merge_duplicate_suppliers
from waybill.plans.stored_bronze import skipping_bad_files, transform_each_file
from waybill.plans.transform import CycleReport, load_silver, rebuild, run_file_mode
from waybill.plans.warehouse import import_warehouse
from waybill.queries import QUERIES
from waybill.queries.common import Query
from waybill.schemas import METRICS, WAREHOUSE_SCHEMAS
from waybill.session import build_session
from waybill.sources.database import Database
from waybill.sources.dataset import LAYER_SETTING, read_tables
from waybill.sources.lake import Lake
from waybill.sources.scratch import temporary_snapshots
from waybill.sources.topic import KafkaTopic, TableTopic, Topic
from waybill.streaming.episodes import AlertEpisodes
from waybill.streaming.figures import DelayWindows, LiveKpis, OrderStatus, TopicHealth
from waybill.streaming.hybrid import INGEST_SECONDS, REFRESH_SECONDS, run_hybrid
from waybill.streaming.ingest import landing_to_silver, topic_to_bronze
from waybill.streaming.notices import DelaysAboveBaseline, OrderDelayPairs
from waybill.streaming.strict import StrictIngestion, Strictness

Command = Callable[[SparkSession, Namespace], None]

_METRICS = {metric.name: metric for metric in METRICS}
_MONITORS = {
    monitor.name: monitor
    for monitor in (
        LiveKpis,
        DelayWindows,
        OrderStatus,
        TopicHealth,
        AlertEpisodes,
        OrderDelayPairs,
        DelaysAboveBaseline,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the command in ``argv``, which defaults to the process's arguments."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("waybill").setLevel(logging.INFO)
    spark = spark or build_session()
    with temporary_snapshots(spark):
        args.command(spark, args)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Stream the topic into Bronze, message by message or, with --flush-size, strictly in flushes."""
    lake = _get_lake(spark, args)
    messages = _get_topic(spark, args).stream()
    if args.flush_size or args.stop_at_refusal:
        flush_policy = Strictness(
            args.flush_size or Strictness.flush_size, args.stop_at_refusal
        )
        StrictIngestion(lake, flush_policy).run(messages, args.every)
    else:
        topic_to_bronze(lake, messages, args.every).awaitTermination()


def _load_files(spark: SparkSession, args: Namespace) -> None:
    """Load JSON Lines files into Bronze, accepting or rejecting each file as a whole."""
    load_files(_get_lake(spark, args), args.path)


def _file(spark: SparkSession, args: Namespace) -> None:
    """Load JSON Lines files and run the pipeline through to the warehouse."""
    lake = _get_lake(spark, args)
    _, report = run_file_mode(lake, args.path)
    _publish_cycle(lake, args, report)


def _hybrid(spark: SparkSession, args: Namespace) -> None:
    """Stream the topic into Bronze while refreshing Silver, Gold and the warehouse."""
    messages = _get_topic(spark, args).stream()
    refresh_interval = 1 if args.every is None else args.refresh_every
    run_hybrid(
        _get_lake(spark, args),
        messages,
        args.every,
        refresh_interval,
        database=_get_database(spark, args),
    )


def _watch_landing(spark: SparkSession, args: Namespace) -> None:
    """Merge each file that appears in a landing folder into Bronze and Silver."""
    landing_to_silver(_get_lake(spark, args), args.path, args.every).awaitTermination()


def _monitor(spark: SparkSession, args: Namespace) -> None:
    """Stream updates from the topic into a monitor table."""
    monitor = _MONITORS[args.monitor](_get_lake(spark, args))
    monitor.watch_topic(_get_topic(spark, args).stream(), args.every).awaitTermination()
    _write_or_show(monitor.read(), args)


def _transform(spark: SparkSession, args: Namespace) -> None:
    """Transform all of Bronze into the warehouse, or per arrival day or file, skipping bad files."""
    if (args.start or args.end) and args.by != "arrival-day":
        raise SystemExit(
            "--start and --end choose arrival days, so they need --by arrival-day"
        )
    lake = _get_lake(spark, args)
    lake.bronze.recover()
    run_on_bronze = partial(skipping_bad_files, lake, args.bronze or lake.bronze.path)
    if args.by == "event-day":
        _publish_cycle(
            lake, args, run_on_bronze(lambda files: rebuild(lake, files.read()))
        )
    elif args.by == "arrival-day":
        date_filter = in_date_range("ingest_date", args.start, args.end)
        run_on_bronze(
            lambda files: transform_arrival_days(lake, files.read().filter(date_filter))
        )
        _write_or_show(
            stage_counts(lake).filter(date_filter).orderBy("ingest_date"), args
        )
    else:
        _write_or_show(run_on_bronze(partial(transform_each_file, lake)), args)


def _load_silver(spark: SparkSession, args: Namespace) -> None:
    """Load existing Silver data into Gold and the warehouse, regardless of how it was ingested."""
    lake = _get_lake(spark, args)
    _publish_cycle(lake, args, load_silver(lake, args.days or None))


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Replace rejected records with corrections from a Parquet table and show the changed facts."""
    _write_or_show(
        apply_repairs(_get_lake(spark, args), spark.read.parquet(args.path)), args
    )


def _merge_spellings(spark: SparkSession, args: Namespace) -> None:
    """Merge the facts for each supplier's name variants under one catalog entry."""
    lake = _get_lake(spark, args)
    merge_duplicate_suppliers(lake, args.established_ids)
    _write_or_show(lake.retired_spellings.read(), args)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in date partitions before today. No other job may be appending to those partitions."""
    lake = _get_lake(spark, args)
    compact(
        lake.bronze if args.layer == "bronze" else lake.by_event_day.silver,
        datetime.now(UTC).date(),
    )


def _import(spark: SparkSession, args: Namespace) -> None:
    """Initialize a lake's warehouse from a data folder or, if none is given, from the database."""
    if args.data:
        tables = read_tables(spark, args.data)
    else:
        tables = {
            name: publish.read_table(_require_database(spark, args), name)
            for name in WAREHOUSE_SCHEMAS
        }
    import_warehouse(_get_lake(spark, args), tables)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Atomically upsert all of Gold into the database."""
    publish.publish_days(_get_lake(spark, args), _require_database(spark, args))


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Republish the Silver events in a date range to the topic."""
    events = _get_lake(spark, args).by_event_day.silver.read()
    replay(
        events.filter(in_date_range("date", args.start, args.end)),
        _get_topic(spark, args),
    )


def _facts(spark: SparkSession, args: Namespace) -> None:
    """Read a fact table, newest day first."""
    tables = _get_lake(spark, args).read_warehouse()
    _write_or_show(
        serving.read_facts(
            tables, _METRICS[args.metric], args.name, args.start, args.end
        ),
        args,
    )


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Show the KPIs and chart data for one arrival day."""
    lake = _get_lake(spark, args)
    day_kpis(lake, args.day).show()
    _write_or_show(day_charts(lake, args.day), args)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL over the warehouse tables and their three views."""
    tables = _get_lake(spark, args).read_warehouse()
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    for name in serving.VIEWS:
        if name in args.statement.lower():
            serving.create_view(tables, name)
    _write_or_show(spark.sql(args.statement), args)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over a data folder or a lake."""
    query = QUERIES[args.query]
    spark.conf.set(LAYER_SETTING, args.layer)
    try:
        _write_or_show(
            query(
                spark,
                args.path,
                **dict(_parse_parameter(query, setting) for setting in args.set),
            ),
            args,
        )
    finally:
        spark.conf.unset(LAYER_SETTING)


def _parse_parameter(query: Query, setting: str) -> tuple[str, object]:
    """Parse a ``name=value`` query parameter, converting the value to the type of its default."""
    defaults = {
        name: p.default
        for name, p in signature(query).parameters.items()
        if p.default is not p.empty
    }
    name, _, text = setting.partition("=")
    if name not in defaults:
        raise SystemExit(
            f"{query.__name__} has no parameter {name}; it has: {', '.join(defaults) or 'none'}"
        )
    parse = {int: int, date: date.fromisoformat, datetime: _utc_time}.get(
        type(defaults[name]), str
    )
    return name, parse(text)


def _utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _get_lake(spark: SparkSession, args: Namespace) -> Lake:
    return Lake(spark, args.lake, args.extra_field)


def _get_topic(spark: SparkSession, args: Namespace) -> Topic:
    if args.topic_table:
        return TableTopic(spark, args.topic_table, args.batch_size)
    return KafkaTopic(spark, args.servers, args.topic, args.batch_size)


def _get_database(spark: SparkSession, args: Namespace) -> Database | None:
    return Database(spark, args.database) if args.database else None


def _require_database(spark: SparkSession, args: Namespace) -> Database:
    if not args.database:
        raise SystemExit("name a database with --database or DATABASE_URL")
    return Database(spark, args.database)


def _publish_cycle(lake: Lake, args: Namespace, report: CycleReport) -> None:
    if database := _get_database(lake.spark, args):
        publish.publish_days(lake, database, report.days)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)


def _get_argument_specs() -> dict[str, dict]:
    """Return the ``add_argument`` options for every CLI argument, keyed by argument name."""
    date_spec = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    return {
        "path": {"help": "a file or folder"},
        "day": date_spec,
        "metric": {"choices": _METRICS},
        "monitor": {"choices": _MONITORS},
        "query": {
            "choices": sorted(QUERIES),
            "metavar": "query",
            "help": "one of: %(choices)s",
        },
        "statement": {"help": "a Spark SQL statement"},
        "--lake": {"required": True, "help": "the root folder of the lake"},
        "--extra-field": {
            "action": "append",
            "default": [],
            "help": "a further JSON key to keep; repeatable",
        },
        "--servers": {
            "default": os.getenv("KAFKA_BOOTSTRAP", KafkaTopic.servers),
            "help": "the Kafka brokers",
        },
        "--topic": {
            "default": os.getenv("KAFKA_TOPIC", KafkaTopic.name),
            "help": "the Kafka topic",
        },
        "--topic-table": {
            "help": "a Parquet table of messages to use instead of Kafka"
        },
        "--batch-size": {
            "type": int,
            "help": "the most Kafka messages, or topic table files, in one batch",
        },
        "--every": {
            "type": float,
            "default": INGEST_SECONDS,
            "help": "seconds between batches",
        },
        "--once": {
            "dest": "every",
            "action": "store_const",
            "const": None,
            "help": "stop when caught up",
        },
        "--flush-size": {
            "type": int,
            "help": "store so many messages of a partition together, or none of them",
        },
        "--stop-at-refusal": {
            "action": "store_true",
            "help": "fail at the first flush with a bad message",
        },
        "--refresh-every": {
            "type": float,
            "default": REFRESH_SECONDS,
            "help": "seconds between refreshes",
        },
        "--database": {
            "default": os.getenv("DATABASE_URL"),
            "help": "the JDBC URL of the serving database",
        },
        "--data": {"help": "a data folder"},
        "--bronze": {"help": "Bronze files outside the lake"},
        "--by": {
            "choices": ["event-day", "arrival-day", "file"],
            "default": "event-day",
        },
        "--layer": {"choices": ["bronze", "silver"], "default": "bronze"},
        "--name": {"help": "one supplier name or SKU code"},
        "--day": date_spec
        | {
            "dest": "days",
            "action": "append",
            "default": [],
            "help": "an event day; repeatable",
        },
        "--established-ids": {
            "type": int,
            "default": 0,
            "help": "prefer the catalog entries with ids up to this",
        },
        "--start": date_spec,
        "--end": date_spec,
        "--set": {
            "action": "append",
            "default": [],
            "metavar": "NAME=VALUE",
            "help": "a query parameter",
        },
        "--output": {"help": "write the whole result to this new Parquet folder"},
        "--show": {
            "type": int,
            "default": 20,
            "help": "rows to print when there is no --output",
        },
    }


def _build_parser() -> argparse.ArgumentParser:
    lake_args = ["--lake", "--extra-field"]
    topic_args = ["--servers", "--topic", "--topic-table", "--batch-size"]
    trigger_args = ["--every", "--once"]
    output_args = ["--output", "--show"]
    commands: dict[str, tuple[Command, list[str]]] = {
        "ingest": (
            _ingest,
            [
                *lake_args,
                *topic_args,
                *trigger_args,
                "--flush-size",
                "--stop-at-refusal",
            ],
        ),
        "load-files": (_load_files, ["path", *lake_args]),
        "file": (_file, ["path", *lake_args, "--database"]),
        "hybrid": (
            _hybrid,
            [*lake_args, *topic_args, *trigger_args, "--refresh-every", "--database"],
        ),
        "watch-landing": (_watch_landing, ["path", *lake_args, *trigger_args]),
        "monitor": (
            _monitor,
            ["monitor", *lake_args, *topic_args, *trigger_args, *output_args],
        ),
        "transform": (
            _transform,
            [
                *lake_args,
                "--bronze",
                "--by",
                "--start",
                "--end",
                "--database",
                *output_args,
            ],
        ),
        "load-silver": (_load_silver, [*lake_args, "--day", "--database"]),
        "repair": (_repair, ["path", *lake_args, *output_args]),
        "merge-spellings": (
            _merge_spellings,
            [*lake_args, "--established-ids", *output_args],
        ),
        "compact": (_compact, [*lake_args, "--layer"]),
        "import": (_import, [*lake_args, "--data", "--database"]),
        "publish": (_publish, [*lake_args, "--database"]),
        "replay": (_replay, [*lake_args, *topic_args, "--start", "--end"]),
        "facts": (
            _facts,
            ["metric", *lake_args, "--name", "--start", "--end", *output_args],
        ),
        "dashboard": (_dashboard, ["day", *lake_args, *output_args]),
        "sql": (_sql, ["statement", *lake_args, *output_args]),
        "query": (_query, ["query", "path", "--layer", "--set", *output_args]),
    }
    arg_specs = _get_argument_specs()
    parser = argparse.ArgumentParser(
        prog="waybill", description="Supply-chain event analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, arg_names) in commands.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **arg_specs[arg_name])
    return parser

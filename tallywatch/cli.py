"""Command-line interface.

A TOPIC is a folder or kafka://HOST:PORT/NAME. A STORE is a folder or a JDBC URL. Connection
settings for either come from a file of key=value lines, which keeps passwords out of process lists.
"""

import importlib
import inspect
import logging
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch import plans, schemas
from tallywatch.functions.times import DAY
from tallywatch.jobs import alert_loading, lake_upkeep, migration, publishing, retention
from tallywatch.jobs.load_cycle import MAX_CYCLE_BYTES, run_load_cycle
from tallywatch.jobs.monitor import Monitor
from tallywatch.jobs.reporting import store_dashboard
from tallywatch.operators import dashboard as figures
from tallywatch.operators.landing import POLL_INTERVAL, SETTLE_TIME
from tallywatch.rule import STANDARD_RULE, Rule
from tallywatch.session import build_session
from tallywatch.sources.alert_database import AlertDatabase
from tallywatch.sources.alert_table import AlertTable
from tallywatch.sources.lake import Lake
from tallywatch.sources.landing import LandingFolder
from tallywatch.sources.topics import BATCH_BYTES, FolderTopic, KafkaTopic, Topic
from tallywatch.streaming.clocks import with_processing_time
from tallywatch.streaming.detector import Detector, DetectorOutputs
from tallywatch.streaming.lake_loader import start_watcher
from tallywatch.streaming.lateness import warning_of_late_records
from tallywatch.streaming.sinks import await_all

_LIVE_INTERVAL = timedelta(seconds=5)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Convert payment requests to transactions and publish them to a topic."""
    publishing.publish_payments(
        _read_requests(spark, args), open_topic(spark, args), args.name
    )


def relay(spark: SparkSession, args: Namespace) -> None:
    """Stream payment requests from new files in a folder to a topic."""
    requests = spark.readStream.schema(schemas.PAYMENT_REQUEST).parquet(args.requests)
    checkpoint = f"{args.home}/checkpoints/publisher"
    interval = _resolve_interval(args, _LIVE_INTERVAL)
    await_all(
        publishing.start_publisher(
            requests, open_topic(spark, args), checkpoint, interval
        )
    )


def republish(spark: SparkSession, args: Namespace) -> None:
    """Republish the lake's transactions to a topic."""
    publishing.republish_lake(
        Lake(spark, args.lake).read(), open_topic(spark, args), args.name
    )


def detect(spark: SparkSession, args: Namespace) -> None:
    """Consume a topic, alert on windows over the threshold, and write records to the landing folder."""
    outputs = replace(
        DetectorOutputs.under(spark, args.home),
        alerts=open_store(spark, args),
        landing=LandingFolder(spark, args.landing),
    )
    detector = Detector(
        outputs, f"{args.home}/checkpoints/detector", _rule(args), args.fail_on_bad
    )
    if not args.recorded_clock:
        detector = replace(detector, detected_at=F.current_timestamp())

    def consume(source: Topic, interval: timedelta | None) -> None:
        records = (
            source.stream()
            if args.from_start
            else source.stream_from_latest(detector.checkpoint)
        )
        await_all(
            detector.start(
                records if args.recorded_clock else with_processing_time(records),
                interval,
            )
        )

    topic = open_topic(spark, args, None if args.recorded_clock else args.batch_bytes)
    with warning_of_late_records(spark):
        if args.recorded_clock and isinstance(topic, FolderTopic):
            for chunk in topic.backlog_parts(detector.checkpoint, args.batch_bytes):
                consume(chunk, None)
        consume(topic, _resolve_interval(args, _LIVE_INTERVAL))


def sync(spark: SparkSession, args: Namespace) -> None:
    """Load landing files older than the settle time into the lake and archive them."""
    landing = LandingFolder(spark, args.landing, args.archive)
    lake = Lake(spark, args.lake)
    audit = run_load_cycle(landing, lake, args.as_of, args.settle_seconds)
    aggregations = [
        F.count("*").alias("files"),
        F.sum("rows_loaded").alias("rows_loaded"),
    ]
    audit.groupBy("status").agg(*aggregations).show()


def watch(spark: SparkSession, args: Namespace) -> None:
    """Continuously load new and appended data from the landing folder into the lake."""
    landing = LandingFolder(spark, args.landing, args.archive)
    lake = Lake(spark, args.lake)
    timing_args = (
        _resolve_interval(args, POLL_INTERVAL),
        args.settle_seconds,
        args.archive_after_hours,
    )
    await_all(start_watcher(landing, lake, *timing_args, args.cycle_bytes))


def expire(spark: SparkSession, args: Namespace) -> None:
    """Delete lake rows past the retention period, except the evidence for stored alerts."""
    lake = Lake(spark, args.lake)
    cutoff = retention.retention_cutoff(args.as_of, args.retention_hours)
    retention.expire(lake, open_store(spark, args).read(), cutoff, _rule(args))
    records = retention.read_expiry_records(lake).filter(
        F.col("cutoff") == F.lit(cutoff)
    )
    _write_or_show(records.orderBy("ingest_hour"), args)


def migrate(spark: SparkSession, args: Namespace) -> None:
    """Migrate a legacy lake with plain hour folders and mixed schemas to a typed, partitioned one."""
    migration.migrate(args.old_lake, Lake(spark, args.lake))


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files in each hourly lake partition."""
    lake_upkeep.compact(Lake(spark, args.lake))


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill missing alerts by applying the rule to the lake's history."""
    history = Lake(spark, args.lake).read()
    alert_loading.backfill(
        history, open_store(spark, args), f"{args.home}/refused", _rule(args)
    )


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Show the current hour's summary metrics and each account's at-risk volume."""
    store = open_store(spark, args)
    start = figures.hour_start(args.as_of)
    if args.output:
        _write_or_show(store_dashboard(store, start), args)
    else:
        alerts = store.read(since=start)
        figures.headline_totals(alerts, start).show()
        _write_or_show(figures.report_lines(alerts, start), args)


def alert_counts(spark: SparkSession, args: Namespace) -> None:
    """Count all stored alerts per account."""
    counts = figures.alert_counts(open_store(spark, args).read())
    _write_or_show(counts.orderBy(F.desc("alert_count"), "account_id"), args)


def monitor(spark: SparkSession, args: Namespace) -> None:
    """Run payment requests through the end-to-end pipeline and report per account."""
    pipeline = Monitor(spark, args.home, _rule(args))
    pipeline.process(_read_requests(spark, args), args.name or args.requests)
    _write_or_show(pipeline.report(), args)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a folder of exported tables."""
    _write_or_show(discover_queries()[args.query](spark, args.data), args)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public ``(spark, data_dir)`` functions in ``tallywatch.plans``, keyed by name."""
    modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    return {
        name: function
        for module in modules
        for name, function in vars(importlib.import_module(module.name)).items()
        if inspect.isfunction(function)
        and function.__module__ == module.name
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def open_topic(
    spark: SparkSession, args: Namespace, batch_bytes: int | None = None
) -> Topic:
    """Return the folder or Kafka topic specified by ``--topic``."""
    if not args.topic.startswith("kafka://"):
        return FolderTopic(spark, args.topic, batch_bytes)
    servers, _, name = args.topic.removeprefix("kafka://").partition("/")
    return KafkaTopic(spark, servers, name or KafkaTopic.name, args.kafka_settings)


def open_store(spark: SparkSession, args: Namespace) -> alert_loading.AlertStore:
    """Return the folder or JDBC alert store specified by ``--alerts``."""
    if not args.alerts.startswith("jdbc:"):
        return AlertTable(spark, args.alerts)
    return AlertDatabase(spark, args.alerts, args.jdbc_table, args.jdbc_settings)


def parse_args(argv: Sequence[str] | None = None) -> Namespace:
    """Parse command-line arguments, setting ``run`` to the selected subcommand's handler."""
    topic_flags = ["--topic", "--kafka-settings"]
    store_flags = ["--alerts", "--jdbc-table", "--jdbc-settings"]
    rule_flags = ["--threshold", "--window-seconds"]
    trigger_flags = ["--every", "--once"]
    output_flags = ["--output", "--rows"]
    read_flags = ["--from-start", "--recorded-clock", "--fail-on-bad", "--batch-bytes"]
    load_flags = ["--landing", "--lake", "--archive", "--settle-seconds"]
    commands = {
        publish: ["--requests", *topic_flags, "--name"],
        relay: ["--requests", *topic_flags, "--home", *trigger_flags],
        republish: ["--lake", *topic_flags, "--name"],
        detect: [
            *topic_flags,
            *store_flags,
            "--landing",
            "--home",
            *rule_flags,
            *trigger_flags,
            *read_flags,
        ],
        sync: [*load_flags, "--as-of"],
        watch: [*load_flags, "--archive-after-hours", "--cycle-bytes", *trigger_flags],
        expire: [
            "--lake",
            *store_flags,
            "--retention-hours",
            "--as-of",
            *rule_flags,
            *output_flags,
        ],
        migrate: ["--old-lake", "--lake"],
        compact: ["--lake"],
        backfill: ["--lake", *store_flags, "--home", *rule_flags],
        dashboard: [*store_flags, "--as-of", *output_flags],
        alert_counts: [*store_flags, *output_flags],
        monitor: ["--requests", "--home", "--name", *rule_flags, *output_flags],
        query: ["query", "--data", *output_flags],
    }
    specs = _argument_specs()
    parser = ArgumentParser(prog="tallywatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, flags in commands.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag in flags:
            subparser.add_argument(flag, **specs[flag])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallywatch").setLevel(logging.INFO)
    args.run(build_session(f"tallywatch {args.run.__name__}"), args)


def _argument_specs() -> dict[str, dict[str, object]]:
    def required(text: str, metavar: str = "PATH") -> dict[str, object]:
        return {"required": True, "metavar": metavar, "help": text}

    def optional(
        text: str, arg_type: Callable = str, default: object = None
    ) -> dict[str, object]:
        return {"type": arg_type, "default": default, "help": text}

    def flag(text: str) -> dict[str, object]:
        return {"action": "store_true", "help": text}

    query_names = sorted(discover_queries())
    return {
        "query": {"choices": query_names, "metavar": "NAME", "help": "%(choices)s"},
        "--data": required("folder of exported tables"),
        "--requests": required("Parquet table of payment requests"),
        "--topic": required("folder, or kafka://HOST:PORT/NAME", "TOPIC"),
        "--alerts": required("folder, or JDBC URL", "STORE"),
        "--landing": required("landing folder"),
        "--lake": required("lake folder"),
        "--old-lake": required("folder that holds transactions/yyyy/MM/dd/HH"),
        "--home": required("folder for checkpoints, reports and rows set aside"),
        "--kafka-settings": optional("file of connector options", _settings_file, {}),
        "--jdbc-settings": optional(
            "file of connection properties", _settings_file, {}
        ),
        "--jdbc-table": optional("default: %(default)s", str, AlertDatabase.table),
        "--name": optional(
            "name of this load; a name that was loaded before is skipped"
        ),
        "--archive": optional(
            "where loaded files go; default: archived/ in the landing folder"
        ),
        "--as-of": optional(
            "ISO-8601 time, UTC unless it says otherwise; default: now", _time
        ),
        "--threshold": optional("default: %(default)s", float, STANDARD_RULE.threshold),
        "--window-seconds": optional("default: 60", _seconds, STANDARD_RULE.window),
        "--settle-seconds": optional(
            "rest before loading; default: 10", _seconds, SETTLE_TIME
        ),
        "--archive-after-hours": optional(
            "rest before archiving; default: 24", _hours, DAY
        ),
        "--retention-hours": optional("default: 72", _hours, retention.RETENTION),
        "--batch-bytes": optional(
            "of a folder topic per batch; default: 2 GiB", int, BATCH_BYTES
        ),
        "--cycle-bytes": optional(
            "of new text per load cycle; default: 16 GiB", int, MAX_CYCLE_BYTES
        ),
        "--every": optional("seconds between micro-batches", _seconds),
        "--output": optional("write the whole result to this new Parquet folder"),
        "--rows": optional(
            "rows to print without --output; default: %(default)s", int, 50
        ),
        "--once": flag("process what has arrived, then stop"),
        "--from-start": flag("on the first start, read the topic's backlog too"),
        "--recorded-clock": flag(
            "go by the records' arrival times, which must be in order"
        ),
        "--fail-on-bad": flag("stop at a bad record instead of setting it aside"),
    }


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _time(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _settings_file(path: str) -> dict[str, str]:
    lines = (
        line.strip() for line in Path(path).read_text(encoding="utf-8").splitlines()
    )
    pairs = (line.partition("=") for line in lines if line and not line.startswith("#"))
    return {key.strip(): value.strip() for key, _, value in pairs}


def _rule(args: Namespace) -> Rule:
    return Rule(args.threshold, args.window_seconds)


def _resolve_interval(args: Namespace, default: timedelta) -> timedelta | None:
    return None if args.once else args.every or default


def _read_requests(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(schemas.PAYMENT_REQUEST).parquet(args.requests)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)

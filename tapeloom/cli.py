"""Run a single job or query. Paths can be on any file system Spark supports. Exits non-zero on failure."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tapeloom.catalog import discover_queries, get_query_descriptions, register_views
from tapeloom.plans.backfill import merge_missing_ticks
from tapeloom.plans.compaction import compact_closed_days
from tapeloom.plans.daily import RETRY_DELAY, run_daily_batch
from tapeloom.plans.end_to_end import quotes_to_summary
from tapeloom.plans.gold import publish_gold
from tapeloom.plans.quotes import publish_quotes
from tapeloom.plans.silver import (
    build_silver,
    read_silver,
    refresh_silver,
    update_silver,
)
from tapeloom.plans.silver_table import SilverTable
from tapeloom.sources.bronze import BronzeTable, read_bronze_at
from tapeloom.sources.inputs import read_table
from tapeloom.sources.scratch import scratch_scope
from tapeloom.sources.serving import ServingTarget, open_target
from tapeloom.sources.topics import Topic, open_topic
from tapeloom.streaming.health import HealthSink
from tapeloom.streaming.ingest import BronzeSink, QuarantineSink
from tapeloom.streaming.runner import COMMIT_INTERVAL, Sink, catch_up, start_stream
from tapeloom.streaming.ticks import CleanTickSink, LatestQuoteSink
from tapeloom.streaming.views import (
    BandAlertSink,
    CategoryActivitySink,
    DailyBarSink,
    FeedSessionSink,
    SilverSink,
)

PASSWORD_ENV_VAR = "TAPELOOM_DB_PASSWORD"

LIVE_TABLES = {
    "clean-ticks": CleanTickSink,
    "latest-quotes": LatestQuoteSink,
    "daily-bars": DailyBarSink,
    "feed-sessions": FeedSessionSink,
    "silver": SilverSink,
}
COMPACTED_TABLES = {
    **{kind: sink for kind, sink in LIVE_TABLES.items() if sink is not LatestQuoteSink},
    "band-alerts": BandAlertSink,
    "category-activity": CategoryActivitySink,
    "feed-health": HealthSink,
}


def _key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value


_KEY_VALUE_KWARGS = {
    "type": _key_value,
    "action": "append",
    "default": [],
    "metavar": "KEY=VALUE",
}
_OPTIONS = {
    "--polls": {"required": True, "help": "Parquet table of polled quotes"},
    "--watchlist": {
        "required": True,
        "help": "Parquet table of symbols and their categories",
    },
    "--source": {"required": True, "help": "existing table of raw ticks"},
    "--format": {
        "default": "parquet",
        "help": "Spark format of that table, such as delta (default: %(default)s)",
    },
    "--topic": {
        "required": True,
        "help": "kafka://host:port/name, or a folder of Parquet messages",
    },
    "--topic-option": {
        **_KEY_VALUE_KWARGS,
        "help": "passed on to Spark's Kafka or file source",
    },
    "--bronze": {"required": True, "help": "bronze table"},
    "--commits": {"help": "bronze's commit list (default: BRONZE/commits)"},
    "--quarantine": {
        "help": "table for unusable messages; without it they are stored in bronze too"
    },
    "--silver": {"required": True, "help": "silver table"},
    "--table": {"required": True, "help": "the live table"},
    "--lake": {"required": True, "help": "folder for the topic, bronze and silver"},
    "--progress": {
        "required": True,
        "help": "where this job keeps how far it has come",
    },
    "--target": {"required": True, "help": "jdbc: URL or folder for the gold tables"},
    "--target-option": {
        **_KEY_VALUE_KWARGS,
        "help": f"JDBC option; the password is read from ${PASSWORD_ENV_VAR}",
    },
    "--interval": {
        "default": COMMIT_INTERVAL,
        "help": "time between commits (default: %(default)s)",
    },
    "--once": {"action": "store_true", "help": "take what has arrived, then stop"},
    "--export": {"help": "with --once: new Parquet folder for the result so far"},
    "--retry-seconds": {
        "type": float,
        "default": RETRY_DELAY.total_seconds(),
        "help": "default: %(default)s",
    },
    "--data": {
        "required": True,
        "help": "folder of input tables, each called TABLE.parquet",
    },
    "--output": {
        "help": "new Parquet folder for the result; without it the first rows are shown"
    },
    "kind": {"choices": LIVE_TABLES},
    "table_kind": {"choices": COMPACTED_TABLES},
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
        "help": "one of the queries below",
    },
    "statement": {
        "help": "Spark SQL over silver, stock_prices, technical_signals and stock_summary"
    },
}
_TOPIC_OPTIONS = ("--topic", "--topic-option")
_STREAM_OPTIONS = (*_TOPIC_OPTIONS, "--progress", "--interval", "--once", "--export")
_SILVER_OPTIONS = ("--bronze", "--commits", "--silver", "--progress")
_TARGET_OPTIONS = ("--target", "--target-option")

Command = Callable[[SparkSession, argparse.Namespace], None]
_COMMANDS: dict[Command, Sequence[str]] = {}


def command(*options: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand with the given options. Its docstring is used as the help text."""

    def register(handler: Command) -> Command:
        _COMMANDS[handler] = options
        return handler

    return register


@command("--polls", *_TOPIC_OPTIONS)
def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Send polled quotes to the topic as JSON messages keyed by symbol."""
    publish_quotes(
        read_table(spark, args.polls, "quote_polls"), _open_topic_from_args(args)
    )


@command(*_STREAM_OPTIONS, "--bronze", "--quarantine")
def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream the topic into bronze, storing each message exactly once."""
    bronze = BronzeTable(spark, args.bronze)
    sink = (
        QuarantineSink(bronze, args.quarantine)
        if args.quarantine
        else BronzeSink(bronze)
    )
    _run_stream(_open_topic_from_args(args).stream(spark), sink, args)


@command("--source", "--format", "--bronze")
def import_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bootstrap a new bronze table from an existing table of raw ticks."""
    BronzeTable(spark, args.bronze).start_from(
        spark.read.load(args.source, args.format)
    )


@command(*_TOPIC_OPTIONS, "--bronze")
def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replay the topic after an outage and backfill ticks missing from bronze."""
    merge_missing_ticks(
        _open_topic_from_args(args).replay(spark), BronzeTable(spark, args.bronze)
    )


@command("--bronze")
def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact small files in bronze's closed date partitions."""
    bronze = BronzeTable(spark, args.bronze)
    compact_closed_days(bronze.ticks)
    compact_closed_days(bronze.commits)


@command("table_kind", "--table")
def compact_live(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a live table's small files and merge its appended changes."""
    COMPACTED_TABLES[args.table_kind](spark, args.table).compact()


@command("--silver")
def compact_silver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge rows appended by incremental updates into silver's date partitions."""
    SilverTable(spark, args.silver).compact()


@command("--bronze", "--silver")
def silver_build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite silver with cleaned ticks and indicators computed from all of bronze."""
    build_silver(read_bronze_at(spark, args.bronze), args.silver)


@command(*_SILVER_OPTIONS)
def silver_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild silver from the latest safe bronze version if there is new data."""
    refresh_silver(*_read_bronze_and_commits(spark, args), args.silver, args.progress)


@command(*_SILVER_OPTIONS)
def silver_update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally apply new bronze versions to silver, writing only changed rows."""
    update_silver(*_read_bronze_and_commits(spark, args), args.silver, args.progress)


@command("--silver", *_TARGET_OPTIONS)
def gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the three serving tables from silver."""
    publish_gold(spark, args.silver, _open_target_from_args(args))


@command(*_SILVER_OPTIONS, *_TARGET_OPTIONS, "--retry-seconds", "--output")
def daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the weekday batch: refresh silver, then publish gold, with one retry per stage."""
    delay = timedelta(seconds=args.retry_seconds)
    _write_or_show(
        run_daily_batch(
            *_read_bronze_and_commits(spark, args),
            args.silver,
            args.progress,
            _open_target_from_args(args),
            delay,
        ),
        args,
    )


@command("--polls", "--lake", *_TARGET_OPTIONS)
def end_to_end(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the full pipeline from polled quotes through the topic, bronze, silver and gold."""
    quotes_to_summary(
        read_table(spark, args.polls, "quote_polls"),
        args.lake,
        _open_target_from_args(args),
    )


@command("kind", *_STREAM_OPTIONS, "--table")
def live(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream the topic into a live table, deduplicating ticks and including late arrivals."""
    _run_stream(
        _open_topic_from_args(args).stream(spark),
        LIVE_TABLES[args.kind](spark, args.table),
        args,
    )


@command(*_STREAM_OPTIONS, "--table", "--bronze")
def band_alerts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Record live prices that breach the 20-day Bollinger bands computed from bronze history."""
    sink = BandAlertSink.from_history(
        spark, args.table, read_bronze_at(spark, args.bronze)
    )
    _run_stream(_open_topic_from_args(args).stream(spark), sink, args)


@command(*_STREAM_OPTIONS, "--table", "--watchlist")
def category_activity(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count live ticks, symbols, rises and falls per category over a one-hour sliding window."""
    watchlist_df = read_table(spark, args.watchlist, "watchlist")
    _run_stream(
        _open_topic_from_args(args).stream(spark),
        CategoryActivitySink(spark, args.table, watchlist_df),
        args,
    )


@command(*_STREAM_OPTIONS, "--table")
def feed_health(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count received, rejected and late messages per hour and topic partition."""
    _run_stream(
        _open_topic_from_args(args).stream(spark), HealthSink(spark, args.table), args
    )


@command("name", "--data", "--output")
def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report or model on a directory of input tables. Jobs execute as trial runs in scratch space."""
    _write_or_show(discover_queries()[args.name](spark, args.data), args)


@command("statement", "--silver", "--output")
def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run Spark SQL over silver and the three serving tables derived from it."""
    register_views(read_silver(spark, args.silver))
    _write_or_show(spark.sql(args.statement), args)


def _open_topic_from_args(args: argparse.Namespace) -> Topic:
    return open_topic(args.topic, dict(args.topic_option))


def _open_target_from_args(args: argparse.Namespace) -> ServingTarget:
    options = dict(args.target_option)
    if PASSWORD_ENV_VAR in os.environ:
        options["password"] = os.environ[PASSWORD_ENV_VAR]
    return open_target(args.target, options)


def _read_bronze_and_commits(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    """Read the commit log before bronze, so the data covers every listed commit even during concurrent ingestion."""
    commits_df = read_table(
        spark, args.commits or f"{args.bronze}/commits", "bronze_commits"
    )
    return read_bronze_at(spark, args.bronze), commits_df


def _run_stream(stream_df: DataFrame, sink: Sink, args: argparse.Namespace) -> None:
    if not args.once:
        start_stream(stream_df, sink, args.progress, args.interval).awaitTermination()
        return
    catch_up(stream_df, sink, args.progress)
    if args.export:
        sink.read().write.parquet(args.export)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=False)


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse command-line arguments. The result's ``run`` attribute is the selected subcommand's handler."""
    parser = argparse.ArgumentParser(prog="tapeloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for handler, options in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        if handler is query:
            subparser.formatter_class = argparse.RawDescriptionHelpFormatter
            subparser.epilog = "\n".join(
                f"{query_name:26}{description}"
                for query_name, description in sorted(get_query_descriptions().items())
            )
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI with the Spark UI disabled. Master, memory and other Spark settings come from ``spark-submit``."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tapeloom").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"tapeloom {args.command}").config(
        "spark.ui.enabled", "false"
    )
    with builder.getOrCreate() as spark, scratch_scope():
        args.run(spark, args)

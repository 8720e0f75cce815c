"""Command-line interface: ``python -m oddsmill <command>``, or ``spark-submit`` on a cluster."""

from __future__ import annotations

import argparse
import datetime
import functools
import inspect
import logging
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from oddsmill import schemas
from oddsmill.catalogue.runners import build_match_odds_runners
from oddsmill.functions.times import DAY_SECONDS
from oddsmill.history import store
from oddsmill.plans.load import OddsLoad, load_imports
from oddsmill.quality.checks import run_checks
from oddsmill.registry import discover_queries
from oddsmill.session import build_session
from oddsmill.sources.inputs import Inputs
from oddsmill.sources.landing import CATALOGUE, FEED
from oddsmill.sources.warehouse import Warehouse
from oddsmill.streaming import books, ingest, live, monitors
from oddsmill.streaming.captures import import_captures
from oddsmill.streaming.job import read_parquet_stream, read_arrived

STREAMING_JOBS = {
    "ticks": ingest.TickStream,
    "message-log": ingest.MessageLog,
    "distinct-messages": ingest.DistinctMessages,
    "odds-wide": ingest.WideStream,
    "live-odds": live.LiveOdds,
    "price-alerts": live.PriceAlerts,
    "market-activity": monitors.MarketActivity,
    "market-sessions": monitors.MarketSessions,
    "feed-health": monitors.FeedHealth,
    "book-activity": books.BookActivity,
}


def _get_query_options(query: Callable) -> dict[str, object]:
    parameters = list(inspect.signature(query).parameters.values())
    return {parameter.name: parameter.default for parameter in parameters[2:]}


def _describe(query: Callable) -> str:
    options = "".join(
        f" [{name}={default}]" for name, default in _get_query_options(query).items()
    )
    return f"{query.__name__:28} {inspect.getdoc(query).splitlines()[0]}{options}"


def _option(text: str) -> tuple[str, int | float]:
    name, _, value = text.partition("=")
    return name, float(value) if "." in value else int(value)


def _day(text: str) -> str:
    return datetime.date.fromisoformat(text).isoformat()


def _query(spark: SparkSession, args: argparse.Namespace) -> int:
    result = discover_queries()[args.name](spark, args.data, **dict(args.set))
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)
    return 0


def _load(spark: SparkSession, args: argparse.Namespace) -> int:
    warehouse = Warehouse(spark, args.warehouse)
    initial_history = (
        Inputs(spark, args.start_from).odds_history() if args.start_from else None
    )
    if args.captures:
        feed, replies = (
            import_captures(
                spark, f"{args.captures}/{name}", f"{args.warehouse}/captures/{name}"
            )
            for name in (FEED.folder, CATALOGUE.folder)
        )
        load_imports(warehouse, feed, replies, args.as_of, initial_history)
    else:
        inputs = Inputs(spark, args.data)
        feed = inputs.feed_lines()
        replies = inputs.catalogue_replies()
        OddsLoad(warehouse, feed, replies, args.as_of, initial_history).run()
    return 0


def _check(spark: SparkSession, args: argparse.Namespace) -> int:
    warehouse = Warehouse(spark, args.warehouse)
    history = warehouse.history.read().drop("change_date")
    tomorrow = int(time.time()) + DAY_SECONDS
    report = run_checks(history, warehouse.quality_checkpoints, until=tomorrow)
    report.show(truncate=False)
    return 0 if report.filter("NOT passed").isEmpty() else 1


def _compact(spark: SparkSession, args: argparse.Namespace) -> int:
    store.compact(Warehouse(spark, args.warehouse).history, args.day)
    return 0


def _backfill(spark: SparkSession, args: argparse.Namespace) -> int:
    warehouse = Warehouse(spark, args.warehouse)
    store.backfill(warehouse.history, warehouse.market_runners.read())
    return 0


def _sql(spark: SparkSession, args: argparse.Namespace) -> int:
    Warehouse(spark, args.warehouse).publish_views()
    spark.sql(args.statement).show(truncate=False)
    return 0


def _follow(spark: SparkSession, args: argparse.Namespace) -> int:
    warehouse = Warehouse(spark, args.warehouse)

    def load_runners() -> DataFrame:
        return build_match_odds_runners(
            warehouse.newest_entries.read(), int(time.time())
        )

    extra_job_args = {
        "odds-wide": [load_runners, warehouse.history],
        "live-odds": [
            functools.partial(read_arrived, spark, args.feed, schemas.FEED_LINES)
        ],
    }
    job_dir = f"{args.warehouse}/streams/{args.job}"
    job = STREAMING_JOBS[args.job](spark, job_dir, *extra_job_args.get(args.job, []))
    streams = [read_parquet_stream(spark, args.feed, schemas.FEED_LINES)]
    if args.books:
        streams.insert(0, read_parquet_stream(spark, args.books, schemas.REPLIES))
    job.start(*streams, every=args.every).awaitTermination()
    job.result().show(truncate=False)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "oddsmill", description="Betting-exchange odds on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the ready-made queries")

    def add_command(
        name: str, handler: Callable, summary: str, *dir_options: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for option in dir_options:
            subparser.add_argument(f"--{option}", required=True, metavar="FOLDER")
        return subparser

    query = add_command("query", _query, "run a ready-made query", "data")
    query.add_argument("name", choices=discover_queries(), metavar="NAME")
    query.add_argument(
        "--output", metavar="FOLDER", help="new folder for the result, as Parquet"
    )
    query.add_argument(
        "--set",
        type=_option,
        action="append",
        default=[],
        metavar="OPTION=NUMBER",
        help="change one of the options that the list command shows",
    )

    load = add_command("load", _load, "load new captures into the history", "warehouse")
    source = load.add_mutually_exclusive_group(required=True)
    source.add_argument("--data", metavar="FOLDER", help="input tables")
    source.add_argument(
        "--captures", metavar="FOLDER", help="raw files in Streams and MatchInfos"
    )
    load.add_argument(
        "--as-of", type=int, default=int(time.time()), help="epoch seconds (now)"
    )
    load.add_argument(
        "--start-from",
        metavar="FOLDER",
        help="data folder whose odds_history starts a new history",
    )

    add_command(
        "check", _check, "check the history; exit with 1 if a check fails", "warehouse"
    )
    compact = add_command(
        "compact", _compact, "rewrite the history with one row per tick", "warehouse"
    )
    compact.add_argument(
        "--day",
        type=_day,
        action="append",
        metavar="YYYY-MM-DD",
        help="only this local date",
    )
    add_command(
        "backfill", _backfill, "fill missing market details in the history", "warehouse"
    )
    add_command(
        "sql", _sql, "run SQL over the stored tables", "warehouse"
    ).add_argument("statement")

    follow = add_command("follow", _follow, "run a streaming job", "feed", "warehouse")
    follow.add_argument("job", choices=STREAMING_JOBS)
    follow.add_argument(
        "--books", metavar="FOLDER", help="book replies, for book-activity"
    )
    follow.add_argument(
        "--every", help='keep running at an interval such as "30 seconds"'
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(map(_describe, discover_queries().values())))
        return 0
    if args.command == "follow" and bool(args.books) != (args.job == "book-activity"):
        parser.error("--books is required for book-activity and for no other job")
    if args.command == "query":
        unknown_options = (
            dict(args.set).keys()
            - _get_query_options(discover_queries()[args.name]).keys()
        )
        if unknown_options:
            parser.error(
                f"{args.name} has no option {', '.join(sorted(unknown_options))}"
            )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("oddsmill").setLevel(logging.INFO)
    return args.run(SparkSession.getActiveSession() or build_session(), args)

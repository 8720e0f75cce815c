"""Predefined queries that replay a data directory through a streaming job and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddsmill.catalogue.entries import parse_entries
from oddsmill.catalogue.runners import build_runner_table
from oddsmill.defaults import LOAD_TIME
from oddsmill.session import run_concurrently, new_scratch_path
from oddsmill.sources.inputs import Inputs
from oddsmill.sources.warehouse import Warehouse
from oddsmill.streaming.books import BookActivity
from oddsmill.streaming.ingest import (
    DistinctMessages,
    MessageLog,
    TickStream,
    WideStream,
)
from oddsmill.streaming.live import LiveOdds, PriceAlerts
from oddsmill.streaming.monitors import FeedHealth, MarketActivity, MarketSessions
from oddsmill.streaming.replay import Replay, run_with_replays


def _build_feed_replay(
    spark: SparkSession, data_dir: str, order: str = "line_id"
) -> Replay:
    return Replay(Inputs(spark, data_dir).feed_lines(), order)


def stream_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed into ticks as it arrives."""
    return run_with_replays(
        TickStream(spark, new_scratch_path(spark)), _build_feed_replay(spark, data_dir)
    )


def stream_odds_wide(
    spark: SparkSession, data_dir: str, as_of: int = LOAD_TIME
) -> DataFrame:
    """Update the wide table incrementally, with the catalogue arriving after the first batch."""
    runners = Warehouse.scratch(spark).market_runners
    job = WideStream(spark, new_scratch_path(spark), runners.read)
    feed = _build_feed_replay(spark, data_dir)
    feed.deliver()
    job.catch_up(feed.stream)
    runners.replace(
        build_runner_table(
            parse_entries(Inputs(spark, data_dir).catalogue_replies()), as_of
        )
    )
    return run_with_replays(job, feed)


def stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log every message exactly once, stopping and restarting the job at capture boundaries."""
    captures = _build_feed_replay(spark, data_dir, order="capture_id")
    log = run_with_replays(MessageLog(spark, new_scratch_path(spark)), captures)
    return log.select("line_id", "capture_id", "kind", "token", "pt", "markets")


def stream_drop_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages, regardless of how often or how late they are resent."""
    log = run_with_replays(
        DistinctMessages(spark, new_scratch_path(spark)),
        _build_feed_replay(spark, data_dir),
    )
    return log.select("line_id", "capture_id", "token", "pt", "markets")


def stream_live_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live cache of every runner's best prices from images and changes."""
    feed = _build_feed_replay(spark, data_dir)
    return run_with_replays(
        LiveOdds(spark, new_scratch_path(spark), feed.delivered), feed
    )


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert as soon as a runner's back odds change by more than 20%."""
    return run_with_replays(
        PriceAlerts(spark, new_scratch_path(spark)), _build_feed_replay(spark, data_dir)
    )


def stream_market_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each market's rate of price changes in sliding one-minute windows."""
    return run_with_replays(
        MarketActivity(spark, new_scratch_path(spark)),
        _build_feed_replay(spark, data_dir),
    )


def stream_market_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each market's updates into sessions to reveal gaps in feed coverage."""
    return run_with_replays(
        MarketSessions(spark, new_scratch_path(spark)),
        _build_feed_replay(spark, data_dir),
    )


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the feed for malformed lines and stalls, in 30-second periods of arrival time."""
    return run_with_replays(
        FeedHealth(spark, new_scratch_path(spark)), _build_feed_replay(spark, data_dir)
    )


def stream_book_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join fetched books with the feed updates just before them, as both streams arrive."""
    books, feed = run_concurrently(
        spark,
        lambda: Replay(Inputs(spark, data_dir).book_replies(), "response_id"),
        lambda: _build_feed_replay(spark, data_dir),
    )
    return run_with_replays(BookActivity(spark, new_scratch_path(spark)), books, feed)

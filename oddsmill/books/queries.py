"""Predefined order book queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddsmill.books import margins, offers, timeline
from oddsmill.feed.messages import parse_messages
from oddsmill.feed.ticks import to_ticks
from oddsmill.sources.inputs import Inputs
from oddsmill.sources.replies import extract_market_items


def _load_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return offers.parse_books(Inputs(spark, data_dir).book_replies())


def runner_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the current offers of every runner, with prices for active runners only."""
    return offers.get_current_offers(_load_books(spark, data_dir))


def stake_fill_odds(
    spark: SparkSession, data_dir: str, stake: float = 100.0
) -> DataFrame:
    """Compute how much of a stake the current ladders would fill, and at what average odds."""
    return offers.compute_stake_fills(_load_books(spark, data_dir), stake)


def market_overround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the back and lay overround of every book snapshot."""
    return margins.compute_overrounds(_load_books(spark, data_dir))


def fair_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the margin from every book's back prices, giving probabilities that sum to one."""
    return margins.compute_fair_probabilities(_load_books(spark, data_dir))


def matched_volume_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each market's cumulative matched volume into hourly increments."""
    return timeline.compute_hourly_volume(
        extract_market_items(Inputs(spark, data_dir).book_replies())
    )


def book_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each book's best back prices with the latest streamed ticks."""
    ticks = to_ticks(parse_messages(Inputs(spark, data_dir).feed_lines()))
    return timeline.reconcile_with_feed(_load_books(spark, data_dir), ticks)

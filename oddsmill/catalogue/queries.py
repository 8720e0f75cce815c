"""Predefined catalogue queries over a data directory. All writes go to a scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmill.catalogue import entries, reports, runners, schedule
from oddsmill.defaults import LOAD_TIME, REPORT_TIME
from oddsmill.feed.messages import parse_messages
from oddsmill.feed.ticks import get_markets_with_ticks
from oddsmill.session import run_concurrently
from oddsmill.sources.inputs import Inputs
from oddsmill.sources.replies import extract_market_items, record_failures
from oddsmill.sources.warehouse import Warehouse


def _load_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return entries.parse_entries(Inputs(spark, data_dir).catalogue_replies())


def _load_seen_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_markets_with_ticks(parse_messages(Inputs(spark, data_dir).feed_lines()))


def _load_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule.get_scheduled_matches(
        _load_entries(spark, data_dir), followed_sports(spark, data_dir)
    )


def seen_market_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the match-odds entry of every market seen in the feed as JSON, and read it back."""
    latest_entries = entries.newest_entries(_load_entries(spark, data_dir))
    responses = entries.build_market_replies(
        latest_entries, _load_seen_markets(spark, data_dir)
    )
    stored_responses = Warehouse.scratch(spark).seen_catalogue.replace(responses)
    return entries.describe_entries(entries.parse_entries(stored_responses))


def market_runners(
    spark: SparkSession, data_dir: str, as_of: int = LOAD_TIME
) -> DataFrame:
    """Land the catalogue, quarantine failed responses and rebuild the runner table."""
    warehouse = Warehouse.scratch(spark)
    warehouse.landed_catalogue.land(Inputs(spark, data_dir).catalogue_replies())
    landed_responses = warehouse.landed_catalogue.read()
    runner_rows = runners.build_runner_table(
        entries.parse_entries(landed_responses), as_of
    )
    run_concurrently(
        spark,
        lambda: record_failures(warehouse.failed_replies, catalogue=landed_responses),
        lambda: warehouse.market_runners.replace(runner_rows),
    )
    return warehouse.market_runners.read()


def upsert_market_runners(
    spark: SparkSession,
    data_dir: str,
    last_load: int = REPORT_TIME,
    as_of: int = LOAD_TIME,
) -> DataFrame:
    """Build the runner table as of ``last_load``, then upsert runners from later responses."""
    responses = Inputs(spark, data_dir).catalogue_replies()
    is_before_last_load = F.col("fetched_at") < last_load
    table = Warehouse.scratch(spark).market_runners
    table.replace(
        runners.build_runner_table(
            entries.parse_entries(responses.filter(is_before_last_load)), last_load
        )
    )
    updates = runners.build_runner_table(
        entries.parse_entries(responses.filter(~is_before_last_load)), as_of
    )
    return runners.upsert_runners(table, updates)


def catalogue_lookup_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write lookup requests for all markets in the feed, batched to the exchange's size limit."""
    slots = entries.assign_lookup_slots(_load_seen_markets(spark, data_dir))
    Warehouse.scratch(spark).lookup_requests.replace(entries.lookup_requests(slots))
    return entries.with_known_flag(
        slots, extract_market_items(Inputs(spark, data_dir).catalogue_replies())
    )


def home_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's first runner, which is treated as the home side."""
    return runners.get_home_runners(_load_entries(spark, data_dir))


def market_runner_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per market with its runner names and ids as delimited strings."""
    return runners.build_runner_lists(_load_entries(spark, data_dir))


def split_runner_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split delimited runner lists back into (name, id) pairs and flag mismatches."""
    return runners.parse_runner_lists(_load_entries(spark, data_dir))


def followed_sports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the names of the followed sports to the exchange's ids."""
    return schedule.resolve_sport_ids(Inputs(spark, data_dir).sport_replies())


def match_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the matches of the followed sports by start time, with home and away sides."""
    return schedule.rank_by_start_time(_load_matches(spark, data_dir))


def schedule_window(
    spark: SparkSession, data_dir: str, now: int = REPORT_TIME
) -> DataFrame:
    """List the matches that start from three hours before ``now`` to nine hours after it."""
    return schedule.filter_by_start_window(_load_matches(spark, data_dir), now)


def catalogue_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each market's start time, names and in-play flag."""
    return reports.build_market_versions(_load_entries(spark, data_dir))


def liquidity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up market counts and matched volume by competition, by sport and overall."""
    return reports.compute_liquidity_totals(_load_entries(spark, data_dir))

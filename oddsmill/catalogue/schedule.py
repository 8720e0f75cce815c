"""Build the match schedule for the followed sports."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmill import schemas
from oddsmill.catalogue.entries import is_match_odds
from oddsmill.functions.times import (
    HOUR_SECONDS,
    SECOND_MS,
    iso_display,
    parse_iso_millis,
)
from oddsmill.operators.joins import semi_join
from oddsmill.operators.ordering import add_row_numbers
from oddsmill.sources.replies import get_latest_per_market, explode_result_items

# Sports included in the schedule. Names must match the exchange's event type names.
FOLLOWED_SPORTS = ("Tennis", "Cricket", "Australian Rules")

_TEAM_SEPARATOR = " v "


def resolve_sport_ids(
    responses: DataFrame, sport_names: Sequence[str] = FOLLOWED_SPORTS
) -> DataFrame:
    """Return the distinct (id, name) pairs whose name exactly matches one of ``sport_names``."""
    return (
        explode_result_items(responses, schemas.SPORT)
        .selectExpr(
            "item.eventType.id AS eventtype_id", "item.eventType.name AS eventtype_name"
        )
        .filter(
            F.col("eventtype_name").isin(*sport_names)
            & F.col("eventtype_id").isNotNull()
        )
        .distinct()
    )


def get_scheduled_matches(entries: DataFrame, sports: DataFrame) -> DataFrame:
    """Return the match-odds markets for ``sports``, with home and away sides.

    ``market_start_time`` is a day-first display string; use ``start_ms`` to sort and compare.
    """
    detail_cols = ("total_matched", "competition_name", "eventtype_name")
    latest_entries = get_latest_per_market(
        entries,
        *detail_cols,
        "market_type",
        "eventtype_id",
        "market_start_time",
        "event_name",
    )
    start_time = F.col("market_start_time")
    teams = F.split("event_name", _TEAM_SEPARATOR, 2)
    return semi_join(
        latest_entries.filter(is_match_odds()), sports, ["eventtype_id"]
    ).select(
        "market_id",
        iso_display(start_time).alias("market_start_time"),
        *detail_cols,
        F.get(teams, 0).alias("home"),
        F.get(teams, 1).alias("away"),
        parse_iso_millis(start_time).alias("start_ms"),
    )


def rank_by_start_time(matches: DataFrame) -> DataFrame:
    """Add a ``position`` row number ordered by start time, with missing or invalid times last."""
    order_cols = [F.asc_nulls_last("start_ms"), F.asc("market_id")]
    return add_row_numbers(matches, order_cols, "position").drop("start_ms")


def filter_by_start_window(
    matches: DataFrame, now: int, lookback_hours: int = 3, window_hours: int = 12
) -> DataFrame:
    """Return the matches that start within an inclusive window around ``now`` (epoch seconds)."""
    window_start = now - lookback_hours * HOUR_SECONDS
    window_end = window_start + window_hours * HOUR_SECONDS
    start_ms = F.col("start_ms")
    return (
        matches.filter(
            start_ms.between(window_start * SECOND_MS, window_end * SECOND_MS)
        )
        .withColumn("window_start", F.lit(_format_iso_timestamp(window_start)))
        .withColumn("window_end", F.lit(_format_iso_timestamp(window_end)))
        .withColumn("seconds_to_start", F.floor(start_ms / SECOND_MS) - now)
        .drop("start_ms")
    )


def _format_iso_timestamp(epoch_seconds: int) -> str:
    return datetime.datetime.fromtimestamp(epoch_seconds, datetime.UTC).strftime(
        "%Y-%m-%dT%H:%M:%SZ"
    )

"""Enrich and filter ticks using market metadata from the catalogue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmill.catalogue.entries import is_match_odds
from oddsmill.functions.times import SECOND_MS
from oddsmill.operators.joins import lookup_join
from oddsmill.operators.scans import assign_range_buckets, last_non_null, scan
from oddsmill.sources.replies import newest, get_latest_per_market

# Exchange IDs for tennis, cricket and Australian rules football.
SUBSCRIBED_SPORT_IDS = ("2", "4", "61420")


def filter_subscribed_ticks(
    ticks: DataFrame,
    entries: DataFrame,
    sport_ids: Sequence[str] = SUBSCRIBED_SPORT_IDS,
) -> DataFrame:
    """Filter ticks to in-play match-odds markets in the given sports and add ``eventtype_id``.

    A null market type or in-play flag passes the filter, because such entries come from lookups
    that were already filtered.
    """
    markets = get_latest_per_market(
        entries, "eventtype_id", "market_type", "in_play"
    ).filter(
        F.col("eventtype_id").isin(*sport_ids)
        & is_match_odds()
        & F.coalesce("in_play", F.lit(True))
    )
    return lookup_join(
        ticks, markets.select("market_id", "eventtype_id"), ["market_id"]
    )


def find_unmatched_ticks(ticks: DataFrame, entries: DataFrame) -> DataFrame:
    """Return ticks whose runner is not in the market's latest catalogue entry, with a ``reason``."""
    with_runner_ids = entries.withColumn("listed", F.col("runners.selectionId"))
    markets = get_latest_per_market(with_runner_ids, "listed")
    joined = lookup_join(
        ticks, markets.withColumn("has_entry", F.lit(True)), ["market_id"], "left"
    )
    is_listed = F.coalesce(F.array_contains("listed", F.col("id")), F.lit(False))
    reason = (
        F.when(F.col("market_id").isNull() | F.col("id").isNull(), "missing_id")
        .when(F.col("has_entry").isNull(), "unknown_market")
        .otherwise("unknown_runner")
    )
    return joined.filter(~is_listed).select(*ticks.columns, reason.alias("reason"))


def join_volume_asof(ticks: DataFrame, entries: DataFrame) -> DataFrame:
    """As-of join each tick to the volume and in-play flag of its market's latest lookup.

    Only lookups at or before the tick's timestamp qualify. Lookups and ticks are unioned into one
    timeline per market and the lookups are forward-filled, so a tick never matches more than one.
    """
    lookups = (
        entries.groupBy("fetched_at", "market_id")
        .agg(newest("fetched_at", "total_matched", "in_play").alias("known"))
        .select(
            "market_id", (F.col("fetched_at") * SECOND_MS).alias("timestamp"), "known"
        )
    )
    events = ticks.unionByName(lookups, allowMissingColumns=True)
    order_cols = ["timestamp", "is_tick", "image", "id"]
    timeline = assign_range_buckets(
        events.withColumn("is_tick", F.isnull("known")), "market_id", *order_cols
    )
    has_join_keys = F.col("market_id").isNotNull() & F.col("timestamp").isNotNull()
    forward_filled = scan(
        timeline.filter(has_join_keys),
        {"known": last_non_null(F.col("known"))},
        keys=["market_id"],
        order=order_cols,
        segment=F.col("range"),
    )
    all_ticks = forward_filled.filter("is_tick").unionByName(
        timeline.filter(~has_join_keys)
    )
    return all_ticks.select(*ticks.columns, "known.*")


def compute_catalogue_lag(ticks: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute each market's lag from first tick to first lookup, and count ticks before the lookup.

    ``lag_ms`` is negative if the lookup came first and null if the market has no lookup.
    """
    first_lookups = entries.groupBy("market_id").agg(
        (F.min("fetched_at") * SECOND_MS).alias("first_lookup")
    )
    valid_ticks = ticks.dropna(subset=["market_id", "timestamp"])
    return (
        lookup_join(valid_ticks, first_lookups, ["market_id"], "left")
        .groupBy("market_id", "first_lookup")
        .agg(
            F.min("timestamp").alias("first_tick"),
            F.count("*").alias("ticks"),
            F.expr(
                "count_if(first_lookup IS NULL OR timestamp < first_lookup) AS waiting_ticks"
            ),
        )
        .withColumn("lag_ms", F.try_subtract("first_lookup", "first_tick"))
    )

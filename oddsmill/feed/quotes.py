"""Reconstruct current prices from a market's latest image and subsequent changes.

Each side of a runner stays active until a later tick reprices it, an amount of 0 withdraws it, or
an image of the market resets all of its runners. Ticks are ordered by publish time and then clock
token, never by arrival, so late and replayed lines are handled correctly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddsmill.feed.messages import explode_runner_changes
from oddsmill.feed.ticks import deduplicate_changes
from oddsmill.functions.ladders import entry_amount, entry_odds
from oddsmill.operators.joins import semi_join
from oddsmill.operators.scans import (
    assign_range_buckets,
    last_non_null,
    running_max,
    scan,
)
from oddsmill.schemas import RUNNER_KEY

_SIDE_FIELDS = {"back": "batb", "lay": "batl"}


def _get_timestamped_changes(messages: DataFrame) -> DataFrame:
    """Return runner changes with a market ID and timestamp; empty images yield a null ``id``."""
    return explode_runner_changes(messages, keep_empty_markets=True).filter(
        "market_id IS NOT NULL AND timestamp IS NOT NULL AND (id IS NOT NULL OR is_image)"
    )


def _get_priced_ticks(changes: DataFrame) -> DataFrame:
    """Deduplicate changes into ticks and set any side without odds to null."""
    return deduplicate_changes(changes, "is_image").withColumns(
        {
            side: F.when(entry_odds(F.col(side)).isNotNull(), F.col(side))
            for side in _SIDE_FIELDS
        }
    )


def get_latest_offers(messages: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Return the latest entry with odds per side for all runners, or for those in ``only``."""
    changes = _get_timestamped_changes(messages)
    ticks = _get_priced_ticks(
        changes if only is None else semi_join(changes, only, RUNNER_KEY)
    )
    offers = (F.max(_build_sortable_offer(side)).alias(side) for side in _SIDE_FIELDS)
    return drop_stale_runners(
        ticks.groupBy(*RUNNER_KEY).agg(*offers, *_build_latest_time_aggs())
    )


def aggregate_runner_states(messages: DataFrame) -> DataFrame:
    """Compute each runner's state in a single order-independent aggregation, for use in streaming.

    The offers match :func:`get_latest_offers` except in one case: a duplicate of the latest priced
    tick may hold a greater entry that was truncated before its odds, which cancels the price.
    ``in_doubt`` flags the runners that may be affected.
    """
    aggregates, ambiguity_checks = [], []
    for side in _SIDE_FIELDS:
        is_truncated = F.array_size(side) < 2
        latest_offer = F.max(F.when(~is_truncated, _build_sortable_offer(side)))
        truncated_at, truncated_entry = (
            F.max(F.when(is_truncated, F.col(name))) for name in ("timestamp", side)
        )
        aggregates.append(latest_offer.alias(side))
        ambiguity_checks.append(
            (truncated_at >= latest_offer["timestamp"])
            & (truncated_entry > latest_offer["entry"])
        )
    is_ambiguous = F.greatest(*ambiguity_checks, F.lit(False)).alias("in_doubt")
    by_runner = _get_timestamped_changes(messages).groupBy(*RUNNER_KEY)
    return by_runner.agg(is_ambiguous, *aggregates, *_build_latest_time_aggs())


def drop_stale_runners(states: DataFrame) -> DataFrame:
    """Set ``reset_at`` to each market's latest image time and drop runners last seen before it."""
    # Each window partition holds one row per runner, regardless of the market's tick count.
    reset_at = F.max("reset_at").over(Window.partitionBy("market_id"))
    return states.withColumn("reset_at", reset_at).filter(
        _is_current_since_reset(F.col("last_timestamp"))
    )


def get_current_prices(states: DataFrame) -> DataFrame:
    """Return each runner's best prices from the output of :func:`drop_stale_runners`."""
    return states.filter("id IS NOT NULL").select(
        *RUNNER_KEY, *_build_price_columns(), "last_timestamp", "reset_at"
    )


def get_prices_asof(messages: DataFrame, as_of_ms: int) -> DataFrame:
    """Return each runner's best prices as of the given time, in epoch milliseconds."""
    return get_current_prices(
        get_latest_offers(messages.filter(F.col("pt") <= as_of_ms))
    )


def build_two_sided_quotes(messages: DataFrame) -> DataFrame:
    """Return one quote per tick, with both sides forward-filled and the age of each side."""
    events = scan(
        assign_range_buckets(
            _get_priced_ticks(_get_timestamped_changes(messages)),
            "market_id",
            "timestamp",
        ),
        {"reset_at": running_max(_get_reset_time())},
        keys=["market_id"],
        order=["timestamp", ~F.col("is_image")],
        segment=F.col("range"),
    )
    quotes = scan(
        events.filter("id IS NOT NULL"),
        {side: last_non_null(_build_sortable_offer(side)) for side in _SIDE_FIELDS},
        keys=RUNNER_KEY,
        order=["timestamp", "image"],
        segment=F.col("range"),
    )
    ages = (
        F.try_subtract("timestamp", _get_active_offer(side)["timestamp"]).alias(
            f"{side}_age_ms"
        )
        for side in _SIDE_FIELDS
    )
    return quotes.select(
        "market_id", "image", "timestamp", "id", *_build_price_columns(), *ages
    )


def _build_sortable_offer(side: str) -> Column:
    """Wrap a side in a struct that sorts in tick order, or return null if the side is null."""
    return F.expr(
        f"if({side} IS NULL, NULL, struct(timestamp, image, {side} AS entry))"
    )


def _get_reset_time() -> Column:
    return F.expr("if(is_image, timestamp, NULL)")


def _build_latest_time_aggs() -> list[Column]:
    return [
        F.max("timestamp").alias("last_timestamp"),
        F.max(_get_reset_time()).alias("reset_at"),
    ]


def _is_current_since_reset(timestamp: Column) -> Column:
    return F.col("reset_at").isNull() | (timestamp >= F.col("reset_at"))


def _get_active_offer(side: str) -> Column:
    offer = F.col(side)
    is_withdrawn = entry_amount(offer["entry"]).eqNullSafe(0)
    return F.when(_is_current_since_reset(offer["timestamp"]) & ~is_withdrawn, offer)


def _build_price_columns() -> list[Column]:
    columns = []
    for side, prefix in _SIDE_FIELDS.items():
        entry = _get_active_offer(side)["entry"]
        columns.append(entry_odds(entry).alias(f"{prefix}_odds"))
        columns.append(entry_amount(entry).alias(f"{prefix}_amount"))
    return columns

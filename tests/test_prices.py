"""Tests for price series edge cases: thresholds, ties and time segment boundaries."""

from __future__ import annotations

import itertools
import random

import pytest

from oddsmill import schemas
from oddsmill.operators.scans import SEGMENT_MS
from oddsmill.prices import arbitrage, favourites, markets, paths, resampling
from tests import samples
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.samples import T0, points

HOUR_MS = 3_600_000


@pytest.mark.parametrize("half_life", [100, 30_000, 6 * HOUR_MS])
def test_ema_matches_iterative_calculation(spark, half_life):
    rng = random.Random(half_life)
    gaps = rng.choices(
        [1, 50, 900, 20_000, 200_000] * 9 + [HOUR_MS, 30 * HOUR_MS], k=3000
    )
    series = [
        (ts, rng.choice([1.01, 2.5, 3.0, 1000.0])) for ts in itertools.accumulate(gaps)
    ]

    expected, (prev_ts, ema) = [], series[0]
    for ts, price in series:
        decay = 0.5 ** ((ts - prev_ts) / half_life)
        prev_ts = ts
        ema = decay * ema + (1 - decay) * price
        expected.append((T0 + ts, ema))

    ema_df = paths.add_ema(
        points(spark, *(("1", *point) for point in series)), half_life
    )
    assert_same_rows(
        collect_sorted_rows(ema_df.select("timestamp", "smoothed")), expected
    )


def test_swings_use_one_minute_window_and_exclude_exact_20_percent_moves(spark):
    prices_df = points(
        spark, ("1", 0, 2), ("1", 60_000, 3), ("1", 120_001, 9), ("1", 120_002, 10.8)
    )
    swings_df = paths.detect_swings(prices_df).select(
        "timestamp", "trail_points", "trail_mean", "move"
    )
    assert collect_sorted_rows(swings_df) == [(T0 + 60_000, 1, 2.0, 0.5)]


def test_resampling_forward_fills_within_observed_time_range(spark):
    prices_df = points(
        spark, ("1", 1, 2), ("1", 900_000, 3), ("1", 1_199_999, 4), ("2", 5, 9)
    )
    assert collect_sorted_rows(
        resampling.resample_to_grid(prices_df).select("grid_time", "price", "age_ms")
    ) == [
        (T0 + 300_000, 2.0, 299_999),
        (T0 + 600_000, 2.0, 599_999),
        (T0 + 900_000, 3.0, 0),
    ]


def test_prices_with_same_timestamp_update_favourite_atomically(spark):
    initial_prices = [(str(n), 0, 50 + n) for n in range(100, 180)]
    simultaneous_updates = [("100", 10, 3), ("179", 10, 4)]
    prices_df = points(
        spark,
        *initial_prices,
        *simultaneous_updates,
        ("100", 9 * HOUR_MS, 5),
        ("100", 20 * HOUR_MS, 4),
    )
    assert collect_sorted_rows(
        favourites.find_favourite_changes(prices_df).drop("market_id")
    ) == [
        (T0 + 9 * HOUR_MS, "100", "179", 4.0),
        (T0 + 20 * HOUR_MS, "179", "100", 4.0),
    ]


def test_arbitrage_episode_spans_segments_until_price_is_stale(spark):
    boundary = SEGMENT_MS
    paired_updates = [
        ("a", 3 * boundary, 4),
        ("b", 3 * boundary, 4),
        ("a", 9 * boundary, 5),
        ("b", 9 * boundary, 5),
    ]
    b_only_updates = [
        ("b", boundary - 1, 2.5),
        ("b", boundary + 4000, 4),
        ("b", boundary + 4001, 4),
    ]
    episodes_df = arbitrage.find_arbitrage_episodes(
        points(spark, ("a", boundary - 1000, 2), *b_only_updates, *paired_updates)
    )
    assert_same_rows(
        collect_sorted_rows(episodes_df.drop("market_id")),
        [
            (T0 + boundary - 1, T0 + boundary + 4000, 2, 0.75),
            (T0 + 3 * boundary, T0 + 9 * boundary, 2, 0.4),
        ],
    )


def test_best_trade_breaks_ties_by_earliest_lay_and_back(spark):
    prices = [(4.0, 1.1), (4.0000000001, None), (None, 2.0), (3.0, 2.0)]
    rows = [
        ("1.1", "c", T0 + hour * HOUR_MS, "1", back, 1.0, lay, 1.0)
        for hour, (back, lay) in enumerate(prices)
    ]
    trades_df = paths.find_best_trades(
        samples.make_dataframe(spark, rows, schemas.TICKS)
    )
    assert collect_sorted_rows(trades_df) == [
        ("1.1", "1", T0, 4.0, T0 + 2 * HOUR_MS, 2.0, 2.0)
    ]


def test_market_concurrency_includes_idle_hours_and_both_endpoints(spark):
    intervals = {
        "a": (10, 3 * HOUR_MS - 1),
        "b": (5, 10),
        "c": (11, 11),
        "d": (5 * HOUR_MS, 5 * HOUR_MS),
    }
    rows = [
        (market, T0 + offset_ms)
        for market, endpoints in intervals.items()
        for offset_ms in endpoints
    ]
    hourly_df = markets.compute_hourly_concurrency(
        samples.make_dataframe(spark, rows, "market_id string, timestamp bigint")
    )
    single_market_hours = [
        (T0 + n * HOUR_MS, 1, 1, T0 + n * HOUR_MS) for n in (1, 2, 5)
    ]
    assert collect_sorted_rows(hourly_df) == [(T0, 3, 2, T0 + 10), *single_market_hours]

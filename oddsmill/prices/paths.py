"""Time-series metrics over each runner's prices.

No window partition holds a runner's full price series. Points are windowed within time segments,
and state is carried across segment boundaries by a summary with one row per runner and segment.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from oddsmill.functions.times import MINUTE_MS, SECOND_MS, floor_to
from oddsmill.operators.joins import sort_merge_join, lookup_join
from oddsmill.operators.scans import (
    SEGMENT_MS,
    before,
    running_max,
    scan,
    so_far,
    time_segment,
)
from oddsmill.prices.points import (
    TOLERANCE,
    closing_price,
    opening_price,
    filter_valid_timestamps,
)
from oddsmill.schemas import RUNNER_KEY
from oddsmill.session import materialize

_SEGMENT_KEY = ["segment", *RUNNER_KEY]
_HALF_LIVES_PER_SEGMENT = 120
_HALF_LIVES_TO_UNDERFLOW = 1075


def _within_segment_window() -> WindowSpec:
    return Window.partitionBy(*_SEGMENT_KEY).orderBy("timestamp")


def _cross_segment_window() -> WindowSpec:
    return Window.partitionBy(*RUNNER_KEY).orderBy("segment")


def _segment_boundary_aggs() -> list[Column]:
    return [
        F.min("timestamp").alias("opened_at"),
        F.max("timestamp").alias("closed_at"),
        opening_price().alias("opening"),
        closing_price().alias("closing"),
    ]


def _price_move_increments(
    old_price: Column, new_price: Column, duration_ms: Column
) -> dict[str, Column]:
    """Return a price move's contributions to the time-weighted sum and squared log returns."""
    return {
        "step_area": old_price * duration_ms,
        "step_square": F.log(new_price / old_price) ** 2,
    }


def build_runner_profiles(points: DataFrame) -> DataFrame:
    """Compute each runner's opening, closing and time-weighted odds, volatility and max drawdown."""
    price = F.col("price")
    timestamp = F.col("timestamp")
    segment_window = _within_segment_window()
    runner_window = _cross_segment_window()

    duration_ms = timestamp - F.lag(timestamp).over(segment_window)
    segment_stats = (
        points.withColumn("segment", time_segment())
        .withColumns(
            _price_move_increments(
                F.lag(price).over(segment_window), price, duration_ms
            )
        )
        .withColumn("step_fall", 1 - price / F.max(price).over(so_far(segment_window)))
        .groupBy(*_SEGMENT_KEY)
        .agg(
            *_segment_boundary_aggs(),
            F.count("*").alias("points"),
            F.max(price).alias("high"),
            F.min(price).alias("low"),
            F.sum("step_area").alias("area"),
            F.sum("step_square").alias("square"),
            F.max("step_fall").alias("fall"),
        )
    )
    prev_close = F.lag("closing").over(runner_window)
    prev_closed_at = F.lag("closed_at").over(runner_window)
    with_boundary_moves = segment_stats.withColumns(
        _price_move_increments(
            prev_close, F.col("opening"), F.col("opened_at") - prev_closed_at
        )
    ).withColumn(
        "step_fall", 1 - F.col("low") / F.max("high").over(before(runner_window))
    )

    def sum_metric(name: str) -> Column:
        return F.sum(F.zeroifnull(name) + F.zeroifnull(f"step_{name}"))

    return with_boundary_moves.groupBy(*RUNNER_KEY).agg(
        F.sum("points").alias("points"),
        F.min_by("opening", "segment").alias("open_odds"),
        F.max_by("closing", "segment").alias("close_odds"),
        F.try_divide(sum_metric("area"), F.max("closed_at") - F.min("opened_at")).alias(
            "weighted_odds"
        ),
        F.sqrt(sum_metric("square")).alias("volatility"),
        F.max(F.greatest("fall", "step_fall")).alias("max_fall"),
    )


def add_ema(points: DataFrame, half_life_ms: int = 30 * SECOND_MS) -> DataFrame:
    """Add ``smoothed``, a time-decayed exponential moving average (EMA) of the price.

    In closed form, the EMA is the current price minus the sum of all price moves so far, each
    decayed from the timestamp of the point it started at. This is a running sum, so no iteration
    over the points is needed.
    """
    price = F.col("price")
    timestamp = F.col("timestamp")
    segment = F.col("segment")
    segment_window = _within_segment_window()
    runner_window = _cross_segment_window()
    segment_ms = min(_HALF_LIVES_PER_SEGMENT * half_life_ms, 4 * SEGMENT_MS)

    def decay(elapsed_ms: Column) -> Column:
        return F.pow(F.lit(0.5), elapsed_ms / half_life_ms)

    # Decay each move to the end of its segment to keep every factor within floating-point range.
    def decayed_move(new_price: Column, old_price: Column, old_time: Column) -> Column:
        return F.zeroifnull(
            (new_price - old_price) * decay(segment + segment_ms - old_time)
        )

    # The join below implies this not-null filter. Applying it explicitly lets both sides of the
    # join reuse one scan and shuffle.
    segmented = points.withColumn("segment", floor_to(timestamp, segment_ms))
    segmented = segmented.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in _SEGMENT_KEY)
    )
    moves = segmented.withColumn(
        "move",
        decayed_move(
            price,
            F.lag(price).over(segment_window),
            F.lag(timestamp).over(segment_window),
        ),
    )
    # A segment's carry-over is the move into its first point plus earlier segments' net moves.
    entry_move = decayed_move(
        F.col("opening"),
        F.lag("closing").over(runner_window),
        F.lag("closed_at").over(runner_window),
    )
    # Beyond this many segments the decay factor underflows to zero in double precision.
    max_lookback = math.ceil(_HALF_LIVES_TO_UNDERFLOW * half_life_ms / segment_ms)
    prior_segments = F.collect_list(F.struct("segment", "net")).over(
        runner_window.rowsBetween(-max_lookback, -1)
    )
    carryover = F.aggregate(
        "earlier",
        "entry",
        lambda acc, prior: acc + prior["net"] * decay(segment - prior["segment"]),
    )
    segment_carryovers = (
        moves.groupBy(*_SEGMENT_KEY)
        .agg(*_segment_boundary_aggs(), F.sum("move").alias("inner"))
        .withColumn("entry", entry_move)
        .withColumn("net", F.col("entry") + F.col("inner"))
        .withColumn("earlier", prior_segments)
        .select(*_SEGMENT_KEY, carryover.alias("inherited"))
    )
    residual = (F.col("inherited") + F.col("moved")) / decay(
        segment + segment_ms - timestamp
    )
    cumulative_moves = moves.withColumn(
        "moved", F.sum("move").over(so_far(segment_window))
    )
    return sort_merge_join(cumulative_moves, segment_carryovers, _SEGMENT_KEY).select(
        *RUNNER_KEY, "timestamp", "price", (price - residual).alias("smoothed")
    )


def detect_swings(
    points: DataFrame, lookback_ms: int = MINUTE_MS, threshold: float = 0.2
) -> DataFrame:
    """Return points whose relative deviation from the trailing mean exceeds ``threshold``.

    The mean covers the preceding ``lookback_ms``. Time is bucketed into blocks of that length, so
    each trailing window is a prefix of the point's block plus a suffix of the previous block. This
    takes two running sums, whereas a sliding frame would re-aggregate the window for every point.
    """
    block_start = floor_to(F.col("timestamp"), lookback_ms)
    bucketed = (
        points.withColumn(
            "block", F.explode(F.array(block_start, block_start + lookback_ms))
        )
        .withColumn("is_own", F.col("block") == block_start)
        .withColumn("offset", F.col("timestamp") - block_start)
    )
    block_window = Window.partitionBy("block", *RUNNER_KEY)
    prefix_window = before(block_window.orderBy("offset"))
    suffix_window = so_far(block_window.orderBy(F.desc("offset"), "is_own"))
    block_price = F.when(F.col("is_own"), F.col("price"))
    prev_block_price = F.when(~F.col("is_own"), F.col("price"))
    trailing_sum = F.zeroifnull(F.sum(block_price).over(prefix_window)) + F.zeroifnull(
        F.sum(prev_block_price).over(suffix_window)
    )
    trailing_count = F.count(block_price).over(prefix_window) + F.count(
        prev_block_price
    ).over(suffix_window)
    return (
        bucketed.withColumns({"trail_points": trailing_count, "total": trailing_sum})
        .withColumn("trail_mean", F.try_divide("total", "trail_points"))
        .withColumn("move", F.col("price") / F.col("trail_mean") - 1)
        .filter(F.col("is_own") & (F.abs("move") > threshold + TOLERANCE))
        .select(*RUNNER_KEY, "timestamp", "price", "trail_points", "trail_mean", "move")
    )


def find_best_trades(history: DataFrame) -> DataFrame:
    """Return each runner's back price and later lay price with the highest back-to-lay ratio.

    The best back price for any lay is the running maximum before it, which avoids a pairwise
    self-join. Ties are broken by earliest lay, then earliest back.
    """
    prices = materialize(
        filter_valid_timestamps(history)
        .filter("batb_odds > 1 OR batl_odds > 1")
        .groupBy(*RUNNER_KEY, "timestamp")
        .agg(
            F.expr("max(batb_odds) FILTER (WHERE batb_odds > 1) AS back"),
            F.expr("min(batl_odds) FILTER (WHERE batl_odds > 1) AS lay"),
        )
    )
    lay_candidates = scan(
        prices,
        {"peak": running_max(F.col("back"))},
        keys=RUNNER_KEY,
        order=["timestamp"],
        segment=time_segment(),
        frame=before,
    ).withColumn("gain", F.round(F.col("peak") / F.col("lay"), 9))
    trade = F.struct(
        "gain", F.col("timestamp").alias("lay_time"), F.col("lay").alias("lay_odds")
    )
    best_lays = (
        lay_candidates.filter("gain IS NOT NULL")
        .groupBy(*RUNNER_KEY)
        .agg(F.max_by(trade, F.struct("gain", -F.col("timestamp"))).alias("best"))
        .select(*RUNNER_KEY, "best.*")
    )
    return (
        lookup_join(prices, best_lays, RUNNER_KEY)
        .filter("timestamp < lay_time AND round(back / lay_odds, 9) = gain")
        .groupBy(*RUNNER_KEY, "lay_time", "lay_odds")
        .agg(
            F.min("timestamp").alias("back_time"),
            F.min_by("back", "timestamp").alias("back_odds"),
        )
        .selectExpr(
            *RUNNER_KEY,
            "back_time",
            "back_odds",
            "lay_time",
            "lay_odds",
            "back_odds / lay_odds AS ratio",
        )
    )

"""Detect arbitrage periods, when backing every runner in a market would have guaranteed a profit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddsmill.functions.times import SECOND_MS
from oddsmill.operators.joins import lookup_join
from oddsmill.operators.scans import running_max, scan, add_overlapping_segments
from oddsmill.prices.points import TOLERANCE
from oddsmill.session import materialize

_SEGMENT_KEY = ("segment", "market_id")


def find_arbitrage_episodes(
    points: DataFrame, max_age_ms: int = 5 * SECOND_MS
) -> DataFrame:
    """Find consecutive timestamps per market where all prices are fresh and the overround is below 1.

    Each episode is keyed by the last preceding timestamp without arbitrage. Partial episodes are
    found within each time segment, then merged by propagating that key across segment boundaries.
    """
    timestamp = F.col("timestamp")
    is_open = F.col("is_open")
    segment_window = Window.partitionBy(*_SEGMENT_KEY).orderBy("timestamp")
    partial_episodes = (
        _sum_implied_probabilities(points, max_age_ms)
        .withColumn(
            "closed_at", F.max(F.when(~is_open, timestamp)).over(segment_window)
        )
        .withColumn("ends_segment", F.lead(timestamp).over(segment_window).isNull())
        .filter("is_open OR ends_segment")
        .groupBy(*_SEGMENT_KEY, "closed_at")
        .agg(
            F.min(F.when(is_open, timestamp)).alias("start_time"),
            F.max(F.when(is_open, timestamp)).alias("end_time"),
            F.count_if(is_open).alias("instants"),
            F.min(F.when(is_open, F.col("overround"))).alias("best_overround"),
        )
    )
    labelled_df = scan(
        materialize(partial_episodes),
        {"run": running_max(F.col("closed_at"))},
        keys=["market_id"],
        order=["closed_at"],
        segment=F.col("segment"),
    )
    return (
        labelled_df.filter("instants > 0")
        .groupBy("market_id", "run")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("instants").alias("instants"),
            F.min("best_overround").alias("best_overround"),
        )
        .drop("run")
    )


def _sum_implied_probabilities(points: DataFrame, max_age_ms: int) -> DataFrame:
    """Sum fresh implied probabilities per market and timestamp, flagging arbitrage as ``is_open``.

    Each point adds its probability to a running total and subtracts that of the point it replaces.
    A point not replaced within ``max_age_ms`` is subtracted when it expires. The total resets in
    each segment, which keeps floating-point error well below the tolerance.
    """
    runners = points.select("market_id", "id").distinct()
    runner_counts = runners.groupBy("market_id").agg(F.count("*").alias("field"))
    segmented_df = add_overlapping_segments(
        lookup_join(points, runner_counts.filter("field >= 2"), ["market_id"]),
        max_age_ms,
    )

    timestamp = F.col("timestamp")
    probability = 1 / F.col("price")
    runner_window = Window.partitionBy(*_SEGMENT_KEY, "id").orderBy("timestamp")
    replaces_previous = timestamp - F.lag(timestamp).over(runner_window) <= max_age_ms
    is_replaced = F.lead(timestamp).over(runner_window) - timestamp <= max_age_ms
    delta_cols = {
        "gained": F.when(
            replaces_previous, probability - F.lag(probability).over(runner_window)
        ).otherwise(probability),
        "lost": F.when(is_replaced, 0.0).otherwise(probability),
        "entered": F.when(replaces_previous, 0).otherwise(1),
        "left": F.when(is_replaced, 0).otherwise(1),
    }

    def net_running_total(added_col: str, expired_col: str) -> Column:
        market_window = Window.partitionBy(*_SEGMENT_KEY).orderBy("timestamp")
        expired_window = market_window.rangeBetween(
            Window.unboundedPreceding, -max_age_ms - 1
        )
        return F.sum(added_col).over(market_window) - F.zeroifnull(
            F.sum(expired_col).over(expired_window)
        )

    return (
        segmented_df.repartition(*_SEGMENT_KEY)
        .withColumns(delta_cols)
        .withColumns(
            {
                "fresh": net_running_total("entered", "left"),
                "overround": net_running_total("gained", "lost"),
            }
        )
        .filter("is_own")
        .withColumn(
            "is_open",
            (F.col("fresh") == F.col("field")) & (F.col("overround") < 1 - TOLERANCE),
        )
        .select(*_SEGMENT_KEY, "timestamp", "overround", "is_open")
        .distinct()
    )

"""Resample irregular price points to fixed intervals: OHLC bars, a time grid and daily movers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddsmill.functions.times import MINUTE_MS, ceil_to, floor_to, local_date
from oddsmill.prices.points import closing_price, opening_price
from oddsmill.schemas import RUNNER_KEY


def build_ohlc_bars(points: DataFrame, interval_ms: int = MINUTE_MS) -> DataFrame:
    """Compute open, high, low and close odds per runner and non-empty interval."""
    bar_start = floor_to(F.col("timestamp"), interval_ms).alias("bar_start")
    return points.groupBy(*RUNNER_KEY, bar_start).agg(
        opening_price().alias("open_odds"),
        F.max("price").alias("high_odds"),
        F.min("price").alias("low_odds"),
        closing_price().alias("close_odds"),
        F.count("*").alias("points"),
    )


def resample_to_grid(points: DataFrame, step_ms: int = 5 * MINUTE_MS) -> DataFrame:
    """Forward-fill each runner's price to every multiple of ``step_ms`` within its time range.

    Only the latest point as of each grid time is needed, so the per-runner window processes at
    most one row per step, regardless of tick volume.
    """
    buckets = points.groupBy(
        *RUNNER_KEY, ceil_to(F.col("timestamp"), step_ms).alias("first")
    ).agg(F.max("timestamp").alias("priced_at"), closing_price().alias("price"))
    next_bucket_time = F.lead("first").over(
        Window.partitionBy(*RUNNER_KEY).orderBy("first")
    )
    return (
        buckets.withColumn("last", F.coalesce(next_bucket_time - step_ms, "priced_at"))
        .filter("first <= last")
        .withColumn("grid_time", F.explode(F.sequence("first", "last", F.lit(step_ms))))
        .selectExpr(
            *RUNNER_KEY, "grid_time", "price", "grid_time - priced_at AS age_ms"
        )
    )


def rank_daily_movers(points: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank the top runners per local date by absolute open-to-close implied probability change."""
    daily_prices = points.groupBy(
        local_date(F.col("timestamp")).alias("local_date"), *RUNNER_KEY
    ).agg(
        opening_price().alias("first_odds"),
        closing_price().alias("last_odds"),
        F.count("*").alias("points"),
    )
    abs_shift = F.round(F.abs("shift"), 9)
    # Spark limits each task to its top N rows per date before this window's shuffle.
    rank_window = Window.partitionBy("local_date").orderBy(
        abs_shift.desc(), *RUNNER_KEY
    )
    return (
        daily_prices.filter("points >= 2")
        .withColumn("shift", 1 / F.col("last_odds") - 1 / F.col("first_odds"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("local_date", "place", *RUNNER_KEY, "first_odds", "last_odds", "shift")
    )

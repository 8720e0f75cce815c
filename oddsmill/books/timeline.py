"""Order book time series: hourly matched volume and reconciliation with the price feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddsmill.books.offers import explode_book_runners
from oddsmill.functions.ladders import best_price
from oddsmill.functions.times import HOUR_SECONDS, SECOND_MS, floor_to
from oddsmill.operators.joins import lookup_join, semi_join
from oddsmill.operators.scans import (
    before,
    assign_range_buckets,
    last_non_null,
    scan,
    so_far,
)
from oddsmill.session import run_concurrently, materialize

TICK_LOOKBACK_MS = 30 * SECOND_MS

_SNAPSHOT_KEY = ("market_id", "selection_id", "fetched_at")


def compute_hourly_volume(books: DataFrame) -> DataFrame:
    """Compute newly matched volume and count decreases in the reported total, per market and hour.

    The running total is a high-water mark, so a stale reading never produces negative volume.
    Window partitions stay small: the first has at most one reading per second of an hour, and the
    second has one row per hour.
    """
    readings = (
        books.filter("total_matched IS NOT NULL")
        .groupBy("market_id", "fetched_at")
        .agg(F.max("total_matched").alias("value"))
        .withColumn("hour_start", floor_to(F.col("fetched_at"), HOUR_SECONDS))
    )
    intra_hour_window = Window.partitionBy("hour_start", "market_id").orderBy(
        "fetched_at"
    )
    hourly_stats = (
        readings.withColumn(
            "fell", F.col("value") < F.lag("value").over(intra_hour_window)
        )
        .groupBy("hour_start", "market_id")
        .agg(
            F.count("*").alias("readings"),
            F.count_if("fell").alias("falls"),
            F.max("value").alias("highest"),
            F.min_by("value", "fetched_at").alias("opening"),
            F.max_by("value", "fetched_at").alias("closing"),
        )
    )
    market_window = Window.partitionBy("market_id").orderBy("hour_start")
    running_total = F.max("highest").over(so_far(market_window))
    opened_lower = F.col("opening") < F.lag("closing").over(market_window)
    return hourly_stats.select(
        "market_id",
        "hour_start",
        "readings",
        running_total.alias("running_total"),
        (running_total - F.max("highest").over(before(market_window))).alias(
            "newly_matched"
        ),
        (F.col("falls") + F.when(opened_lower, 1).otherwise(0)).alias("falls"),
    )


def reconcile_with_feed(books: DataFrame, ticks: DataFrame) -> DataFrame:
    """Compare each active runner's best back price with its latest tick in the prior 30 seconds.

    Only markets present in the feed are compared. The ``verdict`` is ``agree``, ``differ`` or
    ``no_tick``.
    """
    runners = (
        explode_book_runners(books)
        .filter("is_active")
        .select(
            "response_id",
            F.col("position").alias("book_pos"),
            "runner_pos",
            "fetched_at",
            "market_id",
            "selection_id",
            best_price(F.col("back")).alias("book_odds"),
        )
    )
    book_prices, feed_ticks = run_concurrently(
        books.sparkSession,
        lambda: materialize(runners),
        lambda: materialize(ticks.drop("batl_odds", "batl_amount")),
    )
    snapshot_keys = semi_join(
        book_prices.select(*_SNAPSHOT_KEY).distinct(), feed_ticks, ["market_id"]
    )
    verdict = (
        F.when(F.col("tick_timestamp").isNull(), "no_tick")
        .when(F.col("feed_odds").eqNullSafe(F.col("book_odds")), "agree")
        .otherwise("differ")
    )
    return lookup_join(
        book_prices, _get_last_ticks_asof(snapshot_keys, feed_ticks), _SNAPSHOT_KEY
    ).withColumn("verdict", verdict)


def _get_last_ticks_asof(snapshot_keys: DataFrame, ticks: DataFrame) -> DataFrame:
    """As-of join snapshots to the last back tick within the lookback, by union and forward fill."""
    back_ticks = ticks.dropna(
        subset=["market_id", "id", "timestamp", "batb_odds"]
    ).selectExpr(
        "market_id",
        "id AS selection_id",
        "timestamp",
        "image",
        "struct(timestamp AS sent, if(batb_amount = 0, NULL, batb_odds) AS odds) AS tick",
    )
    snapshots = snapshot_keys.withColumn("timestamp", F.col("fetched_at") * SECOND_MS)
    # Ticks have a null fetched_at, so they sort before a snapshot in the same millisecond.
    runner_key = ["market_id", "selection_id"]
    order_cols = ["timestamp", "fetched_at", "image"]
    timeline = scan(
        assign_range_buckets(
            back_ticks.unionByName(snapshots, allowMissingColumns=True),
            *runner_key,
            *order_cols,
        ),
        {"tick": last_non_null(F.col("tick"))},
        keys=runner_key,
        order=order_cols,
        segment=F.col("range"),
    )
    recent_tick = F.when(
        F.col("tick.sent") >= F.col("timestamp") - TICK_LOOKBACK_MS, F.col("tick")
    )
    return timeline.filter("fetched_at IS NOT NULL").select(
        *_SNAPSHOT_KEY,
        recent_tick["sent"].alias("tick_timestamp"),
        recent_tick["odds"].alias("feed_odds"),
    )

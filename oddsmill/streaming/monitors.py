"""Streaming jobs that monitor feed health and each market's activity and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddsmill import schemas
from oddsmill.feed.messages import (
    parse_market_updates,
    parse_lines,
    parse_messages,
    explode_runner_changes,
)
from oddsmill.functions.ladders import entry_amount
from oddsmill.functions.times import DAY_SECONDS, SECOND_MS, floor_to, utc_millis
from oddsmill.operators.scans import before, running_max, scan, so_far
from oddsmill.streaming.job import StatefulAggregationJob

PERIOD_MS = 30 * SECOND_MS
SESSION_GAP_MS = 30 * SECOND_MS


class MarketActivity(StatefulAggregationJob):
    """Counts each market's runner changes in one-minute windows that slide every 30 seconds."""

    keys = ("market_id", "window_start")
    schema = """
        market_id string, window_start bigint, changes bigint, withdrawals bigint,
        largest_offer double
    """
    millis = "window_start"

    def aggregate(self, lines: DataFrame) -> DataFrame:
        back_amount = entry_amount(F.col("back"))
        lay_amount = entry_amount(F.col("lay"))
        period = floor_to(F.col("timestamp"), PERIOD_MS)
        return (
            explode_runner_changes(parse_messages(lines))
            .dropna(subset=["market_id", "timestamp"])
            .withColumn("window_start", F.explode(F.array(period - PERIOD_MS, period)))
            .groupBy(*self.keys)
            .agg(
                F.count("*").alias("changes"),
                F.count_if((back_amount == 0) | (lay_amount == 0)).alias("withdrawals"),
                F.max(F.greatest(back_amount, lay_amount)).alias("largest_offer"),
            )
        )


class FeedHealth(StatefulAggregationJob):
    """Counts lines per 30-second arrival period; a period is ``fresh`` if publish time advanced."""

    keys = ("period_start",)
    schema = """
        period_start bigint, lines bigint, malformed bigint, messages bigint, latest_pt bigint
    """
    millis = f"period_start * {SECOND_MS}"

    def aggregate(self, lines: DataFrame) -> DataFrame:
        period = F.floor(
            floor_to(utc_millis(F.col("received_at")), PERIOD_MS) / SECOND_MS
        )
        is_message = F.col("mc").isNotNull()
        return (
            parse_lines(lines, schemas.MESSAGE_HEADER)
            .groupBy(period.alias("period_start"))
            .agg(
                F.count("*").alias("lines"),
                F.count_if(F.col("kind") == "malformed").alias("malformed"),
                F.count_if(is_message).alias("messages"),
                F.max(F.when(is_message, F.col("pt"))).alias("latest_pt"),
            )
        )

    def result(self) -> DataFrame:
        # A late line can change the freshness of every later period, so compute it at read time.
        periods = scan(
            super().result(),
            {"seen": running_max(F.col("latest_pt"))},
            keys=[],
            order=["period_start"],
            segment=floor_to(F.col("period_start"), DAY_SECONDS),
            frame=before,
        )
        is_fresh = F.expr(
            "latest_pt IS NOT NULL AND (seen IS NULL OR latest_pt > seen)"
        )
        return periods.withColumn("fresh", is_fresh).drop("seen")


class MarketSessions(StatefulAggregationJob):
    """Sessionizes each market's updates by inactivity gap. Late lines can extend or merge sessions.

    Without a watermark, Spark's session windows must re-emit every session for each batch. Instead,
    the stream aggregates tumbling windows as long as the session gap, whose updates always belong
    to one session. These are merged into sessions at read time, which scans one row per window
    regardless of the market's update volume.
    """

    keys = ("market_id", "period")
    schema = """
        market_id string, period bigint, first_pt bigint, last_pt bigint,
        updates bigint, images bigint
    """
    millis = "period"

    def aggregate(self, lines: DataFrame) -> DataFrame:
        period = floor_to(F.col("timestamp"), SESSION_GAP_MS).alias("period")
        return (
            parse_market_updates(lines)
            .groupBy("market_id", period)
            .agg(
                F.min("timestamp").alias("first_pt"),
                F.max("timestamp").alias("last_pt"),
                F.count("*").alias("updates"),
                F.count_if("is_image").alias("images"),
            )
        )

    def result(self) -> DataFrame:
        market_window = Window.partitionBy("market_id").orderBy("first_pt")
        session_expiry = F.try_add(
            F.lag("last_pt").over(market_window), F.lit(SESSION_GAP_MS)
        )
        periods = (
            super()
            .result()
            .withColumn("follows_gap", F.col("first_pt") > session_expiry)
        )
        return (
            periods.withColumn(
                "session", F.count_if("follows_gap").over(so_far(market_window))
            )
            .groupBy("market_id", "session")
            .agg(
                F.min("first_pt").alias("first_pt"),
                F.max("last_pt").alias("last_pt"),
                F.sum("updates").alias("updates"),
                F.sum("images").alias("images"),
            )
            .drop("session")
        )

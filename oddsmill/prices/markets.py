"""Exchange-wide metrics: back-lay spreads and concurrent market counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddsmill.functions.times import HOUR_MS, SECOND_MS, floor_to
from oddsmill.operators.joins import sort_merge_join
from oddsmill.operators.ordering import histogram, histogram_quantiles
from oddsmill.operators.scans import before, so_far
from oddsmill.prices.points import filter_valid_timestamps
from oddsmill.schemas import RUNNER_KEY


def spreads(history: DataFrame) -> DataFrame:
    """Compute the relative back-lay spread per sport, before and during play.

    Crossed quotes (lay below back) are counted but excluded from the mean and median.
    """
    back, lay = F.col("batb_odds"), F.col("batl_odds")
    phase = (
        F.when(F.col("opendate").isNull(), "unknown")
        .when(F.floor(F.col("timestamp") / SECOND_MS) < F.col("opendate"), "before")
        .otherwise("during")
    )
    quotes = (
        filter_valid_timestamps(history)
        .filter((back > 1) & (lay > 1))
        .select(*RUNNER_KEY, "timestamp", "eventtype_name", "opendate", back, lay)
        .distinct()
        .withColumn("phase", phase)
    )
    counts = histogram(
        quotes, ["eventtype_name", "phase"], F.when(lay >= back, lay / back - 1)
    )
    value, weight = F.col("value"), F.col("weight")
    totals = counts.groupBy("group").agg(
        F.sum(weight).alias("quotes"),
        F.sum(F.when(value.isNull(), weight).otherwise(0)).alias("crossed"),
        F.sum(value * weight).alias("total"),
    )
    medians = histogram_quantiles(counts, {"median_spread": 0.5})
    return sort_merge_join(totals, medians, ["group"], "left").selectExpr(
        "group.*",
        "quotes",
        "crossed",
        "try_divide(total, quotes - crossed) AS mean_spread",
        "median_spread",
    )


def compute_hourly_concurrency(history: DataFrame) -> DataFrame:
    """Compute the number of live markets and the peak concurrency for each hour.

    A market is live from its first tick to its last. Open and close events are aggregated within
    each hour first, so the unpartitioned window processes at most one row per hour.
    """
    live_intervals = (
        filter_valid_timestamps(history)
        .groupBy("market_id")
        .agg(
            F.min("timestamp").alias("opens"), (F.max("timestamp") + 1).alias("closes")
        )
    )
    event_time, hour = F.col("instant"), F.col("hour")
    hourly_totals = (
        live_intervals.selectExpr("stack(2, opens, 1, closes, -1) AS (instant, step)")
        .groupBy("instant")
        .agg(
            F.sum("step").alias("change"),
            F.count_if(F.col("step") > 0).alias("openings"),
        )
        .withColumn("hour", floor_to(event_time, HOUR_MS))
        .withColumn(
            "rise",
            F.sum("change").over(so_far(Window.partitionBy(hour).orderBy(event_time))),
        )
        .groupBy(hour)
        .agg(
            F.sum("change").alias("net"),
            F.sum(F.when(event_time == hour, F.col("change")).otherwise(0)).alias(
                "on_the_hour"
            ),
            F.sum(F.when(event_time > hour, F.col("openings")).otherwise(0)).alias(
                "later_openings"
            ),
            F.max("rise").alias("top_rise"),
            F.min_by(event_time, F.struct(-F.col("rise"), event_time)).alias(
                "top_time"
            ),
        )
    )
    global_window = Window.orderBy(hour)
    gap_filled = hourly_totals.withColumns(
        {
            "inherited": F.zeroifnull(F.sum("net").over(before(global_window))),
            "quiet_until": F.coalesce(F.lead(hour).over(global_window) - HOUR_MS, hour),
        }
    ).withColumn(
        "hour_start", F.explode(F.sequence(hour, "quiet_until", F.lit(HOUR_MS)))
    )
    return gap_filled.selectExpr(
        "hour_start",
        "inherited + if(hour_start = hour, on_the_hour + later_openings, net) AS live_markets",
        "inherited + if(hour_start = hour, greatest(on_the_hour, top_rise), net) AS peak_markets",
        "if(hour_start = hour AND top_rise > on_the_hour, top_time, hour_start) AS peak_time",
    ).filter("live_markets > 0")

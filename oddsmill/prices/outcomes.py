"""Compare opening and starting odds with match results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddsmill.functions.times import SECOND_MS, local_date, normalize_publish_millis
from oddsmill.operators.joins import sort_merge_join, lookup_join
from oddsmill.operators.scans import so_far
from oddsmill.prices.points import get_opening_points
from oddsmill.schemas import RUNNER_KEY


def get_latest_results(settlements: DataFrame) -> DataFrame:
    """Return each runner's latest settlement as ``won``: 1 for a win, 0 for a loss, else null."""
    latest = settlements.groupBy("market_id", F.col("selection_id").alias("id")).agg(
        F.max(F.struct("settled_at", "status"))["status"].alias("status")
    )
    won_expr = "CASE status WHEN 'WINNER' THEN 1 WHEN 'LOSER' THEN 0 END AS won"
    return latest.selectExpr(*RUNNER_KEY, won_expr)


def get_decided_runners(settlements: DataFrame) -> DataFrame:
    """Return the runners whose latest settlement is a win or a loss."""
    return get_latest_results(settlements).filter("won IS NOT NULL")


def compute_calibration(points: DataFrame, settlements: DataFrame) -> DataFrame:
    """Compute the win rate and Brier score per 10% bucket of opening implied probability."""
    implied_probability = 1 / F.col("price")
    return (
        sort_merge_join(
            get_opening_points(points), get_decided_runners(settlements), RUNNER_KEY
        )
        .groupBy(F.floor(10 / F.col("price")).cast("int").alias("band"))
        .agg(
            F.count("*").alias("runners"),
            F.sum("won").alias("winners"),
            F.avg(implied_probability).alias("implied"),
            F.avg("won").alias("win_rate"),
            F.avg(F.pow(implied_probability - F.col("won"), 2)).alias("brier"),
        )
    )


def backtest_favourites(points: DataFrame, settlements: DataFrame) -> DataFrame:
    """Compute the return per local date of a unit stake on each market's opening favourite."""
    favourites = (
        get_opening_points(points)
        .groupBy("market_id")
        .agg(
            F.min(F.struct("price", "id", "timestamp")).alias("pick"),
            F.count("*").alias("field"),
        )
        .filter("field >= 2")
        .select("market_id", "pick.*")
    )
    daily_returns = (
        sort_merge_join(favourites, get_decided_runners(settlements), RUNNER_KEY)
        .groupBy(local_date(F.col("timestamp")).alias("local_date"))
        .agg(
            F.count("*").alias("bets"),
            F.sum("won").alias("wins"),
            F.sum(F.col("won") * F.col("price")).alias("returned"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per day.
    cumulative_window = so_far(Window.orderBy("local_date"))
    return daily_returns.withColumn(
        "return_to_date",
        F.sum("returned").over(cumulative_window)
        / F.sum("bets").over(cumulative_window),
    )


def compute_starting_prices(history: DataFrame, settlements: DataFrame) -> DataFrame:
    """Return each runner's last pre-match back odds, with the price drift and the result.

    The starting price is the standard benchmark for earlier bets: ``opening_edge`` is the expected
    profit per unit staked at the opening odds, assuming the starting odds are fair. Matches can be
    rescheduled, so each market's most recently loaded start time is used. Ticks with timestamps in
    epoch seconds are also included.
    """
    start_times = (
        history.dropna(subset="opendate")
        .groupBy("market_id")
        .agg(F.max(F.struct("as_of", "opendate"))["opendate"].alias("start"))
    )
    publish_ms = normalize_publish_millis(F.col("timestamp"), F.col("as_of")).alias(
        "sent"
    )
    back_ticks = history.filter("batb_odds > 1").select(
        *RUNNER_KEY, "batb_odds", publish_ms
    )
    runner_prices = (
        lookup_join(back_ticks, start_times, ["market_id"])
        .filter(f"sent DIV {SECOND_MS} < start")
        .groupBy(*RUNNER_KEY)
        .agg(
            F.expr("max_by(batb_odds, (-sent, batb_odds)) AS opening_odds"),
            F.expr("max_by(batb_odds, (sent, batb_odds)) AS starting_odds"),
            F.max("sent").alias("priced_at"),
        )
        .withColumn("opening_edge", F.expr("opening_odds / starting_odds - 1"))
    )
    return sort_merge_join(
        runner_prices, get_latest_results(settlements), RUNNER_KEY, "left"
    )

"""Predefined price queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddsmill.prices import arbitrage, favourites, markets, outcomes, paths, resampling
from oddsmill.prices.points import extract_back_points
from oddsmill.sources.inputs import Inputs


def _read_back_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_back_points(Inputs(spark, data_dir).odds_history())


def price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each runner's back odds into one-minute open, high, low and close (OHLC) bars."""
    return resampling.build_ohlc_bars(_read_back_points(spark, data_dir))


def price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each runner's back odds to a five-minute grid, forward-filling gaps."""
    return resampling.resample_to_grid(_read_back_points(spark, data_dir))


def top_price_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's top ten runners by absolute change in implied win probability."""
    return resampling.rank_daily_movers(_read_back_points(spark, data_dir))


def runner_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each runner's back odds: opening, closing, mean, volatility and maximum drawdown."""
    return paths.build_runner_profiles(_read_back_points(spark, data_dir))


def smoothed_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each runner's back odds with an exponential moving average (30-second half-life)."""
    return paths.add_ema(_read_back_points(spark, data_dir))


def price_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag back odds that deviate more than 20% from their trailing one-minute mean."""
    return paths.detect_swings(_read_back_points(spark, data_dir))


def back_to_lay_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each runner's best trade in hindsight: back at high odds, lay later at low odds."""
    return paths.find_best_trades(Inputs(spark, data_dir).odds_history())


def favourite_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the timestamps at which a market's favourite changed."""
    return favourites.find_favourite_changes(_read_back_points(spark, data_dir))


def arbitrage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which backing every runner at fresh prices guaranteed a profit."""
    return arbitrage.find_arbitrage_episodes(_read_back_points(spark, data_dir))


def spread_by_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the back-lay spread across sports, before and during play."""
    return markets.spreads(Inputs(spark, data_dir).odds_history())


def concurrent_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count concurrently live markets per hour, for sizing subscriptions."""
    return markets.compute_hourly_concurrency(Inputs(spark, data_dir).odds_history())


def odds_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the implied probability of opening odds with the observed win rate."""
    settlements = Inputs(spark, data_dir).runner_results()
    return outcomes.compute_calibration(_read_back_points(spark, data_dir), settlements)


def favourite_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily returns from backing every market's opening favourite."""
    settlements = Inputs(spark, data_dir).runner_results()
    return outcomes.backtest_favourites(_read_back_points(spark, data_dir), settlements)


def starting_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each runner's last pre-match back odds, with the price drift and the result."""
    inputs = Inputs(spark, data_dir)
    return outcomes.compute_starting_prices(
        inputs.odds_history(), inputs.runner_results()
    )

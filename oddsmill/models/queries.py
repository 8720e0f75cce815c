"""Predefined model queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddsmill.catalogue.entries import parse_entries
from oddsmill.catalogue.runners import build_runner_table
from oddsmill.defaults import LOAD_TIME, TRAINING_CUTOFF
from oddsmill.models import competitors, forecasts, market_types
from oddsmill.prices.points import extract_back_points
from oddsmill.sources.inputs import Inputs
from oddsmill.sources.replies import extract_market_items


def competitor_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group competitors into pools within which their performance is comparable."""
    entries = parse_entries(Inputs(spark, data_dir).catalogue_replies())
    return competitors.find_competitor_pools(build_runner_table(entries, LOAD_TIME))


def competitor_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate competitors from settled matches, adjusting for opponent strength."""
    return competitors.fit_strengths(Inputs(spark, data_dir).runner_results())


def win_probability_model(
    spark: SparkSession, data_dir: str, cutoff: int = TRAINING_CUTOFF
) -> DataFrame:
    """Train a win probability model on runner price history and score markets after the cutoff."""
    inputs = Inputs(spark, data_dir)
    points = extract_back_points(inputs.odds_history())
    return forecasts.predict_win_probabilities(points, inputs.runner_results(), cutoff)


def next_move_model(
    spark: SparkSession, data_dir: str, cutoff: int = TRAINING_CUTOFF
) -> DataFrame:
    """Train a classifier for the next back odds direction and score moves after the cutoff."""
    return forecasts.predict_next_moves(Inputs(spark, data_dir).odds_history(), cutoff)


def liquidity_forecast(
    spark: SparkSession, data_dir: str, cutoff: int = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the final matched volume of each market after the cutoff from pre-start data."""
    inputs = Inputs(spark, data_dir)
    entries = parse_entries(inputs.catalogue_replies())
    return forecasts.predict_final_volumes(
        entries, extract_market_items(inputs.book_replies()), cutoff
    )


def market_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group markets into five clusters by activity, favourite's probability and probability range."""
    return market_types.cluster_markets(
        extract_back_points(Inputs(spark, data_dir).odds_history())
    )


def unusual_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all markets by the anomaly score of their price and volume features."""
    inputs = Inputs(spark, data_dir)
    points = extract_back_points(inputs.odds_history())
    books = extract_market_items(inputs.book_replies())
    return market_types.rank_anomalies(
        market_types.compute_path_features(points, books)
    )

"""Predefined data quality queries over a data directory. Writes go to a scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddsmill.quality import checks, outliers, profiles, rules
from oddsmill.sources.inputs import Inputs
from oddsmill.sources.warehouse import Warehouse


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the history for growth, freshness, nulls, duplicates, formats and outliers."""
    inputs = Inputs(spark, data_dir)
    checkpoints = Warehouse.scratch(spark).quality_checkpoints
    checkpoints.append(inputs.quality_checkpoints())
    return checks.run_checks(inputs.odds_history(), checkpoints)


def history_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column and flag required columns that contain any."""
    return rules.profile_nulls(Inputs(spark, data_dir).odds_history())


def history_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate rows per runner and timestamp, distinguishing reloads from conflicts."""
    return checks.find_duplicate_groups(Inputs(spark, data_dir).odds_history())


def quarantine_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the history into valid and quarantine tables, and return the quarantined rows."""
    warehouse = Warehouse.scratch(spark)
    history = Inputs(spark, data_dir).odds_history()
    rules.quarantine_invalid_rows(
        history, warehouse.valid_history, warehouse.faulty_history
    )
    return warehouse.faulty_history.read()


def odds_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in each runner's back and lay odds."""
    return outliers.find_outlier_odds(Inputs(spark, data_dir).odds_history())


def load_growth_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the growth and freshness checks over every past load."""
    return checks.compute_growth_by_load(Inputs(spark, data_dir).odds_history())


def approx_odds_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of back and lay odds in each sport."""
    return profiles.estimate_odds_percentiles(Inputs(spark, data_dir).odds_history())


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate outlier fences for every runner from approximate quartiles."""
    return outliers.estimate_fences(Inputs(spark, data_dir).odds_history())


def approx_history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and estimate distinct markets, runners and ticks per day and overall."""
    sketches = profiles.daily_coverage(Inputs(spark, data_dir).odds_history())
    stored_sketches = Warehouse.scratch(spark).daily_coverage.replace(sketches)
    return profiles.estimate_coverage(stored_sketches, "load_date").unionByName(
        profiles.estimate_coverage(stored_sketches), allowMissingColumns=True
    )


def approx_busiest_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the markets that account for at least 0.2% of their sport's rows."""
    return profiles.find_dominant_markets(Inputs(spark, data_dir).odds_history())

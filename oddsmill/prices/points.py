"""Extract clean price series from the odds history, which has duplicate and invalid rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmill.functions.times import is_epoch_millis
from oddsmill.schemas import RUNNER_KEY

TOLERANCE = 1e-9
"""Margin for threshold comparisons, so that floating-point error does not affect the result."""


def filter_valid_timestamps(history: DataFrame) -> DataFrame:
    """Keep the rows whose timestamp is within the valid range of epoch milliseconds."""
    return history.filter(is_epoch_millis(F.col("timestamp")))


def extract_back_points(history: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one *point* per runner and millisecond, with the highest back odds as ``price``.

    This deduplicates reloaded and repeated rows, which also bounds the number of points in any
    time range. ``extra_aggs`` are additional aggregates computed over each point's source rows.
    """
    return (
        filter_valid_timestamps(history)
        .filter("batb_odds > 1")
        .groupBy(*RUNNER_KEY, "timestamp")
        .agg(F.max("batb_odds").alias("price"), *extra_aggs)
    )


def opening_price() -> Column:
    """Return an aggregate expression for the price of a runner's earliest point."""
    return F.min_by("price", "timestamp")


def closing_price() -> Column:
    """Return an aggregate expression for the price of a runner's latest point."""
    return F.max_by("price", "timestamp")


def get_opening_points(points: DataFrame) -> DataFrame:
    """Return each runner's earliest point."""
    return points.groupBy(*RUNNER_KEY).agg(
        F.min("timestamp").alias("timestamp"), opening_price().alias("price")
    )


def unpivot_odds_by_side(history: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot back and lay odds above 1 into ``side`` and ``odds``, keeping ``id_columns``."""
    stack_expr = "stack(2, 'back', batb_odds, 'lay', batl_odds) AS (side, odds)"
    return history.selectExpr(*id_columns, stack_expr).filter("odds > 1")

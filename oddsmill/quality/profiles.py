"""Low-cost data profiling of the odds history, using mergeable sketches and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmill.functions.times import SECOND_MS, wall_clock
from oddsmill.operators.joins import lookup_join
from oddsmill.prices.points import unpivot_odds_by_side
from oddsmill.schemas import TICK_KEY
from oddsmill.session import materialize

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

_PERCENTILE_ACCURACY = 2000
_HLL_LG_CONFIG_K = 15
_DISTINCT_COUNT_KEYS = {
    "markets": ("market_id",),
    "competitors": ("id",),
    "ticks": TICK_KEY,
}


def estimate_odds_percentiles(history: DataFrame) -> DataFrame:
    """Estimate odds percentiles per sport and side, with a rank error of at most 0.05%."""
    fractions = [pct / 100 for pct in PERCENTILES]
    return (
        unpivot_odds_by_side(history, "eventtype_name")
        .groupBy("eventtype_name", "side")
        .agg(
            F.lit(list(PERCENTILES)).alias("pct"),
            F.count("*").alias("n"),
            F.percentile_approx("odds", fractions, _PERCENTILE_ACCURACY).alias("odds"),
        )
        .select("eventtype_name", "side", "n", F.inline(F.arrays_zip("pct", "odds")))
        .select("eventtype_name", "side", "pct", "n", "odds")
    )


def daily_coverage(history: DataFrame) -> DataFrame:
    """Compute row counts and HyperLogLog sketches of markets, runners and ticks per UTC load date."""
    load_date = wall_clock(F.col("as_of") * SECOND_MS, offset_hours=0).cast("date")
    sketches = (
        F.hll_sketch_agg(F.xxhash64(*columns), _HLL_LG_CONFIG_K).alias(name)
        for name, columns in _DISTINCT_COUNT_KEYS.items()
    )
    return history.groupBy(load_date.alias("load_date")).agg(
        F.count("*").alias("row_count"), *sketches
    )


def estimate_coverage(daily_sketches: DataFrame, *group_by: str) -> DataFrame:
    """Merge any subset of :func:`daily_coverage` rows into distinct counts (about 0.6% error)."""
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in _DISTINCT_COUNT_KEYS
    )
    return daily_sketches.groupBy(*group_by).agg(
        F.zeroifnull(F.sum("row_count")).alias("row_count"), *estimates
    )


def find_dominant_markets(
    history: DataFrame, share_denominator: int = 500
) -> DataFrame:
    """Return the markets with at least ``1 / share_denominator`` of their sport's rows.

    The counts are exact: partial aggregation emits one counter per market per task, which costs no
    more to shuffle than a sketch.
    """
    market_counts = materialize(history.groupBy("eventtype_name", "market_id").count())
    sport_totals = market_counts.groupBy("eventtype_name").agg(
        F.sum("count").alias("sport_rows")
    )
    return (
        lookup_join(market_counts, sport_totals, ["eventtype_name"])
        .filter(F.col("count") * share_denominator >= F.col("sport_rows"))
        .selectExpr(
            "eventtype_name", "market_id", "sport_rows", "count AS estimated_rows"
        )
    )

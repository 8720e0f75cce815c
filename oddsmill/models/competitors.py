"""Competitor pools and strength ratings derived from head-to-head markets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmill.operators.components import connected_components
from oddsmill.operators.joins import (
    SizedTable,
    sort_merge_join,
    lookup_join,
    materialize_with_size,
)
from oddsmill.prices.outcomes import get_latest_results
from oddsmill.session import materialize, write_out

DRAW = "Draw"

_ITERATIONS_PER_CHECKPOINT = 10


def find_competitor_pools(runners: DataFrame) -> DataFrame:
    """Find connected components of competitors linked by two-runner markets, ignoring the draw."""
    edges = materialize(
        runners.filter(~F.col("runner_name").eqNullSafe(DRAW))
        .groupBy("mkt_id")
        .agg(
            F.min("selection_id").alias("low"),
            F.max("selection_id").alias("high"),
            F.count("*").alias("field"),
        )
        .filter("field = 2")
        .select("low", "high")
        .distinct()
    )
    components = connected_components(edges)
    pool_sizes = components.groupBy("component").agg(F.count("*").alias("pool_size"))
    endpoints = edges.select(F.explode(F.array("low", "high")).alias("node"))
    opponent_counts = endpoints.groupBy("node").agg(F.count("*").alias("opponents"))
    return lookup_join(
        sort_merge_join(components, opponent_counts, ["node"]),
        pool_sizes,
        ["component"],
    ).selectExpr(
        "node AS selection_id", "component AS pool_id", "pool_size", "opponents"
    )


def fit_strengths(notices: DataFrame, iterations: int = 20) -> DataFrame:
    """Fit Bradley-Terry strengths with the minorise-maximise (MM) algorithm (Hunter, 2004).

    As a prior, every competitor gets one win and one loss against a virtual opponent of strength 1.
    This keeps estimates finite for unbeaten and winless competitors and puts pools on one scale.
    """
    head_to_head = materialize(_aggregate_head_to_head(notices))
    record_aggs = [F.sum("matches").alias("matches"), F.sum("wins").alias("wins")]
    updated_strength = F.expr(
        "(sum(wins) + 1) / (2 / (max(own) + 1) + sum(matches / (own + theirs)))"
    )
    ratings, ratings_size = materialize_with_size(
        head_to_head.groupBy("selection_id").agg(
            *record_aggs, F.lit(1.0).alias("strength")
        )
    )
    # Only the strengths change between iterations, so the initial size can be reused.
    for iteration in range(1, iterations + 1):
        own_strengths = SizedTable(
            ratings.selectExpr("selection_id", "strength AS own"), ratings_size
        )
        opponent_strengths = SizedTable(
            own_strengths.rows.toDF("opponent", "theirs"), ratings_size
        )
        with_strengths = lookup_join(
            lookup_join(head_to_head, opponent_strengths, ["opponent"]),
            own_strengths,
            ["selection_id"],
        )
        persist_fn = (
            materialize if iteration % _ITERATIONS_PER_CHECKPOINT else write_out
        )
        ratings = persist_fn(
            with_strengths.groupBy("selection_id").agg(
                *record_aggs, updated_strength.alias("strength")
            )
        )
    return ratings


def _aggregate_head_to_head(notices: DataFrame) -> DataFrame:
    """Count matches and wins per competitor and opponent, in both directions."""
    won = F.col("won")
    matches = (
        get_latest_results(notices)
        .groupBy("market_id")
        .agg(
            F.max(F.when(won == 1, F.col("id"))).alias("winner"),
            F.max(F.when(won == 0, F.col("id"))).alias("loser"),
            F.count("*").alias("field"),
        )
        .filter("field = 2 AND winner IS NOT NULL AND loser IS NOT NULL")
    )
    unpivot_expr = (
        "stack(2, winner, loser, 1, loser, winner, 0) AS (selection_id, opponent, won)"
    )
    return (
        matches.selectExpr(unpivot_expr)
        .groupBy("selection_id", "opponent")
        .agg(F.count("*").alias("matches"), F.sum("won").alias("wins"))
    )

"""Detect changes of favourite using a hierarchical reduction over each market's runners.

Joining every runner to every timestamp of its market would multiply the row count by the number
of runners. Instead, runners are pivoted into groups of up to eight (``heat``), one column per
runner, and each group's lowest-price series feeds the next level as if it were a single runner.
Most markets need only one level, and no level has more rows than the previous one.
"""

from __future__ import annotations

import functools
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddsmill.operators.joins import lookup_join, materialize_with_size
from oddsmill.operators.scans import before, last_non_null, scan, time_segment
from oddsmill.schemas import RUNNER_KEY
from oddsmill.session import materialize

_BRACKET_WIDTH = 8


def find_favourite_changes(points: DataFrame) -> DataFrame:
    """Return the timestamps at which a different runner becomes its market's lowest-priced."""
    market_window = Window.partitionBy("market_id")
    runner_indices = materialize_with_size(
        points.select(*RUNNER_KEY)
        .distinct()
        .withColumn("seat", F.row_number().over(market_window.orderBy("id")) - 1)
        .withColumn("field", F.count("*").over(market_window))
    )
    max_field_size = runner_indices.rows.agg(
        F.greatest(F.max("field"), F.lit(2))
    ).first()[0]
    candidates = lookup_join(points, runner_indices, RUNNER_KEY).withColumn(
        "leader", F.struct("price", "id")
    )

    market_leader_dfs = []
    while max_field_size > _BRACKET_WIDTH:
        leaders = materialize(_compute_group_leaders(candidates, _BRACKET_WIDTH))
        market_leader_dfs.append(leaders.filter("field = 1"))
        candidates = leaders.filter("field > 1")
        max_field_size = math.ceil(max_field_size / _BRACKET_WIDTH)
    market_leader_dfs.append(_compute_group_leaders(candidates, max_field_size))

    return (
        functools.reduce(DataFrame.unionByName, market_leader_dfs)
        .filter("previous.id != leader.id")
        .selectExpr(
            "market_id",
            "timestamp",
            "previous.id AS old_id",
            "leader.id AS new_id",
            "leader.price AS new_odds",
        )
    )


def _compute_group_leaders(candidates: DataFrame, group_size: int) -> DataFrame:
    """Return one row per group and timestamp at which the ``leader`` or its price changes."""
    pivot_columns = [f"lane_{index}" for index in range(group_size)]
    candidate_index = F.col("seat")
    pivoted = candidates.groupBy(
        "timestamp",
        "market_id",
        F.floor(candidate_index / group_size).alias("heat"),
        F.ceil(F.col("field") / group_size).alias("heats"),
    ).agg(
        *(
            F.max(F.when(candidate_index % group_size == index, F.col("leader"))).alias(
                name
            )
            for index, name in enumerate(pivot_columns)
        )
    )
    forward_filled = scan(
        materialize(pivoted),
        {f"old_{name}": last_non_null(F.col(name)) for name in pivot_columns},
        keys=["market_id", "heat"],
        order=["timestamp"],
        segment=time_segment(),
        frame=before,
    )
    return forward_filled.select(
        "market_id",
        "timestamp",
        F.col("heat").alias("seat"),
        F.col("heats").alias("field"),
        F.least(*(f"old_{name}" for name in pivot_columns)).alias("previous"),
        F.least(*(F.coalesce(name, f"old_{name}") for name in pivot_columns)).alias(
            "leader"
        ),
    ).filter("previous IS DISTINCT FROM leader")

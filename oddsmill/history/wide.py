"""The wide odds table: ticks enriched with runner names, market details and local times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmill.functions.times import LOCAL_OFFSET_HOURS, SECOND_MS, wall_clock
from oddsmill.operators.joins import SizedTable, lookup_join, materialize_with_size
from oddsmill.schemas import RUNNER_KEY, TICK_COLUMNS

LOAD_CLOCK_OFFSET_HOURS = 16
"""UTC offset of ``as_of_time`` throughout the history table, in hours."""


def build_runner_index(runners: DataFrame) -> SizedTable:
    """Materialize the runner table and add the join key columns used by ticks."""
    df, size = materialize_with_size(runners)
    return SizedTable(
        df.selectExpr("*", "mkt_id AS market_id", "selection_id AS id"), size
    )


def build_wide_rows(
    ticks: DataFrame,
    runners: SizedTable,
    offset_hours: int = LOCAL_OFFSET_HOURS,
    load_offset_hours: int = LOAD_CLOCK_OFFSET_HOURS,
) -> DataFrame:
    """Join ticks to a :func:`build_runner_index` result and prepend three local time columns."""
    return lookup_join(ticks, runners, RUNNER_KEY).select(
        wall_clock(F.col("as_of") * SECOND_MS, load_offset_hours).alias("as_of_time"),
        wall_clock(F.col("opendate") * SECOND_MS, offset_hours).alias(
            "match_start_time"
        ),
        wall_clock(F.col("timestamp"), offset_hours).alias("change_time"),
        *(name for name in runners.rows.columns if name not in RUNNER_KEY),
        *TICK_COLUMNS,
    )


def find_pending_ticks(ticks: DataFrame, runners: SizedTable) -> DataFrame:
    """Return ticks that :func:`build_wide_rows` drops but that a later runner table could match."""
    return lookup_join(
        ticks.dropna(subset=RUNNER_KEY), runners, RUNNER_KEY, "left_anti"
    )

"""Running sums, running maxima and forward fills over series too large for a single task.

``Window.partitionBy(key)`` sends all rows for a key to one task. A prefix scan instead splits each
series into segments, applies the window within each, and merges in the aggregate of the preceding
segments from a summary with one row per key and segment. Only the summary is partitioned by key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from oddsmill.functions.times import MINUTE_MS, floor_to
from oddsmill.operators.joins import sort_merge_join
from oddsmill.session import materialize

SEGMENT_MS = 15 * MINUTE_MS
SEGMENT_LINES = 100_000


def time_segment() -> Column:
    """Return the start of the 15-minute segment containing ``timestamp``, in epoch milliseconds."""
    return floor_to(F.col("timestamp"), SEGMENT_MS)


def line_segment(segment_size: int = SEGMENT_LINES) -> Column:
    """Return the segment for a series in arrival order. Unique line ids bound the segment size."""
    return floor_to(F.col("line_id"), segment_size)


def assign_range_buckets(df: DataFrame, *order: str) -> DataFrame:
    """Materialize ``df`` with a ``range`` id that increases with ``order``, for use as a segment.

    Ranges have similar row counts, so unlike fixed time intervals they also split bursts of data.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn("range", F.spark_partition_id())
    )


def add_overlapping_segments(
    df: DataFrame, lookback_ms: int, lookahead_ms: int = 0
) -> DataFrame:
    """Add a time ``segment`` column for windows with a short lookback or lookahead.

    Rows near a boundary are replicated into the adjacent segment so that each segment can be
    processed independently. Filter on ``is_own`` afterwards to drop the replicas.
    """
    timestamp = F.col("timestamp")
    target_segments = F.sequence(
        floor_to(F.try_subtract(timestamp, F.lit(lookahead_ms)), SEGMENT_MS),
        floor_to(F.try_add(timestamp, F.lit(lookback_ms)), SEGMENT_MS),
        F.lit(SEGMENT_MS),
    )
    replicated_df = df.withColumn("segment", F.explode(target_segments))
    return replicated_df.withColumn("is_own", F.col("segment") == time_segment())


def before(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all preceding rows, excluding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def so_far(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all preceding rows and the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


class Running(NamedTuple):
    """A running aggregate that ignores nulls."""

    value: Column
    fold: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    depends_on_order: bool = False


def running_sum(value: Column) -> Running:
    """Define a cumulative sum, which is 0 if there are no values."""
    return Running(value, F.sum, lambda acc, x: F.zeroifnull(acc) + F.zeroifnull(x))


def running_max(value: Column) -> Running:
    """Define a cumulative maximum."""
    return Running(value, F.max, F.greatest)


def last_non_null(value: Column) -> Running:
    """Define a forward fill of the most recent non-null value."""
    return Running(
        value,
        lambda column: F.last(column, ignorenulls=True),
        lambda acc, x: F.coalesce(x, acc),
        depends_on_order=True,
    )


def scan(
    df: DataFrame,
    aggregates: dict[str, Running],
    *,
    keys: Sequence[str],
    order: Sequence[str | Column],
    segment: Column,
    frame: Callable[[WindowSpec], WindowSpec] = so_far,
) -> DataFrame:
    """Add a column per aggregate, equivalent to a window on ``keys`` ordered by ``segment, *order``.

    The order is ascending, and the segment and keys must be non-null. ``frame`` is
    :func:`so_far` or :func:`before`. ``df`` is read twice, so materialize expensive inputs.
    """
    df = df.withColumn("_segment", segment)
    partition_cols = ["_segment", *keys]
    local_window = frame(Window.partitionBy(*partition_cols).orderBy(*order))
    prefix_window = before(Window.partitionBy(*keys).orderBy("_segment"))

    segment_aggs = []
    prefix_cols = {}
    local_cols = {}
    merged_cols = {}
    for name, aggregate in aggregates.items():
        prefix_name = f"_carried_{name}"
        segment_aggs.append(_aggregate_segment(aggregate, order).alias(prefix_name))
        prefix_cols[prefix_name] = aggregate.fold(F.col(prefix_name)).over(
            prefix_window
        )
        local_cols[name] = aggregate.fold(aggregate.value).over(local_window)
        merged_cols[name] = aggregate.merge(F.col(prefix_name), F.col(name))

    prefix_df = df.groupBy(*partition_cols).agg(*segment_aggs).withColumns(prefix_cols)
    joined_df = sort_merge_join(
        df.withColumns(local_cols), prefix_df, partition_cols, "left"
    )
    return joined_df.withColumns(merged_cols).drop("_segment", *prefix_cols)


def _aggregate_segment(aggregate: Running, order: Sequence[str | Column]) -> Column:
    if aggregate.depends_on_order:
        return F.max_by(
            aggregate.value, F.when(aggregate.value.isNotNull(), F.struct(*order))
        )
    return aggregate.fold(aggregate.value)

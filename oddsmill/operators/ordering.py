"""Row numbers and exact quantiles, computed on range partitions instead of in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddsmill.operators.joins import sort_merge_join
from oddsmill.operators.scans import before, so_far
from oddsmill.session import materialize


def add_row_numbers(
    rows: DataFrame, order: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Sort ``rows`` and prepend ``output_col`` with consecutive row numbers starting at 1.

    The result keeps its sorted partitions, so output file names follow the sort order.
    """
    sorted_df = materialize(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    # One row per partition, which bounds the size of both the global window and the broadcast.
    partition_stats = sorted_df.groupBy("_range").agg(
        F.count("*").alias("size"), F.min("_serial").alias("low")
    )
    preceding_count = F.zeroifnull(F.sum("size").over(before(Window.orderBy("_range"))))
    offsets = partition_stats.select(
        "_range", (preceding_count + 1 - F.col("low")).alias("_shift")
    )
    return sorted_df.join(F.broadcast(offsets), "_range").select(
        (F.col("_serial") + F.col("_shift")).alias(output_col), *rows.columns
    )


def histogram(rows: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Count values per group, returning ``group`` (a struct), ``value``, ``weight`` and ``range``.

    ``range`` is the range partition id of the counts. Aggregation collapses repeated values and
    range partitioning splits high-cardinality groups, so no distribution overloads a single task.
    """
    counts = rows.groupBy(*keys, value.alias("value")).agg(F.count("*").alias("weight"))
    return materialize(
        counts.repartitionByRange(*keys, "value").select(
            F.struct(*keys).alias("group"),
            "value",
            "weight",
            F.spark_partition_id().alias("range"),
        )
    )


def sorted_array_quantile(sorted_array: Column, probability: float) -> Column:
    """Return a linearly interpolated quantile of a sorted, non-empty array without nulls."""
    rank = (F.size(sorted_array) - 1) * probability
    lower, upper = (
        F.get(sorted_array, index.cast("int"))
        for index in (F.floor(rank), F.ceil(rank))
    )
    return lower + (upper - lower) * (rank - F.floor(rank))


def histogram_quantiles(
    counts: DataFrame, probabilities: dict[str, float]
) -> DataFrame:
    """Compute linearly interpolated quantiles per :func:`histogram` ``group``, ignoring nulls."""
    # Spark sorts fastest on the leading key, and the hash distinguishes groups that share a range.
    counts = counts.filter(F.col("value").isNotNull()).withColumn(
        "hash", F.xxhash64("group")
    )
    partition_cols = ["hash", "range", "group"]
    group_window = Window.partitionBy("group")
    range_offsets = (
        counts.groupBy(*partition_cols)
        .agg(F.sum("weight").alias("size"))
        .select(
            *partition_cols,
            F.zeroifnull(
                F.sum("size").over(before(group_window.orderBy("range")))
            ).alias("ahead"),
            F.sum("size").over(group_window).alias("n"),
        )
    )
    cumulative_window = so_far(Window.partitionBy(*partition_cols).orderBy("value"))
    ranked_df = sort_merge_join(
        counts.withColumn("reached", F.sum("weight").over(cumulative_window)),
        range_offsets,
        partition_cols,
    )

    def value_at_rank(rank: Column) -> Column:
        return F.min(F.when(F.col("ahead") + F.col("reached") > rank, F.col("value")))

    def quantile(probability: float) -> Column:
        rank = (F.col("n") - 1) * probability
        lower = value_at_rank(F.floor(rank))
        upper = value_at_rank(F.ceil(rank))
        return lower + (upper - lower) * (rank - F.floor(rank))

    return (
        ranked_df.groupBy("group", "n")
        .agg(
            *(
                quantile(probability).alias(name)
                for name, probability in probabilities.items()
            )
        )
        .drop("n")
    )

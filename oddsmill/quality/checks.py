"""Table-level data quality checks: duplicates, growth per load and the overall report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from oddsmill.functions.times import DAY_SECONDS, floor_to, is_epoch_millis
from oddsmill.operators.joins import sort_merge_join, lookup_join
from oddsmill.operators.scans import before, running_max, running_sum, scan
from oddsmill.quality.outliers import count_outlier_odds
from oddsmill.quality.rules import has_bad_epoch, has_bad_market_id, has_required_null
from oddsmill.schemas import PRICE_COLUMNS, TICK_KEY
from oddsmill.session import run_concurrently, materialize
from oddsmill.sources.partitioned import AppendTable

_INSTANT_KEY = ("market_id", "selection_id", "timestamp")

_REPORT_SQL = """
    SELECT check_name, bigint(observed) AS observed, bigint(previous) AS previous,
           coalesce(if(previous IS NULL, observed = 0, observed > previous), false) AS passed
    FROM VALUES
        ('row_growth', :rows, :last_count),
        ('freshness', :latest, :last_time),
        ('not_null', :incomplete, NULL),
        ('duplicates', :repeated, NULL),
        ('market_id_format', :bad_ids, NULL),
        ('epoch_range', :bad_times, NULL),
        ('outliers', :outliers, NULL)
    AS checks(check_name, observed, previous)
"""
_CHECKPOINT_SQL = (
    "SELECT :run_id + 1 AS run_id, :latest AS last_time, :rows AS last_count"
)


def _find_duplicate_keys(history: DataFrame) -> DataFrame:
    return history.groupBy(*_INSTANT_KEY).count().filter("count > 1").drop("count")


def find_duplicate_groups(history: DataFrame) -> DataFrame:
    """Return duplicate (runner, timestamp) keys with distinct load, message and price counts.

    Multiple loads with the same price indicate a harmless reload; multiple prices indicate a
    conflict. The expensive distinct counts run only on rows already known to be duplicates.
    """
    return (
        lookup_join(history, _find_duplicate_keys(history), _INSTANT_KEY, "left_semi")
        .groupBy(*_INSTANT_KEY)
        .agg(
            F.count("*").alias("n"),
            F.count_distinct("as_of").alias("loads"),
            F.count_distinct(F.struct("image")).alias("messages"),
            F.count_distinct(F.struct(*PRICE_COLUMNS)).alias("prices"),
        )
    )


def compute_growth_by_load(history: DataFrame) -> DataFrame:
    """Report the rows and ticks each load added, and whether it advanced the latest timestamp."""
    timestamp = F.col("timestamp")
    load_stats = history.groupBy("as_of").agg(
        F.count("*").alias("rows_added"),
        F.max(F.when(is_epoch_millis(timestamp), timestamp)).alias("latest"),
    )
    first_loads = history.groupBy(*TICK_KEY).agg(F.min("as_of").alias("as_of"))
    new_tick_counts = first_loads.groupBy("as_of").agg(F.count("*").alias("new_ticks"))
    cumulative_stats = scan(
        materialize(sort_merge_join(load_stats, new_tick_counts, ["as_of"], "left")),
        {
            "rows_before": running_sum(F.col("rows_added")),
            "latest_before": running_max(F.col("latest")),
        },
        keys=[],
        order=["as_of"],
        segment=floor_to(F.col("as_of"), DAY_SECONDS),
        frame=before,
    )
    return cumulative_stats.selectExpr(
        "as_of",
        "rows_added",
        "rows_before + rows_added AS row_count",
        "coalesce(new_ticks, 0) AS new_ticks",
        "greatest(latest, latest_before) AS latest_timestamp",
        "coalesce(latest, 0) > coalesce(latest_before, 0) AS fresh",
    )


def run_checks(
    history: DataFrame,
    checkpoints: AppendTable,
    until: int | None = None,
    is_stored: bool = False,
) -> DataFrame:
    """Run all seven checks, save this run's checkpoint and return one row per check.

    Growth and freshness pass only if strictly above the previous checkpoint; the other checks
    count violations and pass at zero. A failed check does not stop the others.

    ``until`` is the exclusive upper bound for valid timestamps, in epoch seconds, and defaults to
    the session setting. Set ``is_stored`` if the history is stored as Parquet and can be scanned in
    place; otherwise it is computed twice and its odds are copied.
    """
    spark = history.sparkSession
    key_counts = history.groupBy(*_INSTANT_KEY).agg(
        F.count("*").alias("n"),
        F.count_if(has_required_null(history)).alias("incomplete"),
    )

    def sum_or_zero(column: Column | str, name: str) -> Column:
        return F.zeroifnull(F.sum(column)).alias(name)

    totals = key_counts.agg(
        sum_or_zero("n", "rows"),
        F.max("timestamp").alias("latest"),
        sum_or_zero("incomplete", "incomplete"),
        F.count_if(F.col("n") > 1).alias("repeated"),
        sum_or_zero(F.when(has_bad_market_id(), F.col("n")), "bad_ids"),
        sum_or_zero(F.when(has_bad_epoch("timestamp", until), F.col("n")), "bad_times"),
    )
    outlier_count, metrics, last_checkpoint = run_concurrently(
        spark,
        lambda: count_outlier_odds(history, is_stored),
        totals.first,
        lambda: _read_latest_checkpoint(checkpoints),
    )
    sql_params = (
        {"outliers": outlier_count} | metrics.asDict() | last_checkpoint.asDict()
    )
    checkpoints.append(spark.sql(_CHECKPOINT_SQL, sql_params))
    return spark.sql(_REPORT_SQL, sql_params)


def _read_latest_checkpoint(checkpoints: AppendTable) -> Row:
    df = checkpoints.read()
    return df.agg(
        *(F.zeroifnull(F.max_by(c, "run_id")).alias(c) for c in df.columns)
    ).first()

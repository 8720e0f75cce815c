"""Load audits: latency, volume key errors and reconciliation against the feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmill.functions.times import (
    DAY_SECONDS,
    SECOND_MS,
    local_date,
    normalize_publish_millis,
)
from oddsmill.history.store import VOLUME_KEY
from oddsmill.operators.joins import sort_merge_join, lookup_join, skew_join
from oddsmill.operators.ordering import histogram, histogram_quantiles
from oddsmill.schemas import PRICE_COLUMNS, TICK_KEY
from oddsmill.session import materialize
from oddsmill.sources.partitioned import day_partition_expr


def compute_load_delays(history: DataFrame) -> DataFrame:
    """Summarize publish-to-first-load latency, in whole seconds, per local publish date.

    Ticks with no plausible timestamp in seconds or milliseconds are counted under a null date.
    """
    publish_millis = normalize_publish_millis(F.col("timestamp"), F.col("as_of"))
    ticks = history.groupBy(*TICK_KEY).agg(F.min("as_of").alias("as_of"))
    ticks = ticks.withColumn("local_date", local_date(publish_millis))
    delay_counts = histogram(
        ticks, ["local_date"], F.col("as_of") - F.floor(publish_millis / SECOND_MS)
    )
    totals = delay_counts.groupBy("group").agg(
        F.sum("weight").alias("ticks"),
        F.expr(f"sum(if(value > {DAY_SECONDS}, weight, 0)) AS over_a_day"),
        F.max("value").alias("worst_seconds"),
    )
    quantiles = histogram_quantiles(
        delay_counts, {"median_seconds": 0.5, "p99_seconds": 0.99}
    )
    return sort_merge_join(totals, quantiles, ["group"], "left").select(
        "group.*",
        "ticks",
        "median_seconds",
        "p99_seconds",
        "worst_seconds",
        "over_a_day",
    )


def _build_balanced_or(predicates: list[Column]) -> Column:
    """Combine predicates with OR as a balanced tree to keep the expression shallow."""
    mid = len(predicates) // 2
    return (
        _build_balanced_or(predicates[:mid]) | _build_balanced_or(predicates[mid:])
        if mid
        else predicates[0]
    )


def build_batch_time_filter(batch: DataFrame, column_name: str) -> Column:
    """Build a pushdown predicate limiting a time column to the ranges covered by a wide batch.

    There is one range per day, plus one each for null, too-early and too-late timestamps.
    """
    column = F.col(column_name)
    data_type = batch.schema[column_name].dataType
    grouped = batch.groupBy(
        F.expr(day_partition_expr("timestamp")),
        F.expr("timestamp < 1e12"),
        column.isNull(),
    )
    predicates = [
        (
            column.between(F.lit(low).cast(data_type), F.lit(high).cast(data_type))
            if low
            else column.isNull()
        )
        for *_, low, high in grouped.agg(
            *(agg_fn(column).cast("string") for agg_fn in (F.min, F.max))
        ).collect()
    ]
    return _build_balanced_or(predicates or [F.lit(False)])


def find_volume_key_errors(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Count, per market, the batch's ticks that loading by volume key would drop or duplicate."""
    batch = materialize(batch)
    tick_keys = history.filter(build_batch_time_filter(batch, "timestamp")).select(
        *TICK_KEY
    )
    volume_keys = (
        history.filter(build_batch_time_filter(batch, "change_time"))
        .select(*VOLUME_KEY)
        .dropna()
    )
    for flag, keys in [("is_stored", tick_keys), ("is_held_back", volume_keys)]:
        batch = lookup_join(
            batch, keys.distinct().withColumn(flag, F.lit(True)), keys.columns, "left"
        )
    return batch.groupBy("market_id").agg(
        F.count("*").alias("ticks"),
        F.count("is_stored").alias("already_stored"),
        F.expr("count_if(is_held_back AND is_stored IS NULL) AS would_be_lost"),
        F.expr("count_if(is_stored AND is_held_back IS NULL) AS would_be_repeated"),
    )


def compare_with_feed(history: DataFrame, ticks: DataFrame) -> DataFrame:
    """Count, per market, the ticks that are intact, altered, missing, or stored but not in the feed.

    All stored rows of a tick match the feed if their min and max do. This allows partial
    aggregation before the shuffle, however many duplicates a tick has.
    """
    prices = F.struct(*PRICE_COLUMNS)
    stored = history.select(*TICK_KEY, prices.alias("stored"))
    feed_prices = prices.alias("sent")
    compared = (
        stored.unionByName(
            ticks.select(*TICK_KEY, feed_prices), allowMissingColumns=True
        )
        .groupBy(*TICK_KEY)
        .agg(
            F.count("stored").alias("copies"),
            F.expr("count(sent) > 0 AS was_sent"),
            F.expr("min(stored) = max(sent) AND max(stored) = max(sent) AS agrees"),
        )
    )
    return compared.groupBy("market_id").agg(
        F.count("*").alias("ticks"),
        F.expr("count_if(agrees) AS intact"),
        F.expr("count_if(NOT agrees) AS altered"),
        F.expr("count_if(copies = 0) AS missing"),
        F.expr("count_if(NOT was_sent) AS unsourced"),
        F.expr("sum(greatest(copies - 1, 0)) AS surplus_rows"),
    )


def count_rows_per_market(history: DataFrame) -> DataFrame:
    """Return a materialized snapshot of the row ``count`` per market."""
    return materialize(history.groupBy("market_id").count())


def compute_load_progress(
    ticks: DataFrame,
    history: DataFrame,
    previous_counts: DataFrame | None = None,
    *,
    added: DataFrame | None = None,
) -> DataFrame:
    """Count, per market, the ``ticks``, the rows ``added`` by a load and the ticks ``waiting``.

    Pass the :func:`count_rows_per_market` result for either the history before the load
    (``previous_counts``) or the appended rows (``added``). With ``added``, ``history`` only needs
    to contain every stored row for the given ticks. The two sides are unioned and grouped by the
    tick key to avoid the extra shuffle of a join.
    """
    if (previous_counts is None) == (added is None):
        raise ValueError("Pass the counts of either the earlier or the added rows.")
    stored_keys = history.select(*TICK_KEY).distinct()
    market_counts = (
        ticks.selectExpr(*TICK_KEY, "1 AS sent")
        .unionByName(stored_keys.selectExpr("*", "0 AS sent"))
        .groupBy(*TICK_KEY)
        .agg(F.sum("sent").alias("n"), F.expr("min(sent) = 0 AS is_stored"))
        .filter("n > 0")
        .groupBy("market_id")
        .agg(F.sum("n").alias("ticks"), F.expr("sum(if(is_stored, 0, n)) AS waiting"))
    )
    if added is None:
        counts = history.selectExpr("market_id", "1 AS n")
        counts = counts.union(previous_counts.selectExpr("market_id", "-count"))
        added = counts.groupBy("market_id").agg(F.sum("n").alias("count"))
    added_counts = added.withColumnRenamed("count", "added")
    joined = sort_merge_join(market_counts, added_counts, ["market_id"], "left").fillna(
        0, "added"
    )
    return joined.select("market_id", "ticks", "added", "waiting")

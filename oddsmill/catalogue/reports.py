"""Catalogue change history and liquidity reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddsmill.catalogue.entries import LIQUID_VOLUME_THRESHOLD
from oddsmill.functions.times import DAY_SECONDS, floor_to
from oddsmill.operators.joins import sort_merge_join
from oddsmill.operators.scans import so_far
from oddsmill.session import materialize
from oddsmill.sources.replies import newest, get_latest_per_market

VERSIONED_COLUMNS = ("market_start_time", "event_name", "competition_name", "in_play")

_DAY_KEY = ("day", "market_id")


def build_market_versions(entries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per market version and its validity period.

    A version is a run of consecutive lookups with identical attributes. Versions are first detected
    within each day, which bounds a window partition to one lookup per second of that day. A summary
    per market and day then provides version number offsets, so a version that spans midnight gets
    the same number on both days.
    """
    daily_versions = materialize(_compute_daily_versions(entries))
    market_window = Window.partitionBy("market_id").orderBy("day")
    continues_previous_day = (
        F.lag("closing").over(market_window).eqNullSafe(F.col("opening"))
    )
    daily_offsets = (
        daily_versions.groupBy(*_DAY_KEY)
        .agg(
            F.max("run").alias("runs"),
            F.min("valid_from").alias("first_lookup"),
            F.min_by("details", "run").alias("opening"),
            F.max_by("details", "run").alias("closing"),
        )
        .withColumn("new_versions", F.col("runs") - continues_previous_day.cast("int"))
        .select(
            *_DAY_KEY,
            (F.sum("new_versions").over(so_far(market_window)) - F.col("runs")).alias(
                "offset"
            ),
            F.lead("first_lookup").over(market_window).alias("next_day"),
        )
    )
    return (
        sort_merge_join(daily_versions, daily_offsets, _DAY_KEY)
        .groupBy(
            "market_id", (F.col("offset") + F.col("run")).alias("version"), "details"
        )
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by(F.coalesce("next_run", "next_day"), "day").alias("valid_to"),
            F.sum("lookups").alias("lookups"),
        )
        .select(
            "market_id", "version", "details.*", "valid_from", "valid_to", "lookups"
        )
    )


def _compute_daily_versions(entries: DataFrame) -> DataFrame:
    intraday_window = Window.partitionBy(*_DAY_KEY).orderBy("valid_from")
    return (
        entries.groupBy(F.col("fetched_at").alias("valid_from"), "market_id")
        .agg(newest(*VERSIONED_COLUMNS).alias("details"))
        .withColumn("day", floor_to(F.col("valid_from"), DAY_SECONDS))
        .withColumn(
            "starts",
            ~F.lag("details").over(intraday_window).eqNullSafe(F.col("details")),
        )
        .withColumn("run", F.count_if("starts").over(so_far(intraday_window)))
        .groupBy(*_DAY_KEY, "run", "details")
        .agg(F.min("valid_from").alias("valid_from"), F.count("*").alias("lookups"))
        .withColumn("next_run", F.lead("valid_from").over(intraday_window))
    )


def compute_liquidity_totals(entries: DataFrame) -> DataFrame:
    """Roll up market counts and matched volume by competition, by sport and overall.

    The ``scope`` column identifies each row's aggregation level.
    """
    rollup_cols = ("eventtype_name", "competition_name")
    markets = get_latest_per_market(entries, *rollup_cols, "total_matched")
    # A rollup of empty input has no grand total, so add an all-null row that no count includes.
    placeholder_row = entries.sparkSession.range(1, numPartitions=1).select()
    volume = F.col("total_matched")
    scope = (
        F.when(F.grouping("eventtype_name") == 1, "all")
        .when(F.grouping("competition_name") == 1, "sport")
        .otherwise("competition")
    )
    volume_desc_key = F.when(volume.isNotNull(), F.struct(-volume, "market_id"))
    totals = (
        markets.unionByName(placeholder_row, allowMissingColumns=True)
        .rollup(*rollup_cols)
        .agg(
            scope.alias("scope"),
            F.count("market_id").alias("markets"),
            F.count_if(volume > LIQUID_VOLUME_THRESHOLD).alias("liquid_markets"),
            F.sum(volume).alias("total_matched"),
            F.min_by("market_id", volume_desc_key).alias("top_market_id"),
        )
    )
    return totals.filter("markets > 0 OR scope = 'all'").select(
        "scope",
        *rollup_cols,
        "markets",
        "liquid_markets",
        "total_matched",
        "top_market_id",
    )

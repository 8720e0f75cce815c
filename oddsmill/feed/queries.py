"""Built-in feed queries over a data directory. Any tables are written to a temporary warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmill.catalogue.entries import parse_entries
from oddsmill.defaults import REPORT_TIME
from oddsmill.feed import audit, enrichment, logs, messages, quotes, ticks
from oddsmill.functions.times import SECOND_MS
from oddsmill.sources.inputs import Inputs
from oddsmill.sources.warehouse import Warehouse

TICKS_VIEW = "ticks"


def _load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.parse_messages(Inputs(spark, data_dir).feed_lines())


def _load_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_entries(Inputs(spark, data_dir).catalogue_replies())


def _load_landed_lines(warehouse: Warehouse, data_dir: str) -> DataFrame:
    warehouse.landed_feed.land(Inputs(warehouse.spark, data_dir).feed_lines())
    return warehouse.landed_feed.read()


def _build_warehouse_with_logs(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    logs.log_messages(
        _load_landed_lines(warehouse, data_dir),
        warehouse.image_log,
        warehouse.change_log,
    )
    return warehouse


def feed_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the feed, flatten it to ticks and register them as the temp view ``ticks``."""
    landed_lines = _load_landed_lines(Warehouse.scratch(spark), data_dir)
    ticks_df = ticks.to_ticks(messages.parse_messages(landed_lines))
    ticks_df.createOrReplaceTempView(TICKS_VIEW)
    return ticks_df


def load_message_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the feed, load it into the image and change logs and list the logged messages."""
    warehouse = _build_warehouse_with_logs(spark, data_dir)
    return logs.describe_logs(warehouse.image_log, warehouse.change_log)


def logged_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the image and change logs, register their tick views and return the ticks of both."""
    warehouse = _build_warehouse_with_logs(spark, data_dir)
    return spark.sql(
        "SELECT * FROM {published}", published=warehouse.publish_tick_views()
    )


def capture_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line counts, out-of-order messages and maximum delay per capture."""
    return audit.audit_captures(Inputs(spark, data_dir).feed_lines())


def capture_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods in which no capture was receiving the feed."""
    return audit.find_capture_gaps(Inputs(spark, data_dir).feed_lines())


def markets_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the table of markets that have ticks in the feed."""
    markets = ticks.get_markets_with_ticks(_load_messages(spark, data_dir))
    return Warehouse.scratch(spark).markets_seen.replace(markets)


def trim_ladders(spark: SparkSession, data_dir: str, depth: int = 1) -> DataFrame:
    """Store the feed truncated to the subscribed ladder depth and list the remaining entries."""
    with_counts = messages.with_truncated_counts(_load_messages(spark, data_dir), depth)
    stored = Warehouse.scratch(spark).slim_messages.replace(
        messages.slim_messages(with_counts, depth)
    )
    return messages.explode_ladder_entries(stored)


def runner_change_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field of every runner change, including those that no schema declares."""
    return messages.unpivot_runner_fields(Inputs(spark, data_dir).feed_lines())


def market_level_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate runner ticks to one row per market and message."""
    return ticks.to_market_ticks(_load_messages(spark, data_dir))


def export_sorted_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write snapshot and change ticks to two tables sorted by market, and return their union."""
    warehouse = Warehouse.scratch(spark)
    snapshots = warehouse.snapshot_ticks
    changes = warehouse.change_ticks
    ticks.export_in_market_order(_load_messages(spark, data_dir), snapshots, changes)
    snapshots_df = snapshots.read().select(F.lit("snapshot").alias("kind"), "*")
    return snapshots_df.unionByName(changes.read().withColumn("kind", F.lit("change")))


def odds_as_of(spark: SparkSession, data_dir: str, now: int = REPORT_TIME) -> DataFrame:
    """Reconstruct each runner's best prices as of ``now``, in epoch seconds."""
    return quotes.get_prices_asof(_load_messages(spark, data_dir), now * SECOND_MS)


def quote_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert sparse ticks to two-sided quotes by forward-filling each side."""
    return quotes.build_two_sided_quotes(_load_messages(spark, data_dir))


def subscribed_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter ticks to in-play match-odds markets in the three subscribed sports."""
    ticks_df = ticks.to_ticks(_load_messages(spark, data_dir))
    return enrichment.filter_subscribed_ticks(ticks_df, _load_entries(spark, data_dir))


def unmatched_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store ticks with no matching catalogue runner, with a reason, for a later load to retry."""
    deduplicated = ticks.deduplicate_changes(
        messages.explode_runner_changes(_load_messages(spark, data_dir))
    )
    unmatched = enrichment.find_unmatched_ticks(
        deduplicated, _load_entries(spark, data_dir)
    )
    return ticks.select_tick_columns(
        Warehouse.scratch(spark).unmatched_ticks.replace(unmatched), "reason"
    )


def ticks_with_known_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the volume and in-play flag as of each tick's timestamp, without look-ahead bias."""
    ticks_df = ticks.to_ticks(_load_messages(spark, data_dir))
    return enrichment.join_volume_asof(ticks_df, _load_entries(spark, data_dir))


def catalogue_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag between each market's first tick and its first catalogue lookup."""
    ticks_df = ticks.to_ticks(_load_messages(spark, data_dir))
    return enrichment.compute_catalogue_lag(ticks_df, _load_entries(spark, data_dir))

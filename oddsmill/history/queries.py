"""Predefined history queries. Queries that modify the history run on a scratch copy."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from oddsmill.catalogue.entries import parse_entries
from oddsmill.catalogue.runners import build_runner_table
from oddsmill.defaults import LOAD_TIME
from oddsmill.feed.messages import parse_messages
from oddsmill.feed.ticks import to_ticks
from oddsmill.history import audit, store, wide
from oddsmill.session import run_concurrently, materialize
from oddsmill.sources.inputs import Inputs
from oddsmill.sources.partitioned import DailyTable
from oddsmill.sources.warehouse import Warehouse

WIDE_VIEW = "odds_wide"


def _load_runners(inputs: Inputs, as_of: int = LOAD_TIME) -> DataFrame:
    return build_runner_table(parse_entries(inputs.catalogue_replies()), as_of)


def _build_wide_batch(inputs: Inputs, as_of: int) -> DataFrame:
    ticks = to_ticks(parse_messages(inputs.feed_lines()))
    return wide.build_wide_rows(
        ticks, wide.build_runner_index(_load_runners(inputs, as_of))
    )


def _copy_history(inputs: Inputs) -> DailyTable:
    history = Warehouse.scratch(inputs.spark).history
    store.import_history(history, inputs.odds_history())
    return history


def _copy_history_while_building(
    inputs: Inputs, build_fn: Callable[[], DataFrame]
) -> tuple[DailyTable, DataFrame]:
    """Copy the history and materialize the result of ``build_fn`` concurrently."""
    history, result_df = run_concurrently(
        inputs.spark, lambda: _copy_history(inputs), lambda: materialize(build_fn())
    )
    return history, result_df


def odds_wide(spark: SparkSession, data_dir: str, as_of: int = LOAD_TIME) -> DataFrame:
    """Build the wide odds table and register it as the temporary view ``odds_wide``."""
    wide_df = _build_wide_batch(Inputs(spark, data_dir), as_of)
    wide_df.createOrReplaceTempView(WIDE_VIEW)
    return wide_df


def append_odds_history(
    spark: SparkSession, data_dir: str, as_of: int = LOAD_TIME
) -> DataFrame:
    """Append wide rows with a new (market, volume, change time) key and return them."""
    inputs = Inputs(spark, data_dir)
    history, batch = _copy_history_while_building(
        inputs, lambda: _build_wide_batch(inputs, as_of)
    )
    return store.append_by_volume(history, batch).drop("change_date")


def merge_odds_history(
    spark: SparkSession, data_dir: str, as_of: int = LOAD_TIME
) -> DataFrame:
    """Insert the ticks that are not yet in the history and return them."""
    inputs = Inputs(spark, data_dir)
    history, batch = _copy_history_while_building(
        inputs, lambda: _build_wide_batch(inputs, as_of)
    )
    return store.merge_unseen(history, batch)


def compact_odds_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history by tick key, keeping the earliest-loaded row."""
    return store.compact(_copy_history(Inputs(spark, data_dir))).drop("change_date")


def backfill_history_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing market details from the catalogue and return the updated rows."""
    inputs = Inputs(spark, data_dir)
    history, runners = _copy_history_while_building(
        inputs, lambda: _load_runners(inputs)
    )
    return store.backfill(history, runners).drop("change_date")


def load_key_audit(
    spark: SparkSession, data_dir: str, as_of: int = LOAD_TIME
) -> DataFrame:
    """Count, per market, the ticks that appending by volume key would drop or duplicate."""
    inputs = Inputs(spark, data_dir)
    return audit.find_volume_key_errors(
        inputs.odds_history(), _build_wide_batch(inputs, as_of)
    )


def load_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily statistics of the latency from tick publication to first load."""
    return audit.compute_load_delays(Inputs(spark, data_dir).odds_history())


def history_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per market, the feed ticks that are intact, altered or missing in the history."""
    inputs = Inputs(spark, data_dir)
    ticks = to_ticks(parse_messages(inputs.feed_lines()))
    return audit.compare_with_feed(inputs.odds_history(), ticks)

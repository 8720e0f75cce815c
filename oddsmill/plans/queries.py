"""Predefined queries that run the end-to-end jobs against a scratch warehouse."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmill.catalogue import entries
from oddsmill.catalogue.runners import build_match_odds_runners
from oddsmill.defaults import LOAD_TIME, REPORT_TIME
from oddsmill.feed.ticks import to_ticks
from oddsmill.functions.times import SECOND_MS, wall_clock
from oddsmill.history.audit import compute_load_progress, count_rows_per_market
from oddsmill.history.store import import_history
from oddsmill.operators.joins import sort_merge_join, skew_join
from oddsmill.plans.depth import run_depth_report
from oddsmill.plans.load import OddsLoad, load_imports
from oddsmill.quality.checks import run_checks
from oddsmill.schemas import TICK_KEY
from oddsmill.session import run_concurrently, new_scratch_path, write_out
from oddsmill.sources.inputs import Inputs
from oddsmill.sources.landing import CATALOGUE, FEED, LandingZone
from oddsmill.sources.replies import record_failures
from oddsmill.sources.uploads import UploadedLines
from oddsmill.sources.warehouse import Warehouse
from oddsmill.streaming.ingest import WideStream
from oddsmill.streaming.replay import Replay, run_with_replays

_REPLY_IDS_PER_RUN = 10**9
_LOADED_DETAIL_COLUMNS = (
    "competition_name",
    "eventtype_name",
    "runner_name",
    "opendate",
    "total_matched",
    "change_time",
)


def _received_before(epoch_seconds: int) -> Column:
    return F.col("received_at") < wall_clock(
        F.lit(epoch_seconds * SECOND_MS), offset_hours=0
    )


def _import_uploads(inputs: Inputs) -> list[UploadedLines]:
    root = new_scratch_path(inputs.spark)
    uploads = inputs.capture_files()
    importers = [
        UploadedLines(inputs.spark, root, source) for source in (FEED, CATALOGUE)
    ]
    run_concurrently(
        inputs.spark,
        *(functools.partial(importer.add, uploads) for importer in importers),
    )
    return importers


def odds_load_run(
    spark: SparkSession, data_dir: str, as_of: int = LOAD_TIME
) -> DataFrame:
    """Run the load pipeline on top of the existing history and return the history table."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    feed = inputs.feed_lines()
    catalogue = inputs.catalogue_replies()
    OddsLoad(
        warehouse, feed, catalogue, as_of, earlier_history=inputs.odds_history()
    ).run()
    return warehouse.history.read().drop("change_date")


def import_capture_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import a collector's raw files as numbered feed lines and catalogue replies."""
    feed, catalogue = _import_uploads(Inputs(spark, data_dir))
    return feed.read().unionByName(catalogue.read())


def load_capture_files(
    spark: SparkSession, data_dir: str, as_of: int = LOAD_TIME
) -> DataFrame:
    """Run the load pipeline on a collector's raw files and flag the ticks loaded into the history."""
    warehouse = Warehouse.scratch(spark)
    load_imports(warehouse, *_import_uploads(Inputs(spark, data_dir)), as_of)
    loaded_df = warehouse.history.read().selectExpr(
        *TICK_KEY, "true AS loaded", *_LOADED_DETAIL_COLUMNS
    )
    ticks = to_ticks(warehouse.logged_messages())
    return skew_join(ticks, loaded_df, TICK_KEY, "left").fillna(False, "loaded")


def load_lookup_cycle(
    spark: SparkSession,
    data_dir: str,
    split_at: int = REPORT_TIME,
    as_of: int = LOAD_TIME,
) -> DataFrame:
    """Run three loads, replaying lookup requests between them, and report progress per market."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    latest_entries = entries.newest_entries(
        entries.parse_entries(inputs.catalogue_replies())
    )
    recorded_entries, _ = run_concurrently(
        spark,
        lambda: write_out(latest_entries),
        lambda: import_history(warehouse.history, inputs.odds_history()),
    )
    is_before_split = _received_before(split_at)
    reports = []
    for run_number, feed_filter in enumerate(
        [is_before_split, ~is_before_split, F.lit(False)], start=1
    ):
        requests = warehouse.lookup_requests.read()
        replies = entries.replay_lookup_requests(
            requests, recorded_entries, run_number * _REPLY_IDS_PER_RUN
        )
        pipeline = OddsLoad(
            warehouse,
            inputs.feed_lines().filter(feed_filter),
            write_out(replies),
            as_of,
        )
        added_counts = count_rows_per_market(pipeline.run())
        messages = warehouse.logged_messages()
        pruned_history = warehouse.history.near(
            messages.selectExpr("pt AS timestamp"), "timestamp"
        )
        requested_markets = entries.extract_requested_markets(
            warehouse.lookup_requests.read()
        ).drop("slot")
        progress = compute_load_progress(
            to_ticks(messages), pruned_history, added=added_counts
        )
        report = sort_merge_join(requested_markets, progress, ["market_id"]).selectExpr(
            f"{run_number} AS run", "*"
        )
        reports.append(write_out(report))
    return functools.reduce(DataFrame.unionByName, reports)


def shared_history_run(
    spark: SparkSession,
    data_dir: str,
    split_at: int = REPORT_TIME,
    as_of: int = LOAD_TIME,
) -> DataFrame:
    """Load one history table by batch and then by streaming, running quality checks after each."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    feed = inputs.feed_lines()
    catalogue = inputs.catalogue_replies()
    warehouse.quality_checkpoints.append(inputs.quality_checkpoints())

    def run_quality_checks(stage: str) -> DataFrame:
        history = warehouse.history.read()
        history.createOrReplaceTempView("odds_history")
        odds_df = history.drop("change_date")
        report = run_checks(odds_df, warehouse.quality_checkpoints, is_stored=True)
        return report.select(F.lit(stage).alias("stage"), "*")

    def load_runners() -> DataFrame:
        return build_match_odds_runners(warehouse.newest_entries.read(), as_of)

    batch_feed = feed.filter(_received_before(split_at))
    OddsLoad(
        warehouse, batch_feed, catalogue, as_of, earlier_history=inputs.odds_history()
    ).run()
    batch_report = run_quality_checks("batch")
    stream = WideStream(
        spark, f"{warehouse.root}/streams/odds-wide", load_runners, warehouse.history
    )
    run_with_replays(stream, Replay(feed, "line_id"))
    return batch_report.unionByName(run_quality_checks("stream"))


def land_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land feed messages and catalogue replies as plain JSON lines and read them all back."""
    inputs = Inputs(spark, data_dir)
    root = new_scratch_path(spark)
    feed_zone = LandingZone(spark, root, FEED, bare=True)
    catalogue_zone = LandingZone(spark, root, CATALOGUE, bare=True)
    run_concurrently(
        spark,
        lambda: feed_zone.land(inputs.feed_lines()),
        lambda: catalogue_zone.land(inputs.catalogue_replies()),
    )
    feed_df = feed_zone.read().select(F.lit(FEED.folder).alias("folder"), "body")
    return feed_df.unionByName(
        catalogue_zone.read().withColumn("folder", F.lit(CATALOGUE.folder))
    )


def depth_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the home runner's back and lay depth in every liquid scheduled market."""
    return run_depth_report(Inputs(spark, data_dir), Warehouse.scratch(spark))


def response_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect every failed sport, catalogue and book lookup in one error table."""
    inputs = Inputs(spark, data_dir)
    return record_failures(
        Warehouse.scratch(spark).failed_replies,
        sport=inputs.sport_replies(),
        catalogue=inputs.catalogue_replies(),
        book=inputs.book_replies(),
    ).drop("body")

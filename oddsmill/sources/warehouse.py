"""Locations, schemas and partitioning of the warehouse tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from oddsmill import schemas
from oddsmill.feed.logs import get_ticks_by_log
from oddsmill.feed.ticks import to_ticks
from oddsmill.history.waiting import PendingTickStore
from oddsmill.session import new_scratch_path
from oddsmill.sources.landing import CATALOGUE, FEED, LandingZone
from oddsmill.sources.partitioned import (
    AppendTable,
    DailyTable,
    id_partition_expr,
    day_partition_expr,
)
from oddsmill.sources.tables import WriteAttemptLog, Table

_IMAGE_PARTITIONING = {
    "day": day_partition_expr("pt"),
    "captures": id_partition_expr("capture_id", 10**4),
}
_CHANGE_PARTITIONING = {"day": day_partition_expr("pt")}
_SORTED_TICKS_SCHEMA = f"position bigint, {schemas.TICKS}"
_UNMATCHED_TICKS_SCHEMA = f"{schemas.TICK_ENTRIES}, reason string"
_FAILED_REPLIES_SCHEMA = """
    source string, response_id bigint, fetched_at bigint, reason string,
    error_code bigint, error_message string, body string
"""
_SLIM_MESSAGES_SCHEMA = (
    f"line_id bigint, {schemas.MESSAGE}, cut array<array<struct<back int, lay int>>>"
)
_LOOKUP_REQUESTS_SCHEMA = """
    batch bigint, maxResults int,
    filter struct<marketIds array<string>, marketTypeCodes array<string>>
"""
_VALIDATION_FLAGS_SCHEMA = "has_null boolean, bad_market_id boolean, bad_epoch boolean"
_COVERAGE_SCHEMA = (
    "load_date date, row_count bigint, markets binary, competitors binary, ticks binary"
)


def history_table(spark: SparkSession, path: str) -> DailyTable:
    """Return the wide odds history table at ``path``, partitioned by day and change date."""
    partitioning = {
        "day": day_partition_expr("timestamp"),
        "change_date": "change_date",
    }
    return DailyTable(
        spark, path, f"{schemas.ODDS_HISTORY}, change_date date", partitioning
    )


class Warehouse:
    """The landing zones and tables under one root directory on shared storage."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.tables: dict[str, Table | AppendTable | PendingTickStore] = {}

        def register_table(factory: Callable, name: str, *args: object):
            self.tables[name] = factory(spark, f"{root}/{name}", *args)
            return self.tables[name]

        self.landed_feed = LandingZone(spark, f"{root}/landing", FEED)
        self.landed_catalogue = LandingZone(spark, f"{root}/landing", CATALOGUE)

        self.image_log = register_table(
            AppendTable, "image_log", schemas.LOGGED_MESSAGES, _IMAGE_PARTITIONING
        )
        self.change_log = register_table(
            AppendTable, "change_log", schemas.LOGGED_MESSAGES, _CHANGE_PARTITIONING
        )
        self.slim_messages = register_table(
            Table, "slim_messages", _SLIM_MESSAGES_SCHEMA
        )
        self.snapshot_ticks = register_table(
            Table, "sorted_snapshot_ticks", _SORTED_TICKS_SCHEMA
        )
        self.change_ticks = register_table(
            Table, "sorted_change_ticks", _SORTED_TICKS_SCHEMA
        )
        self.markets_seen = register_table(Table, "markets_seen", "market_id string")

        self.lookup_requests = register_table(
            Table, "lookup_requests", _LOOKUP_REQUESTS_SCHEMA, "json"
        )
        self.newest_entries = register_table(
            Table, "newest_entries", schemas.LATEST_ENTRIES
        )
        self.seen_catalogue = register_table(
            Table, "seen_catalogue", schemas.REPLIES, "json"
        )
        self.market_runners = register_table(
            Table, "market_runners", schemas.MARKET_RUNNERS
        )
        self.failed_replies = register_table(
            AppendTable, "failed_replies", _FAILED_REPLIES_SCHEMA
        )

        self.history = register_table(history_table, "odds_history")
        self.waiting_ticks = register_table(PendingTickStore, "waiting_ticks")
        self.unmatched_ticks = register_table(
            Table, "unmatched_ticks", _UNMATCHED_TICKS_SCHEMA
        )

        self.valid_history = register_table(
            Table, "valid_history", schemas.ODDS_HISTORY
        )
        self.faulty_history = register_table(
            Table,
            "faulty_history",
            f"{schemas.ODDS_HISTORY}, {_VALIDATION_FLAGS_SCHEMA}",
        )
        self.daily_coverage = register_table(Table, "daily_coverage", _COVERAGE_SCHEMA)
        self.quality_checkpoints = register_table(
            AppendTable, "quality_checkpoints", schemas.QUALITY_CHECKPOINTS
        )

    def progress(self, step: str) -> WriteAttemptLog:
        """Return the progress log for a step whose output has no high-water mark of its own."""
        return WriteAttemptLog(self.spark, f"{self.root}/progress/{step}")

    def logged_messages(self) -> DataFrame:
        """Return the union of the image log and the change log."""
        return self.image_log.read().unionByName(self.change_log.read())

    def publish_views(self) -> None:
        """Register temporary views for the current contents of every table and the logged ticks."""
        for name, table in self.tables.items():
            table.read().createOrReplaceTempView(name)
        self.publish_tick_views()

    def publish_tick_views(self) -> DataFrame:
        """Register temporary views of all ticks loaded so far, read directly from the logs.

        ``ticks`` is deduplicated across both logs. ``logged_ticks``, which is returned, labels each
        tick with its source log; ``snapshot_ticks`` and ``change_ticks`` filter it to one log each.
        """
        ticks_by_log = get_ticks_by_log(self.image_log, self.change_log)
        views = {
            "ticks": to_ticks(self.logged_messages()),
            "logged_ticks": ticks_by_log,
            "snapshot_ticks": ticks_by_log.filter("log_name = 'image'").drop(
                "log_name"
            ),
            "change_ticks": ticks_by_log.filter("log_name = 'change'").drop("log_name"),
        }
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return ticks_by_log

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse under the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark))

"""Incremental pipeline that loads captured feed and catalogue replies into the odds history.

Stages are idempotent and exchange data only through the warehouse, so an interrupted run can be
restarted. Each stage reads only the batches above its table's high-water mark and writes nothing
if there are none. Only tables with one row per market or runner are ever overwritten.
"""

from __future__ import annotations

import dataclasses
import logging
from collections.abc import Callable
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmill.catalogue.entries import (
    lookup_requests,
    assign_lookup_slots,
    newest_entries,
    parse_entries,
)
from oddsmill.catalogue.runners import build_match_odds_runners
from oddsmill.feed.logs import log_messages
from oddsmill.feed.messages import parse_messages
from oddsmill.feed.ticks import deduplicate_changes, saved_changes
from oddsmill.functions.times import SECOND_MS, utc_millis
from oddsmill.history.store import import_history
from oddsmill.history.waiting import get_distinct_runner_days
from oddsmill.operators.joins import sort_merge_join, skew_join
from oddsmill.session import run_concurrently, materialize
from oddsmill.sources.tables import NO_HIGH_WATER_MARK
from oddsmill.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


class StageFailed(RuntimeError):
    """Raised when a stage fails. Subsequent stages are not run."""

    def __init__(self, stage: str) -> None:
        super().__init__(f"The load stopped in stage {stage}; run it again to resume.")
        self.stage = stage


class _Ticks(NamedTuple):
    """Parsed ticks, including duplicates, and their much smaller set of distinct runner-days."""

    changes: DataFrame
    named: DataFrame


@dataclasses.dataclass(frozen=True)
class OddsLoad:
    """A single run of the load pipeline. Inputs may overlap those of previous runs.

    ``earlier_history`` holds wide-format rows used to seed the history table if it is empty.
    """

    warehouse: Warehouse
    feed_lines: DataFrame
    catalogue_replies: DataFrame
    as_of: int
    earlier_history: DataFrame | None = None
    _ticks: dict[tuple[int, int], _Ticks] = dataclasses.field(
        default_factory=dict, init=False
    )

    @property
    def stages(self) -> list[Callable[[], DataFrame | None]]:
        """The stages in execution order."""
        return [
            self.land_captures,
            self.update_markets,
            self.rebuild_runners,
            self.store_results,
        ]

    def run(self) -> DataFrame:
        """Run all stages in order, raising :class:`StageFailed` on the first failure.

        Returns the last stage's result: the rows that this run appended to the history.
        """
        for stage in self.stages:
            logger.info("Running %s", stage.__name__)
            try:
                result = stage()
            except Exception as error:
                raise StageFailed(stage.__name__) from error
        return result

    def land_captures(self) -> None:
        """Write new documents as JSON files and quarantine the malformed ones."""
        run_concurrently(
            self.warehouse.spark,
            lambda: self.warehouse.landed_feed.land(self.feed_lines),
            lambda: self.warehouse.landed_catalogue.land(self.catalogue_replies),
        )

    def update_markets(self) -> None:
        """Update the seen markets and latest catalogue entries, and seed the history if needed."""
        steps = self._list_markets, self._update_entries, self._start_history
        run_concurrently(self.warehouse.spark, *steps)

    def rebuild_runners(self) -> None:
        """Overwrite the runner table with the runners of all seen match-odds markets."""
        warehouse = self.warehouse
        seen_table = warehouse.markets_seen
        latest_table = warehouse.newest_entries
        # Both high-water marks are monotonic, so their sum changes exactly when either one does.
        if (
            combined_mark := seen_table.mark + latest_table.mark + 1
        ) > warehouse.market_runners.mark:
            seen_entries = sort_merge_join(
                latest_table.read(), seen_table.read(), ["market_id"], "left_semi"
            )
            warehouse.market_runners.replace(
                build_match_odds_runners(seen_entries, self.as_of), combined_mark
            )

    def store_results(self) -> DataFrame:
        """Append to the history and message logs, and request lookups for the seen markets.

        Returns the rows appended to the history.
        """
        steps = self._extend_history, self._log_messages, self._request_lookups
        appended_df, _, _ = run_concurrently(self.warehouse.spark, *steps)
        return appended_df

    def _extend_history(self) -> DataFrame:
        """Load new and pending ticks that match a known runner; unmatched ticks remain pending."""
        warehouse = self.warehouse
        ticks = self._ticks_after(warehouse.waiting_ticks.mark)
        return warehouse.waiting_ticks.load_or_hold(
            ticks.changes,
            _fold,
            warehouse.market_runners.read().withColumn(
                "as_of", F.lit(self.as_of).cast("bigint")
            ),
            warehouse.history,
            warehouse.landed_feed.mark,
            ticks.named,
        )

    def _log_messages(self) -> None:
        warehouse = self.warehouse
        progress = self.warehouse.progress("logged_messages")
        logged_mark = progress.latest()[1]
        landed_mark = warehouse.landed_feed.mark
        if landed_mark > logged_mark:
            log_messages(
                warehouse.landed_feed.read(after=logged_mark),
                warehouse.image_log,
                warehouse.change_log,
            )
            progress.note(landed_mark)

    def _list_markets(self) -> None:
        warehouse = self.warehouse
        progress = self.warehouse.progress("listed_markets")
        seen_table = warehouse.markets_seen
        listed_mark = progress.latest()[1]
        landed_mark = warehouse.landed_feed.mark
        if landed_mark > listed_mark:
            known_markets = seen_table.read()
            runner_days = self._ticks_after(listed_mark).named
            new_markets = skew_join(
                runner_days.select("market_id").distinct(),
                known_markets,
                ["market_id"],
                "left_anti",
            )
            if seen_table.mark == NO_HIGH_WATER_MARK or not new_markets.isEmpty():
                seen_table.replace(known_markets.unionByName(new_markets), landed_mark)
            progress.note(landed_mark)

    def _request_lookups(self) -> None:
        """Request lookups for all seen markets, including known ones: volumes and start times change."""
        seen_table = self.warehouse.markets_seen
        requests_table = self.warehouse.lookup_requests
        if seen_table.mark > requests_table.mark:
            requests_table.replace(
                lookup_requests(assign_lookup_slots(seen_table.read())), seen_table.mark
            )

    def _update_entries(self) -> None:
        landing_zone = self.warehouse.landed_catalogue
        latest_table = self.warehouse.newest_entries
        if landing_zone.mark > latest_table.mark:
            entries = parse_entries(landing_zone.read(after=latest_table.mark))
            latest_table.replace(
                newest_entries(entries, latest_table.read()), landing_zone.mark
            )

    def _start_history(self) -> None:
        if self.earlier_history is not None and not self.warehouse.history.days():
            import_history(self.warehouse.history, self.earlier_history)

    def _ticks_after(self, high_water_mark: int) -> _Ticks:
        """Return the parsed ticks landed after a high-water mark, memoized across stages."""
        landing_zone = self.warehouse.landed_feed
        batch_range = high_water_mark, landing_zone.mark
        if batch_range not in self._ticks:
            changes = saved_changes(
                parse_messages(landing_zone.read(after=high_water_mark))
            )
            self._ticks[batch_range] = _Ticks(
                changes, materialize(get_distinct_runner_days(changes))
            )
        return self._ticks[batch_range]


def _fold(changes: DataFrame) -> DataFrame:
    return deduplicate_changes(changes, "line_id")


class ImportedLines(Protocol):
    """A source of raw capture file lines, imported in numbered batches."""

    @property
    def mark(self) -> int:
        """The high-water mark, i.e. the latest batch number."""

    def as_feed_lines(self, after: int) -> DataFrame:
        """Return the lines from batches numbered above ``after``."""


def lines_to_replies(lines: DataFrame) -> DataFrame:
    """Convert imported lines to lookup replies, using the file write time as ``fetched_at``."""
    fetched_at = F.floor(utc_millis(F.col("received_at")) / SECOND_MS).alias(
        "fetched_at"
    )
    return lines.select(F.col("line_id").alias("response_id"), fetched_at, "body")


def load_imports(
    warehouse: Warehouse,
    feed: ImportedLines,
    catalogue: ImportedLines,
    as_of: int,
    earlier_history: DataFrame | None = None,
) -> None:
    """Run the pipeline incrementally on the lines imported since the last successful load."""
    sources = {"loaded_feed_files": feed, "loaded_catalogue_files": catalogue}
    high_water_marks = {name: warehouse.progress(name).latest()[1] for name in sources}
    feed_lines, catalogue_lines = (
        source.as_feed_lines(high_water_marks[name]) for name, source in sources.items()
    )
    OddsLoad(
        warehouse, feed_lines, lines_to_replies(catalogue_lines), as_of, earlier_history
    ).run()
    for name, source in sources.items():
        if source.mark > high_water_marks[name]:
            warehouse.progress(name).note(source.mark)

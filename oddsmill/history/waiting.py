"""Buffering of ticks whose runner is not yet in the catalogue."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from oddsmill import schemas
from oddsmill.feed.ticks import select_tick_columns, deduplicate_changes
from oddsmill.history.store import merge_unseen
from oddsmill.history.wide import (
    find_pending_ticks,
    build_runner_index,
    build_wide_rows,
)
from oddsmill.operators.joins import (
    lookup_join,
    semi_join,
    materialize_with_size,
    skew_join,
)
from oddsmill.schemas import RUNNER_KEY, TICK_KEY
from oddsmill.session import materialize
from oddsmill.sources.partitioned import (
    AppendTable,
    DailyTable,
    BatchStats,
    day_partition_expr,
    collect_partition_values,
)
from oddsmill.sources.tables import NO_HIGH_WATER_MARK, Table

_DAY = day_partition_expr("timestamp")


def get_distinct_runner_days(ticks: DataFrame) -> DataFrame:
    """Return the distinct combinations of runner key and ``day`` in the ticks."""
    return ticks.selectExpr(*RUNNER_KEY, f"{_DAY} AS day").distinct()


class PendingTickStore:
    """Stores pending ticks (``held``) and the runners they are waiting for (``awaited``).

    ``held`` is append-only and partitioned by day; only ``awaited`` is ever rewritten. Buffered
    ticks are reprocessed only when a pending runner becomes known. They are stored as received
    and deduplicated on read.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        schema = f"line_id bigint, {schemas.TICK_ENTRIES}"
        self.held = AppendTable(spark, f"{path}/held", schema, {"day": _DAY})
        self.awaited = Table(
            spark, f"{path}/runners", "market_id string, id string, day string"
        )

    @property
    def mark(self) -> int:
        """The high-water mark: the number of the last processed batch."""
        return self.awaited.mark

    def read(self) -> DataFrame:
        """Return the deduplicated ticks whose runner is still pending."""
        buffered_df = self.held.read().selectExpr("*", f"{_DAY} AS day")
        pending_df = skew_join(
            buffered_df, self.awaited.read(), [*RUNNER_KEY, "day"], "left_semi"
        )
        return deduplicate_changes(pending_df)

    def load_or_hold(
        self,
        ticks: DataFrame,
        deduplicate: Callable[[DataFrame], DataFrame],
        runners: DataFrame,
        history: DailyTable,
        mark: int,
        runner_days: DataFrame | None = None,
    ) -> DataFrame:
        """Merge new and buffered ticks of known ``runners`` into ``history`` and buffer the rest.

        ``ticks`` is read several times, so materialize it first. It may contain duplicates, which
        ``deduplicate`` reduces to one row per tick. Pass the :func:`get_distinct_runner_days`
        result as ``runner_days`` if it is already available.

        The pending runners and the high-water mark are committed last, so an interrupted run
        replays the same ticks and the merge skips those already loaded. Nothing is written if
        there is no new batch and no runner was resolved. Returns the appended rows as read from
        the table.
        """
        appended = history.read(day=[])
        last_mark, pending_runners, runner_index = (
            self.mark,
            self.awaited.read(),
            build_runner_index(runners),
        )
        resolved_runners, candidates = (
            lookup_join(pending_runners, runner_index, RUNNER_KEY, "left_semi"),
            ticks,
        )
        if (
            days := last_mark != NO_HIGH_WATER_MARK
            and collect_partition_values(resolved_runners, "day")[0]
        ):
            candidates = ticks.unionByName(self._released(resolved_runners, days))
        elif mark <= last_mark:
            return appended

        def merge_ticks() -> None:
            nonlocal appended
            # One range shuffle on time co-locates a tick's duplicates and clusters rows by day.
            deduped_df = deduplicate(candidates.repartitionByRange(*TICK_KEY))
            wide_df = build_wide_rows(select_tick_columns(deduped_df), runner_index)
            batch, stats = BatchStats.on_writing(
                wide_df, "timestamp", history.partitions["day"]
            )
            appended = merge_unseen(history, batch, stats)

        def buffer_ticks() -> None:
            self.held.append(semi_join(ticks, newly_pending, RUNNER_KEY))

        newly_pending = materialize(
            find_pending_ticks(
                get_distinct_runner_days(ticks) if runner_days is None else runner_days,
                runner_index,
            )
        )
        still_pending = lookup_join(
            pending_runners, runner_index, RUNNER_KEY, "left_anti"
        )
        writes = [buffer_ticks, merge_ticks] if runner_index.size else [buffer_ticks]
        self.awaited.replace(
            still_pending.unionByName(newly_pending).distinct(), mark, alongside=writes
        )
        return appended

    def _released(self, resolved_runners: DataFrame, days: list[str]) -> DataFrame:
        """Read the buffered ticks of ``resolved_runners``, or all of ``days`` to avoid a shuffle.

        Extra ticks are harmless: either their runner is still unknown or they are already stored.
        """
        buffered_df = self.held.read(day=days)
        runner_keys = materialize_with_size(
            resolved_runners.select(*RUNNER_KEY).distinct()
        )
        return (
            lookup_join(buffered_df, runner_keys, RUNNER_KEY, "left_semi")
            if runner_keys.is_small
            else buffered_df
        )

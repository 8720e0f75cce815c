"""Streaming jobs that ingest the feed into ticks, message logs and the wide table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmill import schemas
from oddsmill.feed.messages import parse_lines, parse_messages, explode_runner_changes
from oddsmill.feed.ticks import select_tick_columns, saved_changes
from oddsmill.history.waiting import PendingTickStore
from oddsmill.operators.joins import find_first_unseen, lookup_join
from oddsmill.session import materialize
from oddsmill.sources.partitioned import DailyTable
from oddsmill.sources.warehouse import history_table
from oddsmill.streaming.job import ForeachBatchJob, FileSinkJob

_LOG_SCHEMA = """
    line_id bigint, capture_id bigint, token string, pt bigint, markets int, body string,
    kind string
"""


def _parse_log_rows(lines: DataFrame) -> DataFrame:
    return parse_messages(lines, schemas.MESSAGE_HEADER).selectExpr(
        "line_id",
        "capture_id",
        "token",
        "pt",
        "array_size(mc) AS markets",
        "body",
        "kind",
    )


class TickStream(FileSinkJob):
    """Appends every runner change as a tick and quarantines malformed lines.

    Both outputs are partitions of one sink, so they are parsed once and committed together.
    """

    schema = f"line_id bigint, {schemas.TICKS}, body string, kind string"

    def rows(self, lines: DataFrame) -> DataFrame:
        parsed = parse_lines(lines)
        is_malformed = F.col("kind") == "malformed"
        placeholder_change = F.from_json(
            F.lit('[{"rc": [{}]}]'), parsed.schema["mc"].dataType
        )
        classified = parsed.withColumns(
            {
                "mc": F.when(is_malformed, placeholder_change).otherwise(F.col("mc")),
                "body": F.when(is_malformed, F.col("body")),
                "kind": F.when(is_malformed, "malformed").otherwise("tick"),
            }
        )
        return select_tick_columns(
            explode_runner_changes(classified, "body", "kind"),
            "line_id",
            "body",
            "kind",
        )

    def result(self) -> DataFrame:
        return super().result().filter("kind = 'tick'").drop("body", "kind")

    def quarantined(self) -> DataFrame:
        """Return the id and body of every malformed line."""
        return super().result().filter("kind = 'malformed'").select("line_id", "body")


class MessageLog(FileSinkJob):
    """Logs every message in full, exactly once, as an image or a change."""

    schema = _LOG_SCHEMA

    def rows(self, lines: DataFrame) -> DataFrame:
        return _parse_log_rows(lines)


class DistinctMessages(ForeachBatchJob):
    """Logs the first occurrence of each message and drops duplicates, however late they arrive.

    The deduplication key is the token and publish time. Each batch is checked against only the
    log's day partitions that it touches, whereas a state store would retain every message forever.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.log = self.table("log", _LOG_SCHEMA, "pt")

    def process(self, lines: DataFrame, batch_id: int) -> None:
        # Fall back to line_id when the token or publish time is null, so such messages stay unique.
        fallback_key = F.expr(
            "if(token IS NULL OR pt IS NULL, line_id, NULL) AS own_line"
        )
        messages = _parse_log_rows(lines)
        message_keys = materialize(
            messages.select("line_id", "pt", "token", fallback_key)
        )
        logged = self.log.near(message_keys, "pt").select("*", fallback_key)
        first_occurrences = find_first_unseen(
            message_keys, logged, ["pt", "token", "own_line"], "line_id"
        )
        self.log.append(
            lookup_join(messages, first_occurrences, ["line_id"], "left_semi"),
            gather=True,
        )

    def result(self) -> DataFrame:
        return self.log.read()


def _drop_replayed_ticks(changes: DataFrame) -> DataFrame:
    """Deduplicate ticks, taking back and lay from the first line since later lines are replays."""
    negated_line_id = -F.col("line_id")
    side_aggs = (
        F.max_by(side, F.struct(negated_line_id, side)).alias(side)
        for side in ("back", "lay")
    )
    return changes.groupBy(*schemas.TICK_KEY).agg(
        *side_aggs, F.min("line_id").alias("line_id")
    )


class WideStream(ForeachBatchJob):
    """Updates a wide table, buffering ticks until their runner appears in ``runners()``.

    ``runners`` is called for every batch, so it can read a table that another job refreshes. Pass
    a warehouse's ``history`` to share it with the batch load; each skips ticks the other wrote.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        runners: Callable[[], DataFrame],
        history: DailyTable | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self.runners = runners
        self.history = history or history_table(spark, f"{folder}/odds_wide")
        self.waiting = PendingTickStore(spark, f"{folder}/waiting_ticks")

    def process(self, lines: DataFrame, batch_id: int) -> None:
        """Write one batch, together with any pending ticks that now match a runner."""
        ticks = saved_changes(parse_messages(lines))
        self.waiting.load_or_hold(
            ticks, _drop_replayed_ticks, self.runners(), self.history, batch_id
        )

    def result(self) -> DataFrame:
        return self.history.read().drop("change_date")

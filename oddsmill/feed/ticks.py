"""Build ticks: the best back and lay offer for one runner in one message.

A null side was absent from the message, and a zero amount means the offer was withdrawn. Values are
not forward-filled here; see :mod:`oddsmill.feed.quotes` for that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmill.feed.messages import explode_market_changes, explode_runner_changes
from oddsmill.functions.ladders import entry_amount, entry_odds
from oddsmill.operators.ordering import add_row_numbers
from oddsmill.schemas import TICK_KEY
from oddsmill.session import COMPACT_CODEC, run_concurrently, materialize, write_out
from oddsmill.sources.tables import Table

_EXPORT_ORDER = ("market_id", "timestamp", "image", "id")


def saved_changes(messages: DataFrame) -> DataFrame:
    """Write runner changes to disk, duplicates included, so message bodies are parsed only once."""
    return write_out(
        explode_runner_changes(messages).drop("is_image"), codec=COMPACT_CODEC
    )


def deduplicate_changes(changes: DataFrame, *flag_cols: str) -> DataFrame:
    """Deduplicate replayed messages and repeated runners to one row per tick.

    Each side keeps its maximum entry, so the result does not depend on arrival order.
    Each of ``flag_cols`` is true if it is true for any of the duplicates.
    """
    return changes.groupBy(*TICK_KEY).agg(
        *(F.max(c).alias(c) for c in ("back", "lay", *flag_cols))
    )


def select_tick_columns(changes: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten ``back`` and ``lay`` entries into the tick columns, followed by ``extra_cols``."""
    back, lay = F.col("back"), F.col("lay")
    return changes.select(
        "market_id",
        "image",
        "timestamp",
        "id",
        entry_odds(back).alias("batb_odds"),
        entry_amount(back).alias("batb_amount"),
        entry_odds(lay).alias("batl_odds"),
        entry_amount(lay).alias("batl_amount"),
        *extra_cols,
    )


def to_ticks(messages: DataFrame) -> DataFrame:
    """Flatten messages to one row per market, clock token, publish time and runner."""
    return select_tick_columns(deduplicate_changes(explode_runner_changes(messages)))


def to_market_ticks(messages: DataFrame) -> DataFrame:
    """Aggregate runner ticks to one row per market and message.

    The maximum ID, back and lay are taken independently, so a row can mix values from different
    runners. Use this for comparison with tables built the same way; rows with ``runners`` above 1
    may be affected.
    """
    market_ticks = (
        deduplicate_changes(explode_runner_changes(messages))
        .groupBy("timestamp", "market_id", "image")
        .agg(
            *(F.max(c).alias(c) for c in ("id", "back", "lay")),
            F.count("id").alias("runners"),
        )
    )
    return select_tick_columns(market_ticks, "runners")


def get_markets_with_ticks(messages: DataFrame) -> DataFrame:
    """Return the distinct ``market_id`` values that have ticks, without building the ticks."""
    return (
        explode_market_changes(messages)
        .filter("array_size(rc) > 0")
        .select("market_id")
        .distinct()
    )


def export_in_market_order(
    messages: DataFrame, snapshots: Table, changes: Table
) -> None:
    """Overwrite ``snapshots`` and ``changes`` with sorted, row-numbered image and change ticks."""
    deduplicated = deduplicate_changes(explode_runner_changes(messages), "is_image")
    ticks = materialize(select_tick_columns(deduplicated, "is_image"))

    def export(table: Table, condition: str) -> None:
        table.replace(
            add_row_numbers(ticks.filter(condition), _EXPORT_ORDER, "position")
        )

    run_concurrently(
        messages.sparkSession,
        lambda: export(snapshots, "is_image"),
        lambda: export(changes, "NOT is_image"),
    )

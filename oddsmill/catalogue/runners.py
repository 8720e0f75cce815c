"""Build and upsert the runner table (one row per market and runner) and related views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmill.catalogue.entries import is_match_odds, flatten_entry_details
from oddsmill.functions.times import iso_seconds
from oddsmill.operators.joins import sort_merge_join
from oddsmill.sources.replies import get_latest_per_market
from oddsmill.sources.tables import Table

# Delimiters for the concatenated runner names and ids.
NAME_SEPARATOR = "-verse-"
ID_SEPARATOR = "-"

_MERGE_KEY = ["mkt_id", "selection_id"]


def _deduplicate_runners() -> Column:
    """Return an entry's runners as (trimmed name, id) structs, keeping the first for each id."""
    runners = F.col("runners")

    def is_first_occurrence(runner: Column, index: Column) -> Column:
        return (
            F.array_position(runners["selectionId"], runner["selectionId"]) == index + 1
        )

    return F.transform(
        F.filter(runners, is_first_occurrence),
        lambda runner: F.struct(
            F.trim(runner["runnerName"]).alias("runner_name"),
            runner["selectionId"].alias("selection_id"),
        ),
    )


def build_runner_table(entries: DataFrame, as_of: int) -> DataFrame:
    """Return the runners from each market's latest entry, with ``as_of`` as the load time."""
    latest_entries = get_latest_per_market(
        entries,
        "competition_name",
        "open_date",
        "eventtype_name",
        "total_matched",
        "runners",
    )
    return _build_runner_rows(latest_entries, as_of)


def _build_runner_rows(latest_entries: DataFrame, as_of: int) -> DataFrame:
    return latest_entries.withColumn(
        "opendate", iso_seconds(F.col("open_date"))
    ).select(
        "competition_name",
        F.lit(as_of).cast("bigint").alias("as_of"),
        "opendate",
        "eventtype_name",
        F.col("market_id").alias("mkt_id"),
        F.inline(_deduplicate_runners()),
        "total_matched",
    )


def build_match_odds_runners(latest_entries: DataFrame, as_of: int) -> DataFrame:
    """Build the runner table for match-odds markets, given each market's latest entry."""
    return _build_runner_rows(
        flatten_entry_details(latest_entries).filter(is_match_odds()), as_of
    )


def upsert_runners(table: Table, updates: DataFrame) -> DataFrame:
    """Upsert runners into ``table`` and return its contents with an ``action`` column.

    The action is ``inserted`` for new rows, ``updated`` if any column but the load time changed,
    and ``kept`` otherwise. Runners are never deleted, because stored ticks still reference them.
    """
    existing = table.read()
    value_cols = [name for name in existing.columns if name not in _MERGE_KEY]
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "inserted")
        .when(old.dropFields("as_of") != new.dropFields("as_of"), "updated")
        .otherwise("kept")
    )
    target = existing.select(*_MERGE_KEY, F.struct(*value_cols).alias("old"))
    source = updates.select(*_MERGE_KEY, F.struct(*value_cols).alias("new"))
    merged = (
        sort_merge_join(target, source, _MERGE_KEY, "full")
        .withColumn("action", action)
        .withColumn("row", F.when(F.col("action") == "kept", old).otherwise(new))
    )
    return table.extended("action string").replace(
        merged.select(*_MERGE_KEY, "row.*", "action")
    )


def _get_markets_with_runners(entries: DataFrame, *columns: str) -> DataFrame:
    return get_latest_per_market(entries, "runners", *columns).filter(
        "array_size(runners) > 0"
    )


def _concat_runner_names() -> Column:
    return F.array_join("runners.runnerName", NAME_SEPARATOR)


def _concat_runner_ids() -> Column:
    return F.array_join("runners.selectionId", ID_SEPARATOR)


def get_home_runners(entries: DataFrame) -> DataFrame:
    """Return each market's first runner, which is treated as the home side."""
    return _get_markets_with_runners(entries).selectExpr(
        "market_id",
        "get(runners, 0).selectionId AS selection_id",
        "get(runners, 0).runnerName AS runner_name",
        "array_size(runners) AS runner_count",
    )


def build_runner_lists(entries: DataFrame) -> DataFrame:
    """Return one row per market, with runner names and ids concatenated in their original order."""
    detail_cols = ("market_name", "competition_name", "eventtype_id", "eventtype_name")
    return _get_markets_with_runners(
        entries, *detail_cols, "open_date", "total_matched"
    ).select(
        F.col("market_id").alias("mkt_id"),
        "market_name",
        "competition_name",
        iso_seconds(F.col("open_date")).alias("opendate"),
        "eventtype_id",
        "eventtype_name",
        "total_matched",
        _concat_runner_names().alias("runners_names"),
        _concat_runner_ids().alias("runners_ids"),
    )


def parse_runner_lists(entries: DataFrame) -> DataFrame:
    """Split the :func:`build_runner_lists` strings back into (name, id) pairs and flag mismatches.

    A null name, or one that contains the delimiter, misaligns all subsequent names and ids.
    """
    runner_lists = _get_markets_with_runners(entries).select(
        F.col("market_id").alias("mkt_id"),
        F.split(_concat_runner_ids(), ID_SEPARATOR).alias("ids"),
        F.split(_concat_runner_names(), NAME_SEPARATOR).alias("names"),
        _deduplicate_runners().alias("truth"),
    )
    pairs = (
        runner_lists.select("*", F.posexplode("names").alias("position", "name"))
        .filter("position < array_size(ids)")
        .withColumn("runner_name", F.trim("name"))
        .withColumn("selection_id", F.trim(F.get("ids", "position")))
    )
    is_valid_pair = F.array_contains("truth", F.struct("runner_name", "selection_id"))
    return pairs.select(
        "mkt_id",
        "position",
        "runner_name",
        "selection_id",
        (~is_valid_pair).alias("mispaired"),
    )

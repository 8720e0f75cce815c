"""Parse catalogue entries and build lookup requests for the markets in the feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmill import schemas
from oddsmill.operators.joins import sort_merge_join
from oddsmill.operators.ordering import add_row_numbers
from oddsmill.sources.replies import extract_market_items, get_latest_per_market

MATCH_ODDS = "MATCH_ODDS"

LOOKUP_BATCH_SIZE = 1000
"""Maximum number of markets the exchange returns per catalogue lookup."""

LIQUID_VOLUME_THRESHOLD = 10_000.0
"""A market is liquid when its matched volume exceeds this amount."""

_REPLY_BODY_EXPR = "to_json(struct(array(item) AS result)) AS body"


def parse_entries(responses: DataFrame) -> DataFrame:
    """Return one row per market in each parseable response, with the nested entry in ``item``."""
    return flatten_entry_details(
        extract_market_items(responses, schemas.CATALOGUE_ENTRY)
    )


def flatten_entry_details(items: DataFrame) -> DataFrame:
    """Flatten the fields of the nested ``item`` struct into top-level columns."""
    return items.drop("market_type").selectExpr(
        "*",
        "item.marketName AS market_name",
        "item.marketStartTime AS market_start_time",
        "item.marketType AS market_type",
        "item.inPlay AS in_play",
        "item.competition.name AS competition_name",
        "item.eventType.id AS eventtype_id",
        "item.eventType.name AS eventtype_name",
        "item.event.name AS event_name",
        "item.event.openDate AS open_date",
        "item.runners AS runners",
    )


def is_match_odds() -> Column:
    """Return whether an entry is a match-odds market.

    A null type counts as match odds, because such entries come from lookups filtered by type.
    """
    return F.coalesce("market_type", F.lit(MATCH_ODDS)) == MATCH_ODDS


def newest_entries(
    entries: DataFrame, previous_latest: DataFrame | None = None
) -> DataFrame:
    """Return the latest full entry for each market.

    Pass an earlier result as ``previous_latest`` to update it without rereading its source entries.
    """
    value_cols = (
        "response_id",
        "fetched_at",
        "position",
        "total_matched",
        "market_type",
        "item",
    )
    if previous_latest is not None:
        entries = entries.select("market_id", *value_cols).unionByName(previous_latest)
    return get_latest_per_market(entries, *value_cols)


def build_market_replies(latest_entries: DataFrame, markets: DataFrame) -> DataFrame:
    """Serialise the match-odds :func:`newest_entries` of distinct ``markets`` as responses."""
    return sort_merge_join(
        latest_entries.filter(is_match_odds()), markets, ["market_id"], "left_semi"
    ).selectExpr("response_id", "fetched_at", _REPLY_BODY_EXPR)


def describe_entries(entries: DataFrame) -> DataFrame:
    """Select each entry's flattened attributes and runner count."""
    return entries.select(
        "market_id",
        "market_name",
        "market_start_time",
        "total_matched",
        "competition_name",
        "eventtype_id",
        "eventtype_name",
        "event_name",
        "open_date",
        F.zeroifnull(F.array_size("runners")).alias("runner_count"),
        "fetched_at",
    )


def assign_lookup_slots(
    markets: DataFrame, batch_size: int = LOOKUP_BATCH_SIZE
) -> DataFrame:
    """Batch distinct ``markets`` in id order, assigning each a ``batch`` and a ``slot`` in it."""
    numbered = add_row_numbers(
        markets.filter("market_id IS NOT NULL"), ["market_id"], "position"
    )
    return numbered.selectExpr(
        "market_id",
        f"(position - 1) DIV {batch_size:d} AS batch",
        f"int((position - 1) % {batch_size:d}) AS slot",
    )


def lookup_requests(slots: DataFrame) -> DataFrame:
    """Build one catalogue request per batch from :func:`assign_lookup_slots`.

    The batch size bounds each collected list of market ids.
    """
    return slots.groupBy("batch").agg(
        F.count("*").cast("int").alias("maxResults"),
        F.struct(
            F.sort_array(F.collect_list("market_id")).alias("marketIds"),
            F.array(F.lit(MATCH_ODDS)).alias("marketTypeCodes"),
        ).alias("filter"),
    )


def with_known_flag(markets: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a ``known`` flag to distinct ``markets``, true if the market appears in ``entries``."""
    known_markets = (
        entries.select("market_id").distinct().withColumn("known", F.lit(True))
    )
    return sort_merge_join(markets, known_markets, ["market_id"], "left").fillna(
        {"known": False}
    )


def extract_requested_markets(requests: DataFrame) -> DataFrame:
    """Explode :func:`lookup_requests` output into ``batch``, ``slot`` and ``market_id`` rows."""
    return requests.select(
        "batch", F.posexplode("filter.marketIds").alias("slot", "market_id")
    )


def replay_lookup_requests(
    requests: DataFrame, latest_entries: DataFrame, first_response_id: int
) -> DataFrame:
    """Replay lookup requests against recorded :func:`newest_entries`, one response per market."""
    requested_entries = sort_merge_join(
        latest_entries.filter(is_match_odds()),
        extract_requested_markets(requests),
        ["market_id"],
    )
    return requested_entries.selectExpr(
        f"{first_response_id:d} + batch * {LOOKUP_BATCH_SIZE} + slot AS response_id",
        "fetched_at",
        _REPLY_BODY_EXPR,
    )

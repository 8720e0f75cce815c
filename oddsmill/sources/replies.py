"""Parsing of API responses, which are either ``{result: [...]}`` or ``{error: {...}}``."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmill import schemas
from oddsmill.functions.documents import with_parsed_json
from oddsmill.operators.joins import sort_merge_join
from oddsmill.sources.partitioned import AppendTable


def explode_result_items(responses_df: DataFrame, item_schema: str) -> DataFrame:
    """Explode each parseable ``result`` into response metadata, ``position`` and ``item``."""
    return with_parsed_json(
        responses_df, f"result array<struct<{item_schema}>>"
    ).select(
        "response_id",
        "fetched_at",
        F.posexplode("doc.result").alias("position", "item"),
    )


def extract_market_items(
    responses_df: DataFrame, item_schema: str = schemas.MARKET_HEADER
) -> DataFrame:
    """Return result items with a market ID, adding ``market_id`` and ``total_matched`` columns."""
    return (
        explode_result_items(responses_df, item_schema)
        .selectExpr(
            "*", "item.marketId AS market_id", "item.totalMatched AS total_matched"
        )
        .filter("market_id IS NOT NULL")
    )


def newest(*columns: str) -> Column:
    """Return an aggregate that selects a struct of ``columns`` from the latest market item.

    Items fetched in the same second are ordered by matched volume, which should only increase.
    Arrival order breaks any remaining ties.
    """
    ordering = F.struct("fetched_at", "total_matched", "response_id", "position")
    return F.max_by(F.struct(*columns), ordering)


def get_latest_per_market(items_df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``market_id``, with ``columns`` from its latest item."""
    latest_df = items_df.groupBy("market_id").agg(newest(*columns).alias("newest"))
    return latest_df.select("market_id", "newest.*")


def failed_replies(responses_df: DataFrame, source: str) -> DataFrame:
    """Return responses without a result, with the failure reason and any exchange error."""
    reason = (
        F.when(F.col("body").isNull(), "no_body")
        .when(F.col("doc").isNull(), "malformed")
        .when(F.col("doc.error").isNotNull(), "error")
        .otherwise("no_result")
    )
    return (
        with_parsed_json(responses_df, schemas.REPLY_OUTCOME)
        .filter("doc.result IS NULL")
        .select(
            F.lit(source).alias("source"),
            "response_id",
            "fetched_at",
            reason.alias("reason"),
            F.col("doc.error.code").alias("error_code"),
            F.col("doc.error.message").alias("error_message"),
            "body",
        )
    )


def record_failures(
    error_table: AppendTable, **responses_by_source: DataFrame
) -> DataFrame:
    """Append each source's failed responses unless already stored, and return the full table."""
    failures_df = functools.reduce(
        DataFrame.unionByName,
        (failed_replies(df, source) for source, df in responses_by_source.items()),
    )
    new_df = sort_merge_join(
        failures_df, error_table.read(), ["source", "response_id"], "left_anti"
    )
    error_table.append(new_df, gather=True)
    return error_table.read()

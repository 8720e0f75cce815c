"""Parse captured lines into messages, market changes and runner changes.

A *message* is a well-formed line that lists markets in ``mc``. It is an *image* (the snapshot sent
on connection) if it has ``initialClk``, and a *change* otherwise. No function here shuffles, so all
of them also work on streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmill import schemas
from oddsmill.functions.documents import with_parsed_json
from oddsmill.functions.ladders import entry_amount, entry_level, entry_odds


def parse_lines(lines: DataFrame, schema_ddl: str = schemas.MESSAGE) -> DataFrame:
    """Parse each line and add its message fields, clock ``token`` and ``kind``.

    The kind is ``image``, ``change``, ``control`` or ``malformed``. It depends only on the JSON
    structure, so a message containing the word "status" is not misclassified as a control line.
    """
    kind = (
        F.when(F.col("doc").isNull(), "malformed")
        .when(F.col("doc.mc").isNull(), "control")
        .when(F.col("doc.initialClk").isNull(), "change")
        .otherwise("image")
    )
    return with_parsed_json(lines, schema_ddl).select(
        *lines.columns,
        kind.alias("kind"),
        F.coalesce("doc.initialClk", "doc.clk").alias("token"),
        *(f"doc.{name}" for name in ("initialClk", "clk", "pt", "mc")),
    )


def parse_messages(lines: DataFrame, schema_ddl: str = schemas.MESSAGE) -> DataFrame:
    """Parse captured lines and keep only images and changes."""
    return parse_lines(lines, schema_ddl).filter("mc IS NOT NULL")


def explode_market_changes(messages: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode messages to one row per market, with its runner changes in ``rc``."""
    markets = messages.selectExpr(
        "line_id",
        "coalesce(initialClk, clk) AS image",
        "pt AS timestamp",
        "initialClk IS NOT NULL AS is_image",
        "posexplode(mc) AS (market_pos, market)",
        *extra_cols,
    )
    return (
        markets.select("*", "market.*")
        .drop("market")
        .withColumnRenamed("id", "market_id")
    )


def parse_market_updates(lines: DataFrame) -> DataFrame:
    """Return market changes that have an ID and a publish time, without parsing their runners."""
    market_changes = explode_market_changes(
        parse_messages(lines, schemas.MESSAGE_HEADER)
    )
    return market_changes.dropna(subset=["market_id", "timestamp"])


def explode_runner_changes(
    messages: DataFrame, *extra_cols: str, keep_empty_markets: bool = False
) -> DataFrame:
    """Explode to one row per runner change, with each ladder's first entry as ``back`` and ``lay``.

    With ``keep_empty_markets``, a market without runners yields one row with a null ``id``.
    ``extra_cols`` are passed through from the messages.
    """
    explode = F.explode_outer if keep_empty_markets else F.explode
    return (
        explode_market_changes(messages, *extra_cols)
        .withColumn("runner", explode("rc"))
        .selectExpr(
            "line_id",
            "market_id",
            "image",
            "timestamp",
            "is_image",
            "runner.id AS id",
            "get(runner.batb, 0) AS back",
            "get(runner.batl, 0) AS lay",
            *extra_cols,
        )
    )


def unpivot_runner_fields(lines: DataFrame) -> DataFrame:
    """Unpivot runner changes to one row per non-null field, including fields not in the schema."""
    fields = (
        explode_market_changes(parse_messages(lines, schemas.MESSAGE_WITH_RUNNER_MAPS))
        .select("*", F.posexplode("rc").alias("runner_pos", "runner"))
        .select("*", F.explode("runner").alias("bet_type", "field"))
        .filter(~F.is_variant_null("field"))
        .withColumn("json", F.to_json("field"))
    )
    is_id = F.col("bet_type") == "id"
    json = F.col("json")
    return fields.select(
        "line_id",
        "market_pos",
        "runner_pos",
        "bet_type",
        "market_id",
        "image",
        "timestamp",
        F.when(is_id, F.col("field").cast("string")).otherwise(json).alias("value"),
        F.when(~is_id & json.rlike("^[-0-9]"), json.cast("double")).alias("number"),
        F.when(json.startswith("["), F.json_array_length(json)).alias("entries"),
    )


def slim_messages(messages: DataFrame, depth: int = 1) -> DataFrame:
    """Truncate every ladder to its first ``depth`` entries, preserving the nested structure."""

    def truncate_runner(runner: Column) -> Column:
        ladders = (
            F.slice(runner[side], 1, depth).alias(side) for side in ("batb", "batl")
        )
        return F.struct(runner["id"].alias("id"), *ladders)

    def truncate_market(market: Column) -> Column:
        return market.withField("rc", F.transform(market["rc"], truncate_runner))

    return messages.withColumn("mc", F.transform("mc", truncate_market))


def with_truncated_counts(messages: DataFrame, depth: int = 1) -> DataFrame:
    """Add ``cut``, the number of entries beyond ``depth`` in each ladder, per market and runner."""

    def count_truncated(runner: Column) -> Column:
        return F.struct(
            F.greatest(F.array_size(runner["batb"]) - depth, F.lit(0)).alias("back"),
            F.greatest(F.array_size(runner["batl"]) - depth, F.lit(0)).alias("lay"),
        )

    truncated_counts = F.transform(
        "mc", lambda market: F.transform(market["rc"], count_truncated)
    )
    return messages.withColumn("cut", truncated_counts)


def explode_ladder_entries(messages: DataFrame) -> DataFrame:
    """Explode to one row per ladder entry. Requires ``cut`` from :func:`with_truncated_counts`."""
    ladders = (
        messages.select(
            "line_id", "cut", F.posexplode("mc").alias("market_pos", "market")
        )
        .withColumn("cut", F.get("cut", "market_pos"))
        .select("*", F.posexplode("market.rc").alias("runner_pos", "runner"))
        .withColumn("cut", F.get("cut", "runner_pos"))
        .selectExpr(
            "*",
            "stack(2, 'back', runner.batb, cut.back, 'lay', runner.batl, cut.lay)"
            " AS (side, ladder, dropped)",
        )
    )
    entry = F.col("entry")
    return ladders.withColumn("entry", F.explode("ladder")).select(
        "line_id",
        "market_pos",
        "runner_pos",
        "side",
        F.col("market.id").alias("market_id"),
        "runner.id",
        entry_level(entry).alias("level"),
        entry_odds(entry).alias("odds"),
        entry_amount(entry).alias("amount"),
        "dropped",
    )

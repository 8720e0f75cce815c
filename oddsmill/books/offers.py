"""Available prices and depth in each market's latest order book."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmill import schemas
from oddsmill.catalogue.entries import LIQUID_VOLUME_THRESHOLD
from oddsmill.functions.ladders import fill, build_level_indices
from oddsmill.operators.joins import sort_merge_join
from oddsmill.sources.replies import extract_market_items, get_latest_per_market

ACTIVE = "ACTIVE"
REPORT_LEVELS = 3


def parse_books(responses: DataFrame) -> DataFrame:
    """Return one row per book in each parseable response, with its ``runners``."""
    return (
        extract_market_items(responses, schemas.BOOK)
        .select("*", "item.runners")
        .drop("item")
    )


def is_active(runner: Column) -> Column:
    """Return whether a runner is still open for betting. The result is never null."""
    return runner["status"].eqNullSafe(ACTIVE)


def explode_book_runners(books: DataFrame) -> DataFrame:
    """Explode books into one row per runner, with its ``back`` and ``lay`` ladders."""
    runners = books.select("*", F.posexplode("runners").alias("runner_pos", "runner"))
    return runners.withColumns(
        {
            "selection_id": F.col("runner.selectionId"),
            "is_active": is_active(F.col("runner")),
            "back": F.col("runner.ex.availableToBack"),
            "lay": F.col("runner.ex.availableToLay"),
        }
    ).drop("runners", "runner")


def _explode_ladder_levels(ladders: DataFrame, at_least: int) -> DataFrame:
    """Explode ladders into one row per level, with ``back`` and ``lay`` each one offer or null."""
    return ladders.withColumn(
        "level", F.explode(build_level_indices(F.col("back"), F.col("lay"), at_least))
    ).withColumns({side: F.get(side, "level") for side in ("back", "lay")})


def get_current_offers(books: DataFrame) -> DataFrame:
    """Return each runner's latest offers by level. Inactive runners get one row with no prices."""
    runners = explode_book_runners(get_latest_per_market(books, "runners")).withColumns(
        {side: F.when(F.col("is_active"), F.col(side)) for side in ("back", "lay")}
    )
    return _explode_ladder_levels(runners, at_least=1).selectExpr(
        "market_id",
        "runner_pos",
        "level",
        "selection_id",
        "is_active",
        "back.price AS back_price",
        "back.size AS back_size",
        "lay.price AS lay_price",
        "lay.size AS lay_size",
    )


def get_home_runner_depth(
    books: DataFrame,
    matches: DataFrame,
    volume_threshold: float = LIQUID_VOLUME_THRESHOLD,
) -> DataFrame:
    """Return home runner ladders, padded to three levels, for matches above ``volume_threshold``."""
    books_with_home = books.withColumn("home", F.get("runners", 0))
    ladders = (
        get_latest_per_market(books_with_home, "total_matched", "home")
        .filter((F.col("total_matched") > volume_threshold) & F.col("home").isNotNull())
        .selectExpr(
            "market_id",
            "home.ex.availableToBack AS back",
            "home.ex.availableToLay AS lay",
        )
    )
    return _explode_ladder_levels(
        sort_merge_join(ladders, matches, ["market_id"]), REPORT_LEVELS
    ).selectExpr(
        "level",
        "back.price AS backs",
        "back.size AS backs_sizes",
        "lay.price AS lays",
        "lay.size AS lays_sizes",
        *matches.columns,
    )


def compute_stake_fills(books: DataFrame, stake: float) -> DataFrame:
    """Compute how much of ``stake`` would be filled, and at what odds, per active runner and side."""
    ladders = (
        explode_book_runners(get_latest_per_market(books, "runners"))
        .filter("is_active")
        .unpivot(
            ["market_id", "runner_pos", "selection_id"],
            ["back", "lay"],
            "side",
            "offers",
        )
    )
    return ladders.withColumn("taken", fill(F.col("offers"), stake)).selectExpr(
        "market_id",
        "runner_pos",
        "side",
        "selection_id",
        "taken.filled AS filled",
        "try_divide(taken.payout, taken.filled) AS average_odds",
        "taken.best AS best_odds",
    )

"""Forecasts trained on data before a cutoff and scored on data after it.

Features are point-in-time correct: each uses only data available at the time it describes. Cutoffs
are in epoch seconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddsmill.functions.times import SECOND_MS, iso_seconds
from oddsmill.models.linear import fit
from oddsmill.operators.joins import sort_merge_join, lookup_join
from oddsmill.operators.scans import add_overlapping_segments
from oddsmill.prices.outcomes import get_decided_runners
from oddsmill.prices.points import extract_back_points, opening_price
from oddsmill.schemas import RUNNER_KEY
from oddsmill.session import materialize
from oddsmill.sources.replies import get_latest_per_market

MOVE_HORIZON_MS = 30 * SECOND_MS
MIN_ODDS = 1.01

_PRICE_POINT_COLUMNS = (*RUNNER_KEY, "timestamp", "price")


def _price_to_log_odds(price_col: str) -> Column:
    """Return the logit of a price's implied probability."""
    return -F.log(F.col(price_col) - 1)


def predict_win_probabilities(
    points: DataFrame, notices: DataFrame, cutoff: int
) -> DataFrame:
    """Predict win probabilities for decided runners in markets opened at or after ``cutoff``.

    Every price point is scored, with its implied probability as the baseline. The model corrects
    for favourite-longshot bias and for price drift since the opening. Training markets are weighted
    equally, regardless of their number of points.
    """
    points = materialize(points)
    market_window = Window.partitionBy("market_id")
    runners = (
        points.groupBy(*RUNNER_KEY)
        .agg(
            opening_price().alias("opening"),
            F.min("timestamp").alias("opened_at"),
            F.count("*").alias("points"),
        )
        .select(
            *RUNNER_KEY,
            "opening",
            (F.min("opened_at").over(market_window) < cutoff * SECOND_MS).alias(
                "is_training"
            ),
            (1 / F.sum("points").over(market_window)).alias("share"),
        )
    )
    examples = lookup_join(
        points,
        sort_merge_join(runners, get_decided_runners(notices), RUNNER_KEY),
        RUNNER_KEY,
    )
    features = {
        "favour": F.tanh(_price_to_log_odds("price") / 2),
        "drift": F.tanh(_price_to_log_odds("price") - _price_to_log_odds("opening")),
    }
    input_cols = features | {"baseline": _price_to_log_odds("price")}
    # Prices repeat, so weighting each distinct example gives the same fit from far fewer rows.
    train_df = (
        examples.filter("is_training")
        .groupBy("price", "opening", "won")
        .agg(F.sum("share").alias("share"))
        .withColumns(input_cols)
    )
    model = fit(train_df, list(features), F.col("won"), "binomial", F.col("share"))
    test_df = examples.filter("NOT is_training").withColumns(input_cols)
    return test_df.select(
        *_PRICE_POINT_COLUMNS, "won", model.probability().alias("probability")
    )


def predict_next_moves(history: DataFrame, cutoff: int) -> DataFrame:
    """Predict the probability that the next price move is a rise.

    Scores every point at or after ``cutoff`` that is followed by a move. Training uses only moves
    that completed before the cutoff.
    """
    has_lay_price = F.col("batl_odds") > 1
    points = extract_back_points(
        history,
        F.max("batb_amount").alias("back_amount"),
        F.max(F.when(has_lay_price, F.col("batl_amount"))).alias("lay_amount"),
        F.min(F.when(has_lay_price, F.col("batl_odds"))).alias("lay_price"),
    )
    price = F.col("price")
    timestamp = F.col("timestamp")
    back_amount = F.col("back_amount")
    lay_amount = F.col("lay_amount")
    runner_window = Window.partitionBy("segment", *RUNNER_KEY).orderBy("timestamp")
    is_recent = timestamp - F.lag(timestamp).over(runner_window) <= MOVE_HORIZON_MS
    moves = add_overlapping_segments(
        points, MOVE_HORIZON_MS, MOVE_HORIZON_MS
    ).withColumns(
        {
            "last_move": F.when(
                is_recent, F.log(price / F.lag(price).over(runner_window))
            ),
            "next_price": F.lead(price).over(runner_window),
            "next_time": F.lead(timestamp).over(runner_window),
        }
    )
    features = {
        "last_direction": F.signum("last_move"),
        "last_size": F.tanh(5 * F.col("last_move")),
        "imbalance": F.tanh((F.log(back_amount) - F.log(lay_amount)) / 2),
        "back_depth": F.log1p(back_amount),
        "spread": F.tanh(20 * F.log(F.col("lay_price") / price)),
        "cannot_fall": (price <= MIN_ODDS).cast("double"),
    }
    is_example = (
        f"is_own AND next_price != price AND next_time - timestamp <= {MOVE_HORIZON_MS}"
    )
    examples = materialize(
        moves.filter(is_example).select(
            *_PRICE_POINT_COLUMNS,
            "next_time",
            (F.col("next_price") > price).cast("int").alias("rose"),
            F.lit(0.0).alias("baseline"),
            *(F.zeroifnull(value).alias(name) for name, value in features.items()),
        )
    )
    train_df = examples.filter(F.col("next_time") < cutoff * SECOND_MS)
    model = fit(train_df, list(features), F.col("rose"), "binomial")
    test_df = examples.filter(timestamp >= cutoff * SECOND_MS)
    return test_df.select(
        *_PRICE_POINT_COLUMNS, "rose", model.probability().alias("probability")
    )


def predict_final_volumes(
    entries: DataFrame, books: DataFrame, cutoff: int
) -> DataFrame:
    """Predict the final matched volume of each market that starts at or after ``cutoff``.

    The baseline is the pre-start volume. The model learns a growth factor from that volume and the
    time between the last pre-start snapshot and the start.
    """
    start_times = get_latest_per_market(entries, "market_start_time").select(
        "market_id", iso_seconds(F.col("market_start_time")).alias("start_time")
    )
    snapshots = books.filter("total_matched >= 0").select(
        "market_id", "fetched_at", "total_matched"
    )
    volume = F.col("total_matched")
    start_time = F.col("start_time")
    is_pre_start = F.col("fetched_at") < start_time
    features = {
        "size": F.log1p("early_volume"),
        "notice": F.log1p(start_time - F.col("read_at")),
    }
    examples = materialize(
        lookup_join(snapshots, start_times, ["market_id"])
        .groupBy("market_id", "start_time")
        .agg(
            F.max(F.when(is_pre_start, volume)).alias("early_volume"),
            F.max(F.when(~is_pre_start, volume)).alias("final_volume"),
            F.max(F.when(is_pre_start, F.col("fetched_at"))).alias("read_at"),
        )
        .dropna()
        .withColumns(features | {"baseline": features["size"]})
    )
    model = fit(
        examples.filter(start_time < cutoff),
        list(features),
        F.log1p("final_volume"),
        "gaussian",
    )
    predicted_volume = F.greatest(F.expm1(model.score()), F.lit(0.0)).alias(
        "predicted_volume"
    )
    return examples.filter(start_time >= cutoff).select(
        "market_id", "start_time", "early_volume", "final_volume", predicted_volume
    )

"""Order book overrounds and margin-free win probabilities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmill.books.offers import explode_book_runners, is_active
from oddsmill.functions.ladders import best_price, is_fully_priced, overround

_MAX_NEWTON_ITERATIONS = 64
_CONVERGENCE_TOLERANCE = 1e-13


def _get_active_runners() -> Column:
    return F.filter("runners", is_active)


def _get_best_prices(ladder_field: str) -> Column:
    return F.transform(
        _get_active_runners(), lambda runner: best_price(runner["ex"][ladder_field])
    )


def compute_overrounds(books: DataFrame) -> DataFrame:
    """Sum the implied probabilities of active runners' best prices, per book and side."""
    return books.select(
        "response_id",
        F.col("position").alias("book_pos"),
        "fetched_at",
        "market_id",
        F.zeroifnull(F.array_size(_get_active_runners())).alias("active_runners"),
        overround(_get_best_prices("availableToBack")).alias("back_overround"),
        overround(_get_best_prices("availableToLay")).alias("lay_overround"),
    )


def solve_power_exponent(prices: Column) -> Column:
    """Solve for k such that ``price ** -k`` sums to 1, given two or more prices above 1.

    The logarithm of the sum is convex and decreasing in k, so Newton's method converges from 0 to
    the root without overshooting, usually in about five iterations.
    """

    def newton_step(state: Column, _: Column) -> Column:
        k = state["k"]
        total = F.aggregate(
            prices, F.lit(0.0), lambda acc, price: acc + F.pow(price, -k)
        )
        slope = F.aggregate(
            prices, F.lit(0.0), lambda acc, price: acc + F.log(price) * F.pow(price, -k)
        )
        next_k = k + F.try_divide(total * F.log(total), slope)
        has_converged = k - state["previous"] <= _CONVERGENCE_TOLERANCE * k
        return F.when(has_converged, state).otherwise(
            F.struct(next_k.alias("k"), k.alias("previous"))
        )

    iterations = F.sequence(F.lit(1), F.lit(_MAX_NEWTON_ITERATIONS))
    return F.aggregate(
        iterations, F.expr("struct(0d AS k, -1d AS previous)"), newton_step
    )["k"]


def compute_fair_probabilities(books: DataFrame) -> DataFrame:
    """Compute each active runner's win probability in fully priced books, using the power method.

    Unlike dividing by the overround, this removes more of the margin from longshots, where it is
    concentrated.
    """
    books_with_exponent = (
        books.withColumn("prices", _get_best_prices("availableToBack"))
        .filter(is_fully_priced(F.col("prices")))
        .withColumn("exponent", solve_power_exponent(F.col("prices")))
    )
    price = best_price(F.col("back"))
    return (
        explode_book_runners(books_with_exponent)
        .filter("is_active")
        .select(
            "response_id",
            F.col("position").alias("book_pos"),
            "runner_pos",
            "market_id",
            "selection_id",
            price.alias("price"),
            "exponent",
            F.pow(price, -F.col("exponent")).alias("probability"),
        )
    )

"""Column expressions for ladders, the lists of offers on one side of a runner.

Feed ladders hold ``[level, odds, amount]`` entries; ladders from book lookups hold
``{price, size}`` offers. Either may be null, empty or truncated, so these expressions never raise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def entry_level(entry: Column) -> Column:
    """Return the ladder level of a feed entry."""
    return F.get(entry, 0)


def entry_odds(entry: Column) -> Column:
    """Return the odds of a feed entry."""
    return F.get(entry, 1)


def entry_amount(entry: Column) -> Column:
    """Return the available amount of a feed entry; 0 means the offer was withdrawn."""
    return F.get(entry, 2)


def best_price(offers: Column) -> Column:
    """Return the price of the first offer in a book ladder."""
    return F.get(offers, 0)["price"]


def build_level_indices(back: Column, lay: Column, min_depth: int) -> Column:
    """Return zero-based level indices covering both ladders in full, padded to ``min_depth``."""
    depth = F.greatest(F.array_size(back), F.array_size(lay), F.lit(min_depth))
    return F.sequence(F.lit(0), depth - 1)


def sum_array(values: Column) -> Column:
    """Sum an array of doubles."""
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def is_fully_priced(prices: Column) -> Column:
    """Check that there are at least two prices and that all are non-null and above 1."""
    all_valid = F.forall(prices, lambda price: price.isNotNull() & (price > 1))
    return (F.array_size(prices) >= 2) & all_valid


def overround(prices: Column) -> Column:
    """Sum a market's implied probabilities, or return null if it is not fully priced."""
    implied_probabilities = F.transform(
        prices, lambda price: F.try_divide(F.lit(1.0), price)
    )
    return F.when(is_fully_priced(prices), sum_array(implied_probabilities))


def fill(offers: Column, stake: float) -> Column:
    """Simulate filling a stake against a book ladder, consuming the offers in order.

    Return a struct of ``filled``, ``payout`` and ``best``.
    """

    def match_offer(acc: Column, offer: Column) -> Column:
        filled = F.least(acc["filled"] + offer["size"], F.lit(float(stake)))
        return F.struct(
            filled.alias("filled"),
            (acc["payout"] + (filled - acc["filled"]) * offer["price"]).alias("payout"),
            F.coalesce(acc["best"], offer["price"]).alias("best"),
        )

    empty_fill = F.expr("struct(0d AS filled, 0d AS payout, double(NULL) AS best)")
    valid_offers = F.filter(
        offers, lambda offer: (offer["price"] > 1) & (offer["size"] > 0)
    )
    return F.coalesce(F.aggregate(valid_offers, empty_fill, match_offer), empty_fill)

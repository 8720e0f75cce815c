"""Test depth, fills and margins on hand-written market books."""

from __future__ import annotations

import pytest

from oddsmill.books import margins, offers, timeline
from oddsmill.feed.messages import parse_messages
from oddsmill.feed.ticks import to_ticks
from oddsmill.plans.depth import run_depth_report
from oddsmill.sources.inputs import Inputs
from tests import samples
from tests.awkward import write_tables
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.samples import book, change, reply, runner


def parse_sample_books(spark, *books: dict):
    return offers.parse_books(samples.replies(spark, [reply(*books)]))


def make_priced_book(market_id: str, *prices: float) -> dict:
    return book(
        market_id,
        1.0,
        *((i, "ACTIVE", [(price, 1)], []) for i, price in enumerate(prices)),
    )


def test_depth_report_pads_liquid_markets_and_stores_failed_lookups(
    spark, warehouse, tmp_path
):
    books = [
        reply(
            book(
                "1.100", 15000.5, (9, "ACTIVE", [(1.5, 100), (1.49, 50)], [(1.52, 80)])
            )
        ),
        reply(book("1.200", 10000.0, (21, "ACTIVE", [(4, 10)], []))),
        '{"error":{"code":-1,"message":"too many requests"}}',
    ]
    responses = {
        "sport": samples.SPORTS,
        "catalogue": samples.catalogue(),
        "book": books,
    }
    rows_by_table = {
        f"{name}_responses": [(i, 0, body) for i, body in enumerate(bodies)]
        for name, bodies in responses.items()
    }
    report = run_depth_report(
        Inputs(spark, write_tables(tmp_path, **rows_by_table)), warehouse
    )
    assert [row[:6] for row in collect_sorted_rows(report)] == [
        (0, 1.5, 100.0, 1.52, 80.0, "1.100"),
        (1, 1.49, 50.0, None, None, "1.100"),
        (2, None, None, None, None, "1.100"),
    ]
    assert warehouse.failed_replies.read().first().error_message == "too many requests"


def test_stake_is_filled_in_ladder_order_from_valid_offers(spark):
    back_offers = [(1, 500), (3, 60), (2.5, 0), (2, 90), (1.5, 10)]
    fills = offers.compute_stake_fills(
        parse_sample_books(spark, book("1.1", 0, (1, "ACTIVE", back_offers, []))),
        stake=100,
    )
    assert_same_rows(
        collect_sorted_rows(
            fills.select("side", "filled", "average_odds", "best_odds")
        ),
        [("back", 100.0, 2.6, 3.0), ("lay", 0.0, None, None)],
    )


def test_fair_probabilities_sum_to_one_for_extreme_books(spark):
    markets = {
        "even": [1.9, 1.9],
        "short": [1.000000001, 1.000000001, 1.01],
        "lopsided": [1.0000000001, 1.5],
        "long": [1e12, 1000],
        "wide": [1.2 + n for n in range(200)],
    }
    books = parse_sample_books(
        spark, *(make_priced_book(name, *prices) for name, prices in markets.items())
    )
    rows = margins.compute_fair_probabilities(books).orderBy("price").collect()
    for name in markets:
        probabilities = [row.probability for row in rows if row.market_id == name]
        assert sum(probabilities) == pytest.approx(1, abs=1e-12)
        assert probabilities == sorted(probabilities, reverse=True)


def test_reconciliation_uses_ticks_at_most_30_seconds_old(spark):
    ages_ms = [-1, 0, 30_000, 30_001]
    feed = [
        change("c", -age, {"1.1": [runner(i, back=(2, 5))]})
        for i, age in enumerate(ages_ms)
    ]
    ticks = to_ticks(parse_messages(samples.lines(spark, feed)))
    reconciled_df = timeline.reconcile_with_feed(
        parse_sample_books(spark, make_priced_book("1.1", 2, 2, 3, 2)), ticks
    )
    actual = [row.verdict for row in reconciled_df.orderBy("runner_pos").collect()]
    assert actual == ["no_tick", "agree", "differ", "no_tick"]

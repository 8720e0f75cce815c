"""Tests for tracking the load progress of feed ticks into the history table."""

from __future__ import annotations

from oddsmill.feed.messages import parse_messages
from oddsmill.feed.ticks import to_ticks
from oddsmill.history.audit import compute_load_progress, count_rows_per_market
from tests import samples
from tests.compare import collect_sorted_rows, count_shuffled_rows
from tests.samples import T0, change, runner


def test_ticks_and_history_keys_are_each_shuffled_once(spark):
    feed = [change(None, n, {"1.1": [runner(1, back=(2, 5))]}) for n in range(1000)]
    ticks_df = to_ticks(parse_messages(samples.lines(spark, feed)))
    existing_rows = [
        {"timestamp": T0 + n, "image": None} for n in [0, *range(-100, 900)]
    ]
    history_df = samples.history(spark, *existing_rows, {"market_id": "1.2"})
    progress_df = compute_load_progress(
        ticks_df, history_df, count_rows_per_market(history_df.limit(3))
    )
    rows = []
    assert (
        count_shuffled_rows(
            spark, lambda: rows.extend(collect_sorted_rows(progress_df))
        )
        < 2100
    )
    assert rows == [("1.1", 1000, 998, 100)]

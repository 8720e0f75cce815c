"""Tests for ticks, quotes, message logs and exports using the hand-written sample feed."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from oddsmill.feed import queries, quotes, ticks
from oddsmill.feed.audit import audit_captures
from oddsmill.feed.logs import describe_logs, log_messages
from oddsmill.feed.messages import parse_messages, slim_messages
from oddsmill.registry import discover_queries
from oddsmill.sources.inputs import Inputs
from tests import samples
from tests.awkward import write_tables
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.samples import FEED, T0, change, image, runner


@pytest.fixture
def messages(spark):
    return parse_messages(samples.lines(spark, FEED))


def test_ticks_ignore_replays_and_line_order(spark, messages):
    assert_same_rows(collect_sorted_rows(ticks.to_ticks(messages)), samples.TICKS)
    replayed_df = parse_messages(samples.lines(spark, FEED[::-1] + FEED))
    assert_same_rows(collect_sorted_rows(ticks.to_ticks(replayed_df)), samples.TICKS)


def test_market_ticks_can_mix_prices_across_runners(messages):
    market_ticks = collect_sorted_rows(ticks.to_market_ticks(messages))
    assert len(market_ticks) == 5
    assert ("1.100", "I0", T0, "9", 2.9, 40.0, 3.0, 25.0, 2) in market_ticks


def test_capture_audit_counts_every_line(spark):
    late_change = change("C0", 100, {})
    audit_df = audit_captures(samples.lines(spark, [*FEED, late_change]))
    assert collect_sorted_rows(audit_df) == [
        (1, 10, 1, 3, 1, 5, T0, T0 + 4000, 1, 5000)
    ]


def test_asof_prices_forward_fill_each_side_until_withdrawn(messages):
    prices_df = quotes.get_prices_asof(messages, T0 + 3000).select(
        "id", "batb_odds", "batl_odds"
    )
    assert_same_rows(
        collect_sorted_rows(prices_df),
        [("9", 1.51, 1.52), ("10", 2.9, None), ("21", 4.0, None)],
    )


def test_quotes_persist_across_long_gaps_until_image_omits_runner(spark):
    hour_ms = 3_600_000
    feed = [
        change("a", 0, {"1.1": [runner(1, back=(2, 5))]}),
        change("b", 5 * hour_ms, {"1.1": [runner(1, lay=(3, 5))]}),
        image("c", 6 * hour_ms, {"1.1": []}),
        change("d", 9 * hour_ms, {"1.1": [runner(1, lay=(4, 5))]}),
    ]
    quotes_df = quotes.build_two_sided_quotes(
        parse_messages(samples.lines(spark, feed))
    )
    assert collect_sorted_rows(
        quotes_df.select("image", "batb_odds", "back_age_ms", "batl_odds")
    ) == [
        ("a", 2.0, 0, None),
        ("b", 2.0, 5 * hour_ms, 3.0),
        ("d", None, None, 4.0),
    ]


def test_resent_capture_logs_new_image_but_no_duplicate_changes(spark, warehouse):
    logs = warehouse.image_log, warehouse.change_log
    original_df = samples.lines(spark, FEED)
    resent_df = samples.lines(spark, FEED, first_id=101, capture=2)
    for batch_df in (original_df, original_df, resent_df):
        log_messages(batch_df, *logs)
    assert_same_rows(
        collect_sorted_rows(describe_logs(*logs).select("log_name", "line_id")),
        [("image", 3), ("image", 103), ("change", 4), ("change", 7), ("change", 8)],
    )


def test_messages_are_deduplicated_by_value_not_raw_text(spark, warehouse):
    logs = warehouse.image_log, warehouse.change_log
    variants = [("[0.0]", 0), ("[0.0]", -0.0), ("[-0.0]", 0), ("[0.0]", -0.01)]
    feed = [
        change(token, 0, {"1.1": [runner(1, back=(2, amount))]})
        for token, amount in variants
    ]
    log_messages(samples.lines(spark, feed), *logs)
    assert collect_sorted_rows(describe_logs(*logs).select("line_id")) == [
        (1,),
        (3,),
        (4,),
    ]


@pytest.mark.parametrize("depth", [1, 2])
def test_slim_messages_is_idempotent(spark, data_sets, depth):
    full_df = parse_messages(Inputs(spark, data_sets["awkward"]).feed_lines())
    slim_df = slim_messages(full_df, depth)
    assert (
        collect_sorted_rows(slim_messages(slim_df, depth))
        == collect_sorted_rows(slim_df)
        != collect_sorted_rows(full_df)
    )


def test_exported_rows_are_globally_sorted_in_filename_order(
    spark, warehouse, data_sets, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    messages_df = parse_messages(Inputs(spark, data_sets["realistic"]).feed_lines())
    tables = warehouse.snapshot_ticks, warehouse.change_ticks
    ticks.export_in_market_order(messages_df, *tables)
    for table in tables:
        part_files = sorted(Path(table.path).glob("*/*.parquet"))
        positions = [
            n
            for path in part_files
            for n in pq.read_table(path)["position"].to_pylist()
        ]
        assert len(part_files) > 1
        assert positions == list(range(1, len(positions) + 1))


def test_feed_ticks_registers_sql_view(spark, data_sets):
    ticks_df = queries.feed_ticks(spark, data_sets["awkward"])
    assert collect_sorted_rows(spark.sql("SELECT * FROM ticks")) == collect_sorted_rows(
        ticks_df
    )


@pytest.mark.parametrize(
    "name",
    [
        "merge_odds_history",
        "quote_history",
        "ticks_with_known_volume",
        "catalogue_lag",
        "book_feed_reconciliation",
        "stream_book_activity",
        "stream_market_activity",
        "stream_market_sessions",
    ],
)
def test_jobs_tolerate_out_of_range_publish_times(spark, tmp_path, name):
    publish_times = [T0, T0 * 1000, -T0 * 100, 2**63 - 1, -(2**63)]
    feed = [
        change("c", pt - T0, {"1.100": [runner(9, back=(2, 5))]})
        for pt in publish_times
    ]
    books = [samples.reply(samples.book("1.100", 1.0, (9, "ACTIVE", [], [])))]
    data_dir = write_tables(
        tmp_path,
        feed_lines=collect_sorted_rows(samples.lines(spark, feed)),
        catalogue_responses=collect_sorted_rows(
            samples.replies(spark, samples.catalogue())
        ),
        book_responses=collect_sorted_rows(samples.replies(spark, books)),
    )
    assert discover_queries()[name](spark, data_dir).toArrow().num_rows > 0

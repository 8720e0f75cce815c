"""Test queries against small synthetic tables with hand-calculated expected rows."""

from __future__ import annotations

import datetime
import math

import pytest

from oddsmill.functions.times import DAY_MS, HOUR_MS
from oddsmill.registry import discover_queries
from tests import samples
from tests.awkward import to_local_datetime, write_tables
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.samples import AS_OF, T0, book, change, entry, image, reply, runner

T0_SECONDS = T0 // 1000
DAY = datetime.date(2024, 1, 1)
NEXT_DAY = datetime.date(2024, 1, 2)
LOCAL_MIDNIGHT = T0 + 16 * HOUR_MS
FEBRUARY_2027 = 1_802_000_000
PRICED_RUNNERS = [runner(1, back=(2, 5))]


@pytest.fixture
def check(spark, tmp_path, configure):
    """Run a query on the given tables and compare the selected columns with the expected rows."""
    configure({"spark.sql.shuffle.partitions": 2})

    def assert_query_result(query_name, columns, expected, history=(), **tables):
        history_rows = collect_sorted_rows(samples.history(spark, *history))
        result_df = discover_queries()[query_name](
            spark, write_tables(tmp_path, odds_history=history_rows, **tables)
        )
        assert_same_rows(
            collect_sorted_rows(result_df.select(*columns.split())), expected
        )

    return assert_query_result


def feed(*bodies: str) -> list[tuple]:
    return [
        (line_id, 1, to_local_datetime(T0), body)
        for line_id, body in enumerate(bodies, start=1)
    ]


def make_timed_replies(*responses: tuple) -> list[tuple]:
    """Build API response rows from (offset in seconds from T0, *items) tuples."""
    return [
        (response_id, T0_SECONDS + offset_s, reply(*items))
        for response_id, (offset_s, *items) in enumerate(responses)
    ]


def make_point(offset_ms: int, odds: float, **columns) -> dict:
    return {"timestamp": T0 + offset_ms, "batb_odds": float(odds)} | columns


def test_starting_prices_use_latest_loaded_start_time(check):
    def make_market_history(market_id, initial_start, updated_start):
        return [
            make_point(0, 2, market_id=market_id, opendate=initial_start),
            make_point(50_000, 3, market_id=market_id, opendate=initial_start),
            make_point(
                100_000, 9, market_id=market_id, opendate=updated_start, as_of=AS_OF + 1
            ),
        ]

    market_2027 = {
        "market_id": "2027",
        "opendate": FEBRUARY_2027 + 1,
        "as_of": FEBRUARY_2027,
    }
    history = [
        *make_market_history("unknown later", T0_SECONDS + 101, None),
        *make_market_history("moved earlier", T0_SECONDS + 200, T0_SECONDS + 50),
        *make_market_history("moved later", T0_SECONDS, T0_SECONDS + 100),
        make_point(0, 4, market_id="seconds"),
        make_point(0, 5, market_id="seconds", timestamp=T0_SECONDS + 1),
        make_point(0, 6, timestamp=FEBRUARY_2027 * 1000, **market_2027),
        make_point(0, 7, market_id="no start", opendate=None),
    ]
    expected = [
        ("unknown later", 2.0, 9.0, T0 + 100_000, -7 / 9, None),
        ("moved earlier", 2.0, 2.0, T0, 0.0, None),
        ("moved later", 2.0, 3.0, T0 + 50_000, -1 / 3, None),
        ("seconds", 4.0, 5.0, T0 + 1000, -0.2, 1),
        ("2027", 6.0, 6.0, FEBRUARY_2027 * 1000, 0.0, None),
    ]
    columns = "market_id opening_odds starting_odds priced_at opening_edge won"
    check(
        "starting_prices",
        columns,
        expected,
        history,
        runner_results=[("seconds", "1", "WINNER", 0)],
    )


def test_load_latency_accounts_for_every_tick(check):
    history = [
        {"as_of": T0_SECONDS + 10},
        {"as_of": T0_SECONDS + 500},
        {"timestamp": T0_SECONDS, "as_of": T0_SECONDS + 110},
        {"timestamp": LOCAL_MIDNIGHT, "as_of": LOCAL_MIDNIGHT // 1000 + 86_401},
        {"timestamp": FEBRUARY_2027 * 1000, "as_of": FEBRUARY_2027 + 7},
        *({"timestamp": invalid_ts} for invalid_ts in (None, 0, T0 + 2 * DAY_MS)),
    ]
    expected = [
        (DAY, 2, 60.0, 109.0, 110, 0),
        (NEXT_DAY, 1, 86_401.0, 86_401.0, 86_401, 1),
        (datetime.date(2027, 2, 7), 1, 7.0, 7.0, 7, 0),
        (None, 3, None, None, None, 0),
    ]
    check("load_latency", "*", expected, history)


def test_load_key_audit(check):
    lines = feed(
        change("c", 0, {"1.1": [runner(1, back=(2, 5)), runner(2, back=(2, 5))]}),
        change("c", 1, {"1.1": PRICED_RUNNERS}),
        change("c", 2, {"1.1": PRICED_RUNNERS}),
    )
    history = [{}, make_point(1, 2, total_matched=0.5)]
    catalogue = make_timed_replies((0, entry("1.1", 1.0, {1: "A", 2: "B"})))
    expected = [("1.1", 4, 2, 1, 1)]
    check(
        "load_key_audit",
        "*",
        expected,
        history,
        feed_lines=lines,
        catalogue_responses=catalogue,
    )


def test_history_feed_reconciliation(check):
    lines = feed(
        *(change("c", offset_ms, {"1.1": PRICED_RUNNERS}) for offset_ms in (0, 0, 1, 2))
    )
    matching = {"batb_amount": 5.0}
    zero_filled = {"batb_amount": 5.0, "batl_odds": 0.0}
    history = [
        matching,
        matching,
        make_point(1, 2, **matching),
        make_point(1, 2, **zero_filled),
        make_point(3, 2),
    ]
    check(
        "history_feed_reconciliation",
        "*",
        [("1.1", 4, 1, 1, 1, 1, 2)],
        history,
        feed_lines=lines,
    )


def test_logged_ticks_do_not_swap_tokens(check):
    lines = feed(
        change("top", 0, {"1.1": PRICED_RUNNERS}),
        image("i", 1, {"1.1": PRICED_RUNNERS}),
        change("c", 2, {"1.1": PRICED_RUNNERS}),
    )
    expected = [("image", None, T0), ("change", None, T0 + 1), ("change", "c", T0 + 2)]
    check("logged_ticks", "log_name image timestamp", expected, feed_lines=lines)


def test_load_lookup_cycle(check):
    april_start_ms = 1_711_929_600_000
    lines = [
        (
            1,
            1,
            to_local_datetime(april_start_ms - 1),
            change("c", 0, {"1.1": [*PRICED_RUNNERS, runner(2), runner(3)]}),
        ),
        (
            2,
            2,
            to_local_datetime(april_start_ms),
            change("c", 1, {"1.1": PRICED_RUNNERS, "1.2": PRICED_RUNNERS}),
        ),
    ]
    catalogue = make_timed_replies(
        (0, entry("1.1", 1.0, {1: "A", 2: "B"}), entry("1.2", 1.0, {1: "A"}))
    )
    expected = [
        (1, "1.1", 0, 3, 0, 2),
        (2, "1.1", 0, 4, 2, 1),
        (2, "1.2", 0, 1, 0, 1),
        (3, "1.1", 0, 4, 0, 1),
        (3, "1.2", 0, 1, 1, 0),
    ]
    check(
        "load_lookup_cycle",
        "*",
        expected,
        [{}],
        feed_lines=lines,
        catalogue_responses=catalogue,
    )


def test_catalogue_lag(check):
    lines = feed(
        *(
            change("c", offset_ms, {"1.1": PRICED_RUNNERS, "1.2": PRICED_RUNNERS})
            for offset_ms in (0, 1999, 2000)
        )
    )
    catalogue = make_timed_replies(
        (9, entry("1.1", 1.0, {})), (2, entry("1.1", 1.0, {}))
    )
    expected = [("1.1", 3, 2, 2000), ("1.2", 3, 3, None)]
    columns = "market_id ticks waiting_ticks lag_ms"
    check(
        "catalogue_lag",
        columns,
        expected,
        feed_lines=lines,
        catalogue_responses=catalogue,
    )


def test_capture_gaps(check):
    intervals = {1: (0, 100), 2: (10, 20), 3: (100, 150), 4: (151, 160)}
    lines = [
        (10 * n + i, n, to_local_datetime(T0 + offset_ms), "{}")
        for n in intervals
        for i, offset_ms in enumerate(intervals[n])
    ]
    check("capture_gaps", "*", [(T0 + 150, T0 + 151, 1, 4)], feed_lines=lines)


def test_subscribed_ticks(check):
    variants = {
        "unflagged": {},
        "not in play": {"inPlay": False},
        "other type": {"marketType": "match_odds"},
        "no sport": {"eventType": None},
        "cricket": {"eventType": {"id": 4}, "inPlay": True},
    }
    stale_entry = entry("not in play", 1.0, {}, inPlay=True)
    catalogue = make_timed_replies(
        (
            1,
            *(
                entry(market_id, 1.0, {}, **overrides)
                for market_id, overrides in variants.items()
            ),
        ),
        (0, stale_entry),
    )
    lines = feed(change("c", 0, dict.fromkeys([*variants, "unlisted"], PRICED_RUNNERS)))
    expected = [("unflagged", "2"), ("cricket", "4")]
    columns = "market_id eventtype_id"
    check(
        "subscribed_ticks",
        columns,
        expected,
        feed_lines=lines,
        catalogue_responses=catalogue,
    )


def test_runner_change_fields(check):
    fields = {"id": 7, "batb": [], "batl": None, "Ltp": 1.5, "note": "3"}
    expected = [("id", "7", None, None), ("batb", "[]", None, 0)]
    expected += [("Ltp", "1.5", 1.5, None), ("note", '"3"', None, None)]
    lines = feed(change("c", 0, {"1.1": [fields]}))
    check(
        "runner_change_fields",
        "bet_type value number entries",
        expected,
        feed_lines=lines,
    )


def test_runner_offers(check):
    runners = [
        (1, "ACTIVE", [(2, 5)], [(3, 6), (4, 7)]),
        (2, "active", [(9, 9)], []),
        (3, "ACTIVE", [], []),
    ]
    books = make_timed_replies(
        (1, book("1.1", 1.0, *runners)), (0, book("1.1", 99.0, runners[0]))
    )
    expected = [
        ("1", 0, True, 2.0, 3.0),
        ("1", 1, True, None, 4.0),
        ("2", 0, False, None, None),
        ("3", 0, True, None, None),
    ]
    columns = "selection_id level is_active back_price lay_price"
    check("runner_offers", columns, expected, book_responses=books)


def test_schedule_window_bounds_are_inclusive(check):
    start_times = [
        "03-31T20:59:59.999",
        "03-31T21:00:00.000",
        "04-01T09:00:00.000",
        "04-01T09:00:00.001",
    ]
    markets = (
        entry(str(n), 1.0, {}, start=f"2024-{start}Z")
        for n, start in enumerate(start_times)
    )
    tables = {
        "catalogue_responses": make_timed_replies((0, *markets)),
        "sport_responses": [(1, 0, *samples.SPORTS)],
    }
    check(
        "schedule_window",
        "market_id seconds_to_start",
        [("1", -10_800), ("2", 32_400)],
        **tables,
    )


def test_market_runner_lists(check):
    market = entry("1.1", 1.0, {3: " A-verse-B", 1: None, 2: "C"})
    catalogue = make_timed_replies(
        (0, market, market, entry("1.2", 1.0, {}), entry("1.3", 1.0, {None: None}))
    )
    expected = [("1.1", " A-verse-B-verse-C", "3-1-2"), ("1.3", "", "")]
    columns = "mkt_id runners_names runners_ids"
    check("market_runner_lists", columns, expected, catalogue_responses=catalogue)


def test_history_null_profile(spark, check):
    history = [{"image": None}, {"image": None}, {"runner_name": "", "batl_odds": 0.0}]
    null_counts = {"image": 2, "batb_amount": 3, "batl_odds": 2, "batl_amount": 3}
    column_names = samples.history(spark).columns
    expected = [
        (name, null_counts.get(name, 0), 3, name != "image") for name in column_names
    ]
    check(
        "history_null_profile",
        "column_name null_rows total_rows passed",
        expected,
        history,
    )


def test_history_duplicates(check):
    history = [
        {},
        {},
        {"as_of": AS_OF + 1, "image": None},
        {"batl_odds": 0.0},
        make_point(1, 2),
    ]
    history += [{"timestamp": None}] * 2
    expected = [(T0, 4, 2, 2, 2), (None, 2, 1, 1, 1)]
    check("history_duplicates", "timestamp n loads messages prices", expected, history)


def test_unmatched_ticks(check):
    lines = feed(
        change(
            "c",
            0,
            {"1.1": [runner(1), runner(2), runner(None)], "1.10": PRICED_RUNNERS},
        )
    )
    catalogue = make_timed_replies(
        (0, entry("1.1", 1.0, {2: "B"})), (1, entry("1.1", 1.0, {1: "A"}))
    )
    expected = [
        ("1.1", "2", "unknown_runner"),
        ("1.1", None, "missing_id"),
        ("1.10", "1", "unknown_market"),
    ]
    tables = {"feed_lines": lines, "catalogue_responses": catalogue}
    check("unmatched_ticks", "market_id id reason", expected, **tables)


def test_ticks_with_known_volume(check):
    lines = feed(
        *(
            change("c", offset_ms, {"1.1": PRICED_RUNNERS})
            for offset_ms in (999, 1000, 1999, DAY_MS)
        )
    )
    catalogue = make_timed_replies(
        (1, entry("1.1", 8.0, {}), entry("1.1", 7.0, {})), (2, entry("1.1", None, {}))
    )
    expected = [(T0 + 999, None, None), (T0 + 1000, T0_SECONDS + 1, 8.0)]
    expected += [(T0 + 1999, T0_SECONDS + 1, 8.0), (T0 + DAY_MS, T0_SECONDS + 2, None)]
    tables = {"feed_lines": lines, "catalogue_responses": catalogue}
    check(
        "ticks_with_known_volume",
        "timestamp fetched_at total_matched",
        expected,
        **tables,
    )


def test_liquidity_rollup(check):
    markets = [entry("1.9", 10_000.0, {}), entry("1.10", 10_000.0, {})]
    markets.append(entry("1.5", 10_001.0, {}, competition=None))
    expected = [
        ("competition", "Tennis", "Harbour Open", 2, 0, 20_000.0, "1.10"),
        ("competition", "Tennis", None, 1, 1, 10_001.0, "1.5"),
        ("sport", "Tennis", None, 3, 1, 30_001.0, "1.5"),
        ("all", None, None, 3, 1, 30_001.0, "1.5"),
    ]
    check(
        "liquidity_rollup",
        "*",
        expected,
        catalogue_responses=make_timed_replies((0, *markets), (1, *markets)),
    )


def test_market_overround(check):
    runners = [
        (1, "ACTIVE", [(2, 1), (9, 1)], [(1, 1)]),
        (2, "ACTIVE", [(1.25, 1)], [(2, 1)]),
    ]
    removed_runner = (3, "REMOVED", [(2, 1)], [(2, 1)])
    books = make_timed_replies(
        (
            0,
            book("1.1", 1.0, *runners, removed_runner),
            book("1.2", 1.0, runners[1], removed_runner),
        )
    )
    expected = [("1.1", 2, 1.3, None), ("1.2", 1, None, None)]
    columns = "market_id active_runners back_overround lay_overround"
    check("market_overround", columns, expected, book_responses=books)


def test_matched_volume_flow(check):
    snapshots = [
        (0, 10.0),
        (0, 5.0),
        (3599, 30.0),
        (3600, 20.0),
        (10_800, 45.0),
        (10_801, None),
    ]
    books = make_timed_replies(
        *((offset_s, book("1.1", volume)) for offset_s, volume in snapshots)
    )
    expected = [
        ("1.1", T0_SECONDS, 2, 30.0, None, 0),
        ("1.1", T0_SECONDS + 3600, 1, 30.0, 0.0, 1),
    ]
    expected.append(("1.1", T0_SECONDS + 10_800, 1, 45.0, 15.0, 0))
    check("matched_volume_flow", "*", expected, book_responses=books)


def test_load_growth_audit(check):
    history = [
        {},
        {},
        {"as_of": AS_OF + 1},
        {"as_of": AS_OF + 1, "timestamp": 1_800_000_000_000},
    ]
    history.append(make_point(1, 2, as_of=AS_OF + 2))
    expected = [(AS_OF, 2, 2, 1, T0, True), (AS_OF + 1, 2, 4, 1, T0, False)]
    check(
        "load_growth_audit",
        "*",
        [*expected, (AS_OF + 2, 1, 5, 1, T0 + 1, True)],
        history,
    )


def test_approx_busiest_markets(check):
    history = [{}] * 1496 + [{"market_id": "just"}] * 3 + [{"market_id": "rare"}]
    history.append({"market_id": "rare", "eventtype_name": None})
    expected = [
        ("Tennis", "1.1", 1500, 1496),
        ("Tennis", "just", 1500, 3),
        (None, "rare", 1, 1),
    ]
    check("approx_busiest_markets", "*", expected, history)


def test_price_bars(check):
    history = [
        make_point(0, 2),
        make_point(0, 3),
        make_point(5, 1),
        make_point(9, 7),
        make_point(59_999, 2.5),
        make_point(60_000, 4),
    ]
    expected = [
        ("1.1", "1", T0, 3.0, 7.0, 2.5, 2.5, 3),
        ("1.1", "1", T0 + 60_000, *[4.0] * 4, 1),
    ]
    check("price_bars", "*", expected, history)


def test_top_price_movers(check):
    history = [
        make_point(offset_ms, odds, id=str(n))
        for n in range(1, 11)
        for offset_ms, odds in [(0, 2), (1, 4)]
    ]
    history += [make_point(0, 10, id="big"), make_point(1, 2, id="big")]
    history.append(make_point(0, 1000, id="big", timestamp=LOCAL_MIDNIGHT))
    tied_rows = [
        (DAY, rank, runner_id, -0.25)
        for rank, runner_id in enumerate("1 10 2 3 4 5 6 7 8".split(), 2)
    ]
    check(
        "top_price_movers",
        "local_date place id shift",
        [(DAY, 1, "big", 0.4), *tied_rows],
        history,
    )


def test_runner_price_profile(check):
    history = [
        make_point(0, 4),
        make_point(HOUR_MS, 8),
        make_point(4 * HOUR_MS, 2),
        make_point(0, 3, id="2"),
    ]
    expected = [("1.1", "1", 3, 4.0, 2.0, 7.0, math.sqrt(5) * math.log(2), 0.75)]
    check(
        "runner_price_profile",
        "*",
        [*expected, ("1.1", "2", 1, 3.0, 3.0, None, 0.0, 0.0)],
        history,
    )


def test_spread_by_phase(check):
    quotes = [
        (0, 2.0),
        (0, 2.0),
        (1, 3.0),
        (HOUR_MS - 1, 1.5),
        (HOUR_MS, 4.0),
        (HOUR_MS, 1.0),
    ]
    history = [
        make_point(offset_ms, 2, batl_odds=lay_odds) for offset_ms, lay_odds in quotes
    ]
    history.append({"opendate": None, "batl_odds": 1.5})
    expected = [
        ("before", 3, 1, 0.25, 0.25),
        ("during", 1, 0, 1.0, 1.0),
        ("unknown", 1, 1, None, None),
    ]
    check(
        "spread_by_phase",
        "phase quotes crossed mean_spread median_spread",
        expected,
        history,
    )


def test_odds_calibration(check):
    history = [
        make_point(0, 2),
        make_point(1, 50),
        make_point(0, 2, id="2"),
        make_point(0, 2.5, id="3"),
        make_point(0, 2, id="4"),
    ]
    results = [
        ("1", "LOSER", 0),
        ("1", "WINNER", 1),
        ("2", "LOSER", 0),
        ("3", "LOSER", 0),
        ("4", "REMOVED", 0),
    ]
    expected = [(5, 2, 1, 0.5, 0.5, 0.25), (4, 1, 0, 0.4, 0.0, 0.16)]
    check(
        "odds_calibration",
        "*",
        expected,
        history,
        runner_results=[("1.1", *result) for result in results],
    )


def test_favourite_returns(check):
    history = [
        make_point(0, 3, id="10"),
        make_point(0, 3, id="9"),
        make_point(0, 2, market_id="alone"),
    ]
    history += [
        make_point(0, n, id=str(n), market_id="1.2", timestamp=LOCAL_MIDNIGHT)
        for n in (2, 5)
    ]
    results = [
        ("1.1", "10", "WINNER", 0),
        ("alone", "1", "WINNER", 0),
        ("1.2", "2", "LOSER", 0),
    ]
    expected = [(DAY, 1, 1, 3.0, 3.0), (NEXT_DAY, 1, 0, 0.0, 1.5)]
    check("favourite_returns", "*", expected, history, runner_results=results)


def test_stream_drop_replays(check):
    duplicate_key_image = image("a", 0, {"1.1": []})
    lines = feed(
        change("a", 0, {}),
        change(None, 0, {}),
        change("a", 1, {}),
        change(None, 0, {}),
        duplicate_key_image,
    )
    check(
        "stream_drop_replays",
        "line_id markets",
        [(1, 0), (2, 0), (3, 0), (4, 0)],
        feed_lines=lines,
    )


def test_stream_market_activity(check):
    withdrawal = change("b", 30_000, {"1.1": [runner(1, lay=(0, 0))]})
    lines = feed(
        withdrawal, withdrawal, change("late", 29_999, {"1.1": PRICED_RUNNERS})
    )
    expected = [
        ("1.1", T0 - 30_000, 1, 0, 5.0),
        ("1.1", T0, 3, 2, 5.0),
        ("1.1", T0 + 30_000, 2, 2, 0.0),
    ]
    check("stream_market_activity", "*", expected, feed_lines=lines)


def test_stream_feed_health(check):
    # The second line is intentionally truncated JSON.
    arrivals = [(0, change("a", 5, {})), (29_999, "{"), (30_000, change("b", 5, {}))]
    arrivals += [(30_001, f'{{"pt":{T0 + 9}}}'), (90_000, change("c", 6, {}))]
    lines = [
        (line_id, 1, to_local_datetime(T0 + offset_ms), body)
        for line_id, (offset_ms, body) in enumerate(arrivals)
    ]
    expected = [
        (T0_SECONDS, 2, 1, 1, T0 + 5, True),
        (T0_SECONDS + 30, 2, 0, 1, T0 + 5, False),
    ]
    check(
        "stream_feed_health",
        "*",
        [*expected, (T0_SECONDS + 90, 1, 0, 1, T0 + 6, True)],
        feed_lines=lines,
    )

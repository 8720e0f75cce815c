"""End-to-end load pipeline tests: idempotency, failure recovery and incremental loads."""

from __future__ import annotations

from pathlib import Path

import pytest

from oddsmill.definitions import build_sql_definition
from oddsmill.feed.ticks import saved_changes
from oddsmill.functions.times import DAY_MS
from oddsmill.history.store import import_history
from oddsmill.plans import queries
from oddsmill.plans.load import OddsLoad, StageFailed
from oddsmill.schemas import TICK_COLUMNS
from oddsmill.sources.tables import NO_HIGH_WATER_MARK, WriteAttemptLog
from oddsmill.sources.warehouse import Warehouse
from tests import samples
from tests.awkward import to_local_datetime, write_tables
from tests.compare import (
    assert_matches_definition,
    assert_same_rows,
    connect,
    with_read_counter,
    collect_sorted_rows,
)
from tests.samples import AS_OF, FEED, T0, TICKS, change, runner


def load(warehouse, feed=FEED, catalogue=None, as_of=AS_OF) -> OddsLoad:
    responses_df = samples.replies(warehouse.spark, catalogue or samples.catalogue())
    return OddsLoad(
        warehouse, samples.lines(warehouse.spark, feed), responses_df, as_of
    )


def read_loaded_ticks(warehouse) -> list[tuple]:
    return collect_sorted_rows(warehouse.history.read().select(*TICK_COLUMNS))


def assert_sample_is_loaded_once(warehouse) -> None:
    assert_same_rows(read_loaded_ticks(warehouse), TICKS[:5])
    assert collect_sorted_rows(warehouse.image_log.read().select("body")) == [
        (FEED[2],)
    ]
    assert collect_sorted_rows(warehouse.change_log.read().select("line_id")) == [
        (4,),
        (7,),
        (8,),
    ]
    assert collect_sorted_rows(warehouse.markets_seen.read()) == [
        ("1.100",),
        ("1.200",),
        ("1.300",),
    ]
    assert collect_sorted_rows(warehouse.waiting_ticks.read().select("market_id")) == [
        ("1.300",)
    ]
    assert warehouse.market_runners.read().count() == 4
    assert warehouse.landed_feed.quarantined().count() == 1


def test_load_is_idempotent_and_late_catalogue_releases_pending_ticks(warehouse):
    load(warehouse).run()
    initial_rows = collect_sorted_rows(warehouse.history.read())
    load(warehouse, as_of=AS_OF + 60).run()
    assert collect_sorted_rows(warehouse.history.read()) == initial_rows
    assert_sample_is_loaded_once(warehouse)

    load(
        warehouse, feed=[], catalogue=samples.catalogue() + samples.LATE_CATALOGUE
    ).run()
    assert_same_rows(read_loaded_ticks(warehouse), TICKS)
    assert warehouse.waiting_ticks.read().count() == 0


def test_overlapping_incremental_loads_match_full_load(warehouse):
    load(warehouse, FEED[:2]).run()
    assert read_loaded_ticks(warehouse) == []
    load(warehouse, FEED[:4]).run()
    load(warehouse).run()
    assert_sample_is_loaded_once(warehouse)


def test_loads_exactly_once_after_failure_in_each_stage(warehouse, monkeypatch):
    pipeline = load(warehouse)
    for index, stage in enumerate(pipeline.stages):
        for upstream_stage in pipeline.stages[:index]:
            upstream_stage()
        # Fail after the stage writes all its rows but before it records completion.
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(WriteAttemptLog, "finish", samples.fail)
            stage()
    pipeline.run()
    assert_sample_is_loaded_once(warehouse)


def test_stage_failure_reports_stage_name_and_aborts_run(warehouse, monkeypatch):
    monkeypatch.setattr("oddsmill.plans.load.newest_entries", samples.fail)
    with pytest.raises(StageFailed) as exc_info:
        load(warehouse).run()
    assert exc_info.value.stage == "update_markets"
    assert warehouse.market_runners.mark == NO_HIGH_WATER_MARK


def test_load_writes_lookup_requests_and_populates_tick_views(spark, warehouse):
    load(warehouse).run()
    request = warehouse.lookup_requests.read().first()
    assert tuple(request.filter) == (["1.100", "1.200", "1.300"], ["MATCH_ODDS"])

    session = spark.newSession()
    Warehouse(session, warehouse.root).publish_views()
    assert_same_rows(collect_sorted_rows(session.sql("SELECT * FROM ticks")), TICKS)
    assert_same_rows(
        collect_sorted_rows(session.sql("SELECT * FROM snapshot_ticks")), TICKS[:3]
    )
    assert_same_rows(
        collect_sorted_rows(session.sql("SELECT * FROM change_ticks")), TICKS[3:]
    )


def test_load_does_not_rewrite_unchanged_tables(warehouse):
    load(warehouse).run()
    all_files = samples.snapshot_files(warehouse.root)
    load(warehouse).run()
    assert samples.snapshot_files(warehouse.root) == all_files

    unchanged_tables = [
        "markets_seen",
        "lookup_requests",
        "newest_entries",
        "market_runners",
    ]
    files_before = [
        samples.snapshot_files(f"{warehouse.root}/{name}") for name in unchanged_tables
    ]
    new_change = change("C9", 9000, {"1.100": [runner(9, back=(2, 5))]})
    load(warehouse, [*FEED, new_change], as_of=AS_OF + 30).run()
    assert [
        samples.snapshot_files(f"{warehouse.root}/{name}") for name in unchanged_tables
    ] == files_before
    assert warehouse.waiting_ticks.held.read().count() == 1
    assert collect_sorted_rows(
        warehouse.history.read().filter("image = 'C9'").select("as_of")
    ) == [(AS_OF + 30,)]


def test_checkpoints_exclude_message_bodies(spark, warehouse, monkeypatch):
    dataframe_cls = type(spark.range(0))
    columns = set()
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: columns.update(df.columns) or original_checkpoint(df),
    )
    load(warehouse, FEED[:4]).run()
    load(warehouse).run()
    assert "line_id" in columns
    assert not columns & {"body", "mc"}


@pytest.mark.parametrize("data_set", ["awkward", "realistic"])
def test_loading_raw_files_matches_loading_equivalent_tables(
    spark, data_sets, tmp_path, data_set
):
    lines = (
        connect(data_sets[data_set])
        .sql(build_sql_definition("import_capture_files"))
        .fetchall()
    )
    feed = [
        (n, file, None, body)
        for folder, n, file, *_, body in lines
        if folder == "Streams"
    ]
    responses = [
        (n, ts, body)
        for folder, n, _, _, ts, _, body in lines
        if folder == "MatchInfos"
    ]
    data_dir = write_tables(tmp_path, feed_lines=feed, catalogue_responses=responses)
    result_df = queries.load_capture_files(spark, data_sets[data_set])
    assert_matches_definition(result_df, "ticks_with_loaded_details", data_dir)
    assert {row.loaded for row in result_df.select("loaded").collect()} == {True, False}


def test_lookup_cycle_prunes_unrelated_day_partitions(spark, tmp_path, monkeypatch):
    def import_and_corrupt_partition(history, df):
        import_history(history, df)
        (path,) = Path(history.path).glob("day=2024-01-06/*/*/*.parquet")
        path.write_text("corrupted on purpose: reading this day would fail")

    early = change(
        None, 0, {"1.1": [runner(1), runner(2), runner(None)], None: [runner(1)]}
    )
    late = change("c", 1, {"1.1": [runner(1)], "1.2": [runner(1)]})
    feed = [
        (1, 1, to_local_datetime(T0 - 1), early),
        (2, 2, to_local_datetime(T0), early),
        (3, 2, to_local_datetime(T0), late),
    ]
    catalogue_entries = [
        samples.entry(market, 1.0, {1: "Alder", 2: "Birch"})
        for market in ("1.1", "1.2")
    ]
    existing_rows = [{"image": None}, {"image": None}, {"timestamp": T0 + 5 * DAY_MS}]
    data_dir = write_tables(
        tmp_path,
        feed_lines=[*feed, feed[-1]],
        catalogue_responses=collect_sorted_rows(
            samples.replies(spark, [samples.reply(*catalogue_entries)])
        ),
        odds_history=collect_sorted_rows(samples.history(spark, *existing_rows)),
    )
    monkeypatch.setattr(queries, "import_history", import_and_corrupt_partition)
    assert collect_sorted_rows(
        queries.load_lookup_cycle(spark, data_dir, split_at=T0 // 1000)
    ) == [
        (1, "1.1", 0, 3, 0, 2),
        (2, "1.1", 0, 4, 2, 1),
        (2, "1.2", 0, 1, 0, 1),
        (3, "1.1", 0, 4, 0, 1),
        (3, "1.2", 0, 1, 1, 0),
    ]


def test_markets_and_pending_runners_are_listed_in_single_scan(
    spark, warehouse, monkeypatch
):
    read_counter = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        "oddsmill.plans.load.saved_changes",
        lambda source: with_read_counter(saved_changes(source), read_counter),
    )
    line = change(
        "c", 0, {"1.1": [runner(1)], "1.2": [runner(None)], None: [runner(1)]}
    )
    load(warehouse, [line, line]).run()
    assert set(collect_sorted_rows(warehouse.markets_seen.read())) == {
        ("1.1",),
        ("1.2",),
        (None,),
    }
    assert collect_sorted_rows(warehouse.waiting_ticks.awaited.read()) == [
        ("1.1", "1", "2024-01-01")
    ]
    # One scan builds both lists and another stores the pending ticks.
    assert read_counter.value == 2 * 6


def test_load_returns_only_appended_rows(warehouse):
    assert_same_rows(
        collect_sorted_rows(load(warehouse, FEED[:4]).run().select(*TICK_COLUMNS)),
        TICKS[:4],
    )
    assert_same_rows(
        collect_sorted_rows(load(warehouse).run().select(*TICK_COLUMNS)), TICKS[4:5]
    )
    assert load(warehouse).run().isEmpty()


def test_quality_checks_cover_shared_batch_and_stream_history(spark, tmp_path):
    split_ms = T0 + 5000
    new_change = change("C9", 9000, {"1.200": [runner(21, back=(4, 5))]})
    feed = [
        (n, 1, to_local_datetime(split_ms - (n < 4)), body)
        for n, body in enumerate([*FEED, new_change])
    ]
    data_dir = write_tables(
        tmp_path,
        feed_lines=feed,
        catalogue_responses=collect_sorted_rows(
            samples.replies(spark, samples.catalogue())
        ),
        odds_history=collect_sorted_rows(samples.history(spark, {}, {})),
        quality_checkpoints=[(4, T0 + 1500, 5)],
    )
    report_df = queries.shared_history_run(
        spark, data_dir, split_at=split_ms // 1000, as_of=AS_OF
    )
    expected = [
        ("batch", "row_growth", 6, 5, True),
        ("batch", "freshness", T0 + 1500, T0 + 1500, False),
        ("batch", "not_null", 1, None, False),
        ("stream", "row_growth", 8, 6, True),
        ("stream", "freshness", T0 + 9000, T0 + 1500, True),
        ("stream", "not_null", 2, None, False),
    ]
    for stage in ("batch", "stream"):
        expected.append((stage, "duplicates", 1, None, False))
        expected += [
            (stage, name, 0, None, True)
            for name in ("market_id_format", "epoch_range", "outliers")
        ]
    assert_same_rows(collect_sorted_rows(report_df), expected)
    assert spark.sql("SELECT * FROM odds_history").count() == 8

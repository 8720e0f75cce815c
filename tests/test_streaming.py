"""Tests for streaming job restarts, replayed batches and late-arriving data."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from oddsmill import schemas
from oddsmill.catalogue.entries import parse_entries
from oddsmill.catalogue.runners import build_runner_table
from oddsmill.functions.times import DAY_MS
from oddsmill.plans.load import lines_to_replies
from oddsmill.sources.inputs import Inputs
from oddsmill.streaming import books, ingest, live, monitors
from oddsmill.streaming.captures import import_captures
from oddsmill.streaming.job import read_parquet_stream, read_arrived
from oddsmill.streaming.replay import Replay, run_with_replays
from tests import samples
from tests.compare import assert_matches_definition, collect_sorted_rows
from tests.samples import FEED, T0, change, image, runner

JOBS = {
    "stream_drop_replays": ingest.DistinctMessages,
    "stream_odds_wide": ingest.WideStream,
    "stream_live_odds": live.LiveOdds,
    "stream_price_alerts": live.PriceAlerts,
    "stream_market_activity": monitors.MarketActivity,
    "stream_market_sessions": monitors.MarketSessions,
    "stream_feed_health": monitors.FeedHealth,
    "stream_book_activity": books.BookActivity,
}
ORDER_SENSITIVE_JOBS = (
    "stream_drop_replays",
    "stream_odds_wide",
    "stream_price_alerts",
)


class FeedInputDir:
    """An input directory that serves feed lines as a Parquet streaming source."""

    def __init__(self, spark, folder):
        folder.mkdir()
        self.spark = spark
        self.folder = str(folder)
        self.sent = 0
        self.stream = read_parquet_stream(spark, self.folder, schemas.FEED_LINES)

    def so_far(self):
        return read_arrived(self.spark, self.folder, schemas.FEED_LINES)

    def put(self, *bodies: str, day: int = 0):
        lines_df = samples.lines(self.spark, list(bodies), first_id=self.sent + 1)
        lines_df = lines_df.withColumn(
            "received_at", F.expr(f"received_at + INTERVAL {day} DAYS")
        )
        lines_df.coalesce(1).write.mode("append").parquet(self.folder)
        self.sent += len(bodies)

    def send(self, job, *bodies: str):
        self.put(*bodies)
        job.catch_up(self.stream)
        return job.result()


@pytest.fixture
def inbox(spark, tmp_path):
    return FeedInputDir(spark, tmp_path / "inbox")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def test_ticks_are_written_exactly_once_after_batch_failure(spark, data_sets, folder):
    lines_df = Inputs(spark, data_sets["awkward"]).feed_lines()
    replay = Replay(lines_df.repartition(4), "line_id", 2)
    job = ingest.TickStream(spark, folder)
    replay.deliver()
    job.catch_up(replay.stream)
    replay.deliver()
    max_line_id = lines_df.agg(F.max("line_id")).first()[0]
    failing_expr = F.expr(
        f"if(line_id = {max_line_id}, raise_error('made-up outage'), body)"
    )
    with pytest.raises(StreamingQueryException, match="outage"):
        job.catch_up(replay.stream.withColumn("body", failing_expr))
    job.catch_up(replay.stream)
    assert_matches_definition(job.result(), "stream_ticks", data_sets["awkward"])


@pytest.mark.parametrize("name", sorted(JOBS.keys() - {"stream_book_activity"}))
def test_batch_does_not_list_or_rewrite_earlier_output(
    spark, inbox, folder, monkeypatch, configure, name
):
    configure({"spark.sql.shuffle.partitions": 1})
    runners_df = samples.sample_runners(spark)
    extra_args = {
        "stream_live_odds": [samples.fail],
        "stream_odds_wide": [lambda: runners_df],
    }
    job = JOBS[name](spark, folder, *extra_args.get(name, []))
    file_lookups = samples.record_file_lookups(monkeypatch)
    io_costs, previous_files = [], set()
    for day in range(4):
        file_lookups.clear()
        doubled_odds = {"1.100": [runner(9, back=(2 ** (day + 1), 5))]}
        inbox.put(change("c", day * DAY_MS, doubled_odds), day=day)
        job.catch_up(inbox.stream)
        accessed_partitions = {
            part
            for path in file_lookups
            for part in path.split("/")
            if part.startswith("day=")
        }
        assert accessed_partitions <= {f"day=2024-01-0{day + 1}"}
        current_files = set(Path(folder).rglob("*.parquet"))
        rows_written = sum(
            pq.read_metadata(path).num_rows for path in current_files - previous_files
        )
        io_costs.append((sum("*" in pattern for pattern in file_lookups), rows_written))
        previous_files = current_files
    assert io_costs[1] == io_costs[2] == io_costs[3]
    assert io_costs[3][1] > 0


@pytest.mark.parametrize("ahead", ["books", "feed"])
def test_book_activity_is_independent_of_stream_arrival_order(
    spark, data_sets, folder, ahead
):
    inputs = Inputs(spark, data_sets["awkward"])
    job = books.BookActivity(spark, folder)
    replays = {
        "books": Replay(inputs.book_replies(), "response_id", deliveries=1),
        "feed": Replay(inputs.feed_lines(), "line_id", deliveries=1),
    }
    replays[ahead].deliver()
    job.catch_up(*(replay.stream for replay in replays.values()))
    result_df = run_with_replays(job, *replays.values())
    assert_matches_definition(result_df, "stream_book_activity", data_sets["awkward"])
    assert result_df.filter("updates > 0").count() > 0


def test_message_log_processes_each_capture_once_across_restarts(
    spark, inbox, folder, tmp_path
):
    assert inbox.send(ingest.MessageLog(spark, folder), *FEED[:4]).count() == 2
    inbox.send(ingest.MessageLog(spark, folder), *FEED[4:])
    job = ingest.MessageLog(spark, folder)
    query = job.start(inbox.stream)
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 0
    logged_rows = collect_sorted_rows(job.result().select("line_id", "body"))
    assert logged_rows == [(n, FEED[n - 1]) for n in (3, 4, 5, 7, 8)]
    assert {path.name for path in tmp_path.glob("job/log/kind=*")} == {
        "kind=image",
        "kind=change",
    }


def test_running_job_quarantines_malformed_lines(spark, inbox, folder):
    job = ingest.TickStream(spark, folder)
    query = job.start(inbox.stream, every="100 milliseconds")
    try:
        samples.lines(spark, FEED).coalesce(1).write.mode("append").parquet(
            inbox.folder
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.result().count() == 7
    assert collect_sorted_rows(job.quarantined()) == [(9, FEED[8])]


def test_live_odds_ignore_late_ticks_and_drop_runners_missing_from_image(
    spark, inbox, folder
):
    job = live.LiveOdds(spark, folder, archive=samples.fail)

    def send_and_collect_odds(body: str) -> list[tuple]:
        return collect_sorted_rows(inbox.send(job, body).select("id", "batb_odds"))

    both_runners = {"1.1": [runner(1, back=(2, 5)), runner(2, back=(3, 5))]}
    assert send_and_collect_odds(image("a", 10, both_runners)) == [
        ("1", 2.0),
        ("2", 3.0),
    ]
    assert send_and_collect_odds(image("b", 30, {"1.1": [runner(1, back=(4, 5))]})) == [
        ("1", 4.0)
    ]
    job.compact()
    assert collect_sorted_rows(job.updates.read().select("id")) == [("1",)]
    assert send_and_collect_odds(change("c", 20, both_runners)) == [("1", 4.0)]


def test_live_odds_revert_to_previous_price_when_later_duplicate_has_no_odds(
    spark, inbox, folder
):
    job = live.LiveOdds(spark, folder, inbox.so_far)
    priced_messages = [
        change("c", n, {"1.1": [runner(1, back=(n, 5))]}) for n in (2, 3)
    ]
    assert inbox.send(job, *priced_messages).first().batb_odds == 3
    incomplete_duplicate = change("c", 3, {"1.1": [{"id": 1, "batb": [[1]]}]})
    assert inbox.send(job, incomplete_duplicate).first().batb_odds == 2
    assert (
        live.LiveOdds(spark, folder, archive=samples.fail).result().first().batb_odds
        == 2
    )


def test_live_odds_retain_stored_price_when_update_has_no_odds(spark, inbox, folder):
    job = live.LiveOdds(spark, folder, archive=samples.fail)
    inbox.send(job, change("a", 1, {"1.1": [runner(1, back=(2.5, 9))]}))
    current_odds_df = inbox.send(
        job, change("b", 2, {"1.1": [{"id": 1, "batb": [[0]]}]})
    )
    assert collect_sorted_rows(current_odds_df) == [
        ("1.1", "1", 2.5, 9.0, None, None, T0 + 2)
    ]
    job.compact()
    assert collect_sorted_rows(job.updates.read().select("back.entry", "batch_id")) == [
        ([0, 2.5, 9], 1)
    ]


def test_late_event_merges_two_sessions(spark, inbox, folder):
    job = monitors.MarketSessions(spark, folder)
    markets = {"1.1": []}
    assert (
        inbox.send(job, image("a", 0, markets), change("c", 60_000, markets)).count()
        == 2
    )
    merged_df = inbox.send(job, change("b", 30_000, markets))
    assert collect_sorted_rows(merged_df) == [("1.1", T0, T0 + 60_000, 3, 1)]


def test_alerts_use_last_accepted_quote_after_restart(spark, inbox, folder):
    def make_quote(offset_ms: int, odds: float) -> str:
        return change("c", offset_ms, {"1.1": [runner(1, back=(odds, 5))]})

    assert (
        inbox.send(
            live.PriceAlerts(spark, folder), make_quote(10, 2), make_quote(20, 2.4)
        ).count()
        == 0
    )
    alerts_df = inbox.send(
        live.PriceAlerts(spark, folder),
        make_quote(15, 9),
        make_quote(20, 9),
        make_quote(30, 3),
    )
    assert collect_sorted_rows(alerts_df) == [("1.1", "1", T0 + 30, 5, 2.4, 3.0, 0.25)]


def test_raw_capture_files_are_numbered_in_order_and_imported_once(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": 2000})
    raw_dir = tmp_path / "raw"
    bodies = [change(str(n), n, {}) for n in range(300)]
    raw_dir.mkdir()

    def write_capture(filename: str, lines: list[str], mtime: int) -> None:
        (raw_dir / filename).write_bytes("\r\n".join(lines).encode())
        os.utime(raw_dir / filename, (mtime, mtime))

    write_capture("b.json", bodies[:200], 1000)
    write_capture("a.json", bodies[200:250], 2000)
    write_capture("notes.txt", ["not a capture"], 2000)
    import_captures(spark, str(raw_dir), str(tmp_path / "job"))
    write_capture("c.json", bodies[250:], 3000)
    import_job = import_captures(spark, str(raw_dir), str(tmp_path / "job"))
    lines_df = import_job.result()
    assert import_job.as_feed_lines(after=0).count() == 50

    assert [row.body for row in lines_df.orderBy("line_id").collect()] == bodies
    assert lines_df.select("capture_id").distinct().count() == 3
    fetch_counts_df = lines_to_replies(lines_df).groupBy("fetched_at").count()
    assert collect_sorted_rows(fetch_counts_df) == [(1000, 200), (2000, 50), (3000, 50)]

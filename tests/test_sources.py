"""Tests for table storage, the landing zone and the shared scratch directory."""

from __future__ import annotations

import gzip
import json
import types
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PySparkException

from oddsmill import schemas, session
from oddsmill.functions.times import DAY_MS
from oddsmill.settings import BROADCAST_LIMIT
from oddsmill.sources.landing import CATALOGUE, FEED, LandingZone
from oddsmill.sources.partitioned import (
    UNDATED_PARTITION,
    AppendTable,
    DailyTable,
    BatchStats,
    day_partition_expr,
)
from oddsmill.sources.replies import record_failures
from oddsmill.sources.tables import NO_HIGH_WATER_MARK, WriteAttemptLog, Table
from oddsmill.sources.uploads import UploadedLines
from tests import samples
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.samples import T0, snapshot_files, make_dataframe

SCHEMA = "name string, n bigint"
MESSAGES = [samples.FEED[index] for index in (2, 3, 4, 6, 7)]


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), SCHEMA)


@pytest.fixture
def daily(spark, tmp_path):
    return DailyTable(
        spark,
        str(tmp_path / "daily"),
        SCHEMA,
        {"day": day_partition_expr(f"{T0} + n * {DAY_MS}")},
    )


def failing_rows(spark):
    return spark.range(4, numPartitions=4).selectExpr(
        "if(id = 3, raise_error('lost'), 'new') AS name", "id AS n"
    )


def test_table_reads_latest_version_after_replace(spark, table):
    assert (table.read().count(), table.read().columns, table.mark) == (
        0,
        ["name", "n"],
        NO_HIGH_WATER_MARK,
    )
    first_version_df = table.replace(
        make_dataframe(spark, [(1, "gone", "x")], "n bigint, name string, other string")
    )
    table.replace(table.read().selectExpr("n + 1 AS n", "'kept' AS name"), mark=7)
    assert (collect_sorted_rows(table.read()), table.mark) == ([("kept", 2)], 7)
    assert collect_sorted_rows(first_version_df) == [("gone", 1)]


def test_daily_partition_contains_latest_overwrite_and_later_appends(spark, daily):
    assert (daily.read().count(), daily.read().columns, daily.days()) == (
        0,
        ["name", "n"],
        [],
    )
    daily.append(
        make_dataframe(
            spark, [("gone", 0), ("emptied", 1), ("other", 2), ("odd", None)], SCHEMA
        )
    )
    daily.replace(
        make_dataframe(spark, [("kept", 0)], SCHEMA), ["2024-01-01", "2024-01-02"]
    )
    daily.append(
        make_dataframe(
            spark, [(0, "added", "x")], "n bigint, name string, other string"
        )
    )
    assert collect_sorted_rows(daily.read()) == [
        ("added", 0),
        ("kept", 0),
        ("odd", None),
        ("other", 2),
    ]
    assert collect_sorted_rows(
        daily.read(day=[UNDATED_PARTITION, "2024-01-02", "2030-01-01"])
    ) == [("odd", None)]


def test_failed_write_leaves_table_unchanged(spark, table, daily):
    table.replace(make_dataframe(spark, [("old", 1)], SCHEMA), mark=4)
    daily.append(table.read())
    for write in (table.replace, daily.replace, daily.append):
        with pytest.raises(PySparkException):
            write(failing_rows(spark))
    assert (collect_sorted_rows(table.read()), table.mark) == ([("old", 1)], 4)
    assert collect_sorted_rows(daily.read()) == [("old", 1)]


def test_uncommitted_files_are_ignored(spark, table, daily, monkeypatch):
    for target_table, committer_cls in [(table, WriteAttemptLog), (daily, DailyTable)]:
        target_table.replace(make_dataframe(spark, [("old", 1)], SCHEMA))
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(committer_cls, "finish", samples.fail)
            target_table.replace(
                make_dataframe(spark, [("half", 1), ("half", 2)], SCHEMA)
            )
        assert collect_sorted_rows(target_table.read()) == [("old", 1)]
        target_table.replace(make_dataframe(spark, [("new", 2)], SCHEMA))
        assert collect_sorted_rows(target_table.read()) == [("new", 2)]


def test_append_does_not_commit_orphaned_task_files(spark, tmp_path):
    append_table = AppendTable(spark, str(tmp_path), SCHEMA)
    df = make_dataframe(spark, [("once", 1)], SCHEMA)
    df.write.parquet(f"{tmp_path}/_temporary/0/task_202401010000000000_0001_m_000000")
    append_table.append(df)
    assert collect_sorted_rows(append_table.read()) == [("once", 1)]


def test_batch_stats_filter_by_value_for_small_batches_and_by_range_otherwise(
    spark, configure
):
    stored_df = make_dataframe(
        spark, [(None,), *((n,) for n in range(1000))], "n bigint"
    )

    def get_retained_values(values: list) -> set:
        batch_df = make_dataframe(spark, [(value,) for value in values], "n bigint")
        return {row.n for row in BatchStats(batch_df, "n").narrow(stored_df).collect()}

    for values in ([0, 501, 503, None], [], [None], list(range(0, 1000, 10))):
        assert get_retained_values(values) == set(values)
    configure({BROADCAST_LIMIT.key: 0})
    assert get_retained_values([501, 503, None]) == {501, 502, 503, None}


def test_current_version_lookup_does_not_list_earlier_versions(
    spark, table, monkeypatch
):
    for version in range(3000):
        Path(table.path, "_attempts", str(version), f"mark={version}").mkdir(
            parents=True
        )
    file_lookups = samples.record_file_lookups(monkeypatch)
    assert table.mark == 2999
    assert len(file_lookups) <= 25
    assert [pattern for pattern in file_lookups if "*" in pattern] == [
        f"{table.path}/_attempts/2999/mark=*"
    ]


def test_write_raises_on_missing_column(spark, table, daily):
    for write in (table.replace, daily.append):
        with pytest.raises(AnalysisException):
            write(spark.range(1).selectExpr("id AS n"))


def test_upload_line_ids_are_stable_across_incremental_loads_and_retries(
    spark, tmp_path, monkeypatch
):
    # Synthetic uploads; one line intentionally contains two concatenated JSON objects.
    uploads = [
        (7, "Streams/sub/a.json", 70, '{"mc":[]}\r\n \t\r\r {"op":1} \n{}{}'),
        (3, "Streams/a.json", 30, '\n{"mc":[]}\n'),
        (4, "Streams/null.json", 40, None),
        (5, "Streams/a.JSON", 50, "{}"),
        (6, "MatchInfos/a.json", 60, "{}"),
    ]
    files_df = make_dataframe(spark, uploads, schemas.CAPTURE_FILES)
    uploaded_lines = UploadedLines(spark, str(tmp_path), FEED)
    uploaded_lines.add(files_df.filter("file_id < 5"))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(WriteAttemptLog, "finish", samples.fail)
        uploaded_lines.add(files_df)
    uploaded_lines.add(files_df)
    snapshot = snapshot_files(tmp_path)
    uploaded_lines.add(files_df)
    assert snapshot_files(tmp_path) == snapshot
    assert collect_sorted_rows(uploaded_lines.read()) == [
        ("Streams", 1, 3, 2, 30, "message", '{"mc":[]}'),
        ("Streams", 2, 7, 1, 70, "message", '{"mc":[]}'),
        ("Streams", 3, 7, 4, 70, "control", ' {"op":1} '),
        ("Streams", 4, 7, 5, 70, "malformed", "{}{}"),
    ]


def test_bare_landing_preserves_raw_bodies_and_quarantines_malformed_lines(
    spark, tmp_path
):
    padded_body = ' {"mc": [], "note": "é, \\"quoted\\"\\n"}\t'
    landing = LandingZone(spark, str(tmp_path), FEED, bare=True)
    landing.land(samples.lines(spark, [*samples.FEED, padded_body, padded_body]))

    file_contents = [
        path.read_text("utf-8") for path in (tmp_path / "Streams").glob("*/*.json")
    ]
    expected = sorted([*MESSAGES, padded_body, padded_body])
    assert sorted("".join(file_contents).splitlines()) == expected
    assert sorted(row.body for row in landing.read().collect()) == expected
    assert collect_sorted_rows(landing.quarantined()) == [("feed", 9, samples.FEED[8])]


def test_catalogue_landing_preserves_error_responses_and_ids(spark, tmp_path):
    landing = LandingZone(spark, str(tmp_path), CATALOGUE)
    responses_df = samples.replies(spark, [*samples.catalogue(), None, "[]"])
    landing.land(responses_df)
    assert collect_sorted_rows(landing.read()) == collect_sorted_rows(
        responses_df.filter("response_id <= 2")
    )
    assert collect_sorted_rows(landing.quarantined()) == [
        ("catalogue", 3, None),
        ("catalogue", 4, "[]"),
    ]


@pytest.mark.parametrize("bare", [True, False])
def test_landing_is_idempotent_and_append_only(spark, tmp_path, bare):
    landing = LandingZone(spark, str(tmp_path), FEED, bare)
    landing.land(samples.lines(spark, samples.FEED[:4]))
    initial_snapshot = snapshot_files(tmp_path)
    landing.land(samples.lines(spark, samples.FEED[:4]))
    assert snapshot_files(tmp_path) == initial_snapshot

    landing.land(samples.lines(spark, samples.FEED))
    assert initial_snapshot.items() <= snapshot_files(tmp_path).items()
    assert sorted(row.body for row in landing.read().collect()) == sorted(MESSAGES)
    assert landing.read(after=0).count() == 3


def test_landing_can_be_retried_after_failed_commit(spark, tmp_path, monkeypatch):
    landing = LandingZone(spark, str(tmp_path), FEED)
    lines_df = samples.lines(spark, samples.FEED)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(WriteAttemptLog, "finish", samples.fail)
        landing.land(lines_df)
    assert landing.read().count() == 0
    landing.land(lines_df)
    assert collect_sorted_rows(landing.read()) == collect_sorted_rows(
        lines_df.filter("line_id IN (3, 4, 5, 7, 8)")
    )
    assert landing.quarantined().count() == 1


def test_landing_writes_gzip_and_also_reads_uncompressed_files(spark, tmp_path):
    landing = LandingZone(spark, str(tmp_path), FEED)
    landing.land(samples.lines(spark, samples.FEED))
    batch_dir = next((tmp_path / "Streams").iterdir())
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in batch_dir.glob("part-*")
    )
    assert sorted(
        json.loads(line)["body"] for line in decompressed.splitlines()
    ) == sorted(MESSAGES)
    (batch_dir / "plain.json").write_bytes(decompressed)
    assert sorted(row.body for row in landing.read().collect()) == sorted(2 * MESSAGES)


def test_landing_reads_only_json_files(spark, tmp_path):
    landing = LandingZone(spark, str(tmp_path), FEED)
    landing.land(samples.lines(spark, samples.FEED))
    (next((tmp_path / "Streams").iterdir()) / "notes.txt").write_text("not a document")
    assert landing.read().count() == len(MESSAGES)


def test_failed_responses_are_stored_once_with_their_bodies(spark, warehouse):
    # Synthetic responses; one is intentionally truncated.
    bodies = ['{"result":[],"error":{}}', '{"error":{"code":7}}', "{}", "{", None]
    for _ in range(2):
        record_failures(warehouse.failed_replies, book=samples.replies(spark, bodies))
    failures_df = warehouse.failed_replies.read().select("reason", "error_code", "body")
    reasons = ["error", "no_result", "malformed", "no_body"]
    assert_same_rows(
        collect_sorted_rows(failures_df),
        zip(reasons, [7, None, None, None], bodies[1:], strict=True),
    )


def make_fake_session(master: str, conf: dict):
    context = types.SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return types.SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_path_uses_configured_checkpoint_dir():
    cluster_session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert session.new_scratch_path(cluster_session).startswith(
        "hdfs:///shared/oddsmill-"
    )


def test_shared_dir_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(session.get_shared_dir(make_fake_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(make_fake_session("yarn", {}))

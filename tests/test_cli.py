"""Test the CLI end to end: initial load, data quality checks, maintenance and SQL."""

from __future__ import annotations

import re
import types
from pathlib import Path

import pytest

from oddsmill.cli import main
from oddsmill.history.store import import_history
from oddsmill.registry import discover_queries
from oddsmill.sources.warehouse import Warehouse
from tests import samples
from tests.awkward import write_tables
from tests.compare import assert_same_rows, collect_sorted_rows


@pytest.fixture
def data(spark, tmp_path) -> str:
    feed = collect_sorted_rows(samples.lines(spark, samples.FEED))
    catalogue = collect_sorted_rows(samples.replies(spark, samples.catalogue()))
    return write_tables(tmp_path, feed_lines=feed, catalogue_responses=catalogue)


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    query_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert query_names == list(discover_queries())


def test_every_query_is_documented():
    page = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"^### (\w+)$", page, re.MULTILINE)) == sorted(
        discover_queries()
    )


def test_query_writes_its_result(spark, data):
    assert main(["query", "feed_ticks", "--data", data, "--output", f"{data}/out"]) == 0
    assert_same_rows(
        collect_sorted_rows(spark.read.parquet(f"{data}/out")), samples.TICKS
    )


def test_query_options_can_be_set(spark, data):
    options = [
        "--data",
        data,
        "--output",
        f"{data}/out",
        "--set",
        f"now={samples.T0 // 1000}",
    ]
    assert main(["query", "odds_as_of", *options]) == 0
    prices = spark.read.parquet(f"{data}/out").select("id", "batb_odds")
    assert_same_rows(
        collect_sorted_rows(prices), [("9", 1.5), ("10", 2.9), ("21", 4.0)]
    )


def test_warehouse_load_maintenance_checks_and_streaming(spark, data, capsys):
    warehouse_args = ["--warehouse", f"{data}/warehouse"]
    load_command = ["load", "--data", data, "--as-of", str(samples.AS_OF)]
    for command in (load_command, ["compact"], ["backfill"]):
        assert main([*command, *warehouse_args]) == 0
    history_df = Warehouse(spark, warehouse_args[1]).history.read().drop("change_date")
    assert collect_sorted_rows(history_df) == collect_sorted_rows(
        samples.sample_wide_table(spark)
    )

    # One market has no competition, which fails the null check.
    assert main(["check", *warehouse_args]) == 1
    assert (
        main(["sql", *warehouse_args, "SELECT max(runner_name) FROM odds_history"]) == 0
    )
    assert "Cedar" in capsys.readouterr().out

    new_message = samples.change(
        "C9", 9000, {"1.200": [samples.runner(22, back=(2, 5))]}
    )
    samples.lines(spark, [*samples.FEED, new_message]).write.parquet(f"{data}/inbox")
    assert (
        main(["follow", "odds-wide", "--feed", f"{data}/inbox", *warehouse_args]) == 0
    )
    assert capsys.readouterr().out.count("Birch-Lane") == 2
    assert main(["check", *warehouse_args]) == 1
    assert re.search(r"row_growth *\|6 *\|5 *\|true", capsys.readouterr().out)


def test_checks_accept_timestamps_up_to_current_time(spark, warehouse, monkeypatch):
    february_2027 = 1_802_000_000
    import_history(
        warehouse.history, samples.history(spark, {"timestamp": february_2027 * 1000})
    )
    monkeypatch.setattr(
        "oddsmill.cli.time", types.SimpleNamespace(time=lambda: february_2027)
    )
    assert main(["check", "--warehouse", warehouse.root]) == 0


def test_loads_raw_capture_files(spark, tmp_path):
    for subdir, bodies in [
        ("Streams", samples.FEED),
        ("MatchInfos", samples.catalogue()),
    ]:
        (tmp_path / subdir).mkdir()
        (tmp_path / subdir / "capture.json").write_text("\r\n".join(bodies))
    root = str(tmp_path / "warehouse")
    as_of = str(samples.AS_OF)
    assert (
        main(
            ["load", "--captures", str(tmp_path), "--warehouse", root, "--as-of", as_of]
        )
        == 0
    )
    history_df = Warehouse(spark, root).history.read().drop("change_date")
    assert collect_sorted_rows(history_df) == collect_sorted_rows(
        samples.sample_wide_table(spark)
    )


@pytest.mark.parametrize(
    "command",
    [
        "follow book-activity --feed feed --warehouse warehouse",
        "query odds_as_of --data data --set stake=5",
        "query odds_as_of --data data --set now=soon",
    ],
)
def test_rejects_invalid_arguments(command):
    with pytest.raises(SystemExit):
        main(command.split())

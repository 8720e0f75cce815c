"""Hand-written synthetic sample data and test data builders."""

from __future__ import annotations

import json
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from oddsmill import schemas
from oddsmill.catalogue.entries import parse_entries
from oddsmill.catalogue.runners import build_runner_table
from oddsmill.history.wide import build_runner_index, build_wide_rows
from oddsmill.session import materialize
from oddsmill.sources import files
from tests.awkward import to_arrow_table, to_local_datetime

T0 = 1_704_067_200_000
AS_OF = 1_704_070_800


def make_dataframe(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a JVM-backed DataFrame, so reading it starts no Python workers."""
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def runner(runner_id, back=None, lay=None) -> dict:
    """Build a runner change; ``back`` and ``lay`` are (odds, amount) pairs."""
    return {"id": runner_id, "batb": back and [[0, *back]], "batl": lay and [[0, *lay]]}


def change(
    token: str, offset_ms: int, markets: dict[str, list[dict]], kind: str = "clk"
) -> str:
    """Build a change message published ``offset_ms`` after ``T0``."""
    market_changes = [
        {"id": market_id, "rc": runners} for market_id, runners in markets.items()
    ]
    return json.dumps({kind: token, "pt": T0 + offset_ms, "mc": market_changes})


def image(token: str, offset_ms: int, markets: dict[str, list[dict]]) -> str:
    """Build an image (initial snapshot) message."""
    return change(token, offset_ms, markets, kind="initialClk")


def entry(market_id: str, volume: float | None, runners: dict, **fields) -> dict:
    """Build a catalogue entry for a tennis match."""
    start = fields.pop("start", "2024-01-01T02:00:00.000Z")
    return {
        "marketId": market_id,
        "marketStartTime": start,
        "totalMatched": volume,
        "competition": {"name": "Harbour Open"},
        "eventType": {"id": "2", "name": "Tennis"},
        "event": {"name": fields.pop("name", "Alder v Birch-Lane"), "openDate": start},
        "runners": [
            {"selectionId": selection_id, "runnerName": name}
            for selection_id, name in runners.items()
        ],
    } | fields


def book(market_id: str, volume: float, *runners: tuple) -> dict:
    """Build a market book from (id, status, back, lay) runners with (price, size) offers."""

    def build_offers(pairs: list[tuple]) -> list[dict]:
        return [{"price": price, "size": size} for price, size in pairs]

    runner_books = [
        {
            "selectionId": selection_id,
            "status": status,
            "ex": {
                "availableToBack": build_offers(back),
                "availableToLay": build_offers(lay),
            },
        }
        for selection_id, status, back, lay in runners
    ]
    return {"marketId": market_id, "totalMatched": volume, "runners": runner_books}


def reply(*items: dict) -> str:
    """Build the JSON body of a successful API response."""
    return json.dumps({"result": list(items)})


def lines(
    spark: SparkSession, bodies: list[str], first_id: int = 1, capture: int = 1
) -> DataFrame:
    """Create a DataFrame of feed lines for a single capture."""
    rows = [
        (first_id + i, capture, to_local_datetime(T0 + 5000), body)
        for i, body in enumerate(bodies)
    ]
    return make_dataframe(spark, rows, schemas.FEED_LINES)


def replies(
    spark: SparkSession,
    bodies: list[str | None],
    first_id: int = 1,
    fetched_at: int = T0 // 1000,
) -> DataFrame:
    """Create a DataFrame of lookup responses with the same ``fetched_at`` second."""
    rows = [(first_id + i, fetched_at, body) for i, body in enumerate(bodies)]
    return make_dataframe(spark, rows, schemas.REPLIES)


def points(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Create price points for one market from (runner ID, offset in ms, price) tuples."""
    point_rows = [
        ("1.1", runner_id, T0 + offset, float(price))
        for runner_id, offset, price in rows
    ]
    return make_dataframe(
        spark, point_rows, "market_id string, id string, timestamp bigint, price double"
    )


# Line 5 duplicates line 4 with its keys reordered, and the last line is intentionally truncated.
FEED = [
    '{"op":"connection"}',
    '{"op":"status"}',
    image(
        "I0",
        0,
        {
            "1.100": [
                runner(9, (1.5, 100), (1.52, 80)),
                runner(10, (2.9, 40), (3, 25)),
            ],
            "1.200": [runner(21, (4, 10))],
        },
    ),
    '{"clk":"C1","pt":1704067201500,"mc":[{"id":"1.100","rc":[{"id":9,"batb":[[0,1.51,60]]}]}]}',
    '{"pt":1704067201500,"clk":"C1","mc":[{"rc":[{"batb":[[0,1.51,6e1]],"id":"9"}],"id":"1.100"}]}',
    '{"kind":"HEARTBEAT","clk":"C2","pt":1704067202000}',
    change("C3", 3000, {"1.100": [runner(10, lay=(0, 0))], "1.200": []}),
    change("status", 4000, {"1.300": [runner(31, lay=(6, 5))]}),
    '{"clk":"C5","pt":17040',
]

TICKS = [
    ("1.100", "I0", T0, "9", 1.5, 100.0, 1.52, 80.0),
    ("1.100", "I0", T0, "10", 2.9, 40.0, 3.0, 25.0),
    ("1.200", "I0", T0, "21", 4.0, 10.0, None, None),
    ("1.100", "C1", T0 + 1500, "9", 1.51, 60.0, None, None),
    ("1.100", "C3", T0 + 3000, "10", None, None, 0.0, 0.0),
    ("1.300", "status", T0 + 4000, "31", None, None, 6.0, 5.0),
]


def catalogue(
    first_volume: float = 15000.5, second_volume: float | None = 10000.0
) -> list[str]:
    """Return catalogue responses for the first two sample markets and one failed lookup."""
    first = entry("1.100", first_volume, {9: " Alder ", 10: "Birch-Lane"})
    second = entry(
        "1.200",
        second_volume,
        {21: "Cedar", 22: "Dune"},
        name="Cedar @ Dune",
        start="2023-12-31T23:30:00.000Z",
        competition=None,
    )
    return [reply(first, second), '{"error":{"message":"bad request"}}']


LATE_CATALOGUE = [reply(entry("1.300", 50.0, {31: "Elm"}))]

SPORTS = [reply({"eventType": {"id": 2, "name": "Tennis"}})]


def sample_runners(spark: SparkSession, **volumes) -> DataFrame:
    """Build the runner table from the sample catalogue."""
    return build_runner_table(
        parse_entries(replies(spark, catalogue(**volumes))), AS_OF
    )


def sample_wide_table(spark: SparkSession, **volumes) -> DataFrame:
    """Build the five-row wide table from the sample ticks and runners."""
    ticks = make_dataframe(spark, TICKS, schemas.TICKS)
    return materialize(
        build_wide_rows(ticks, build_runner_index(sample_runners(spark, **volumes)))
    )


def history(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Create one history row per dict of overrides, starting from a valid default row."""
    defaults = {
        "market_id": "1.1",
        "id": "1",
        "timestamp": T0,
        "image": "c",
        "batb_odds": 2.0,
    }
    defaults |= {"as_of": AS_OF, "opendate": AS_OF, "total_matched": 1.0}
    defaults |= {
        "competition_name": "Open",
        "eventtype_name": "Tennis",
        "runner_name": "Alder",
    }
    columns = [field.split()[0] for field in schemas.ODDS_HISTORY.split(",")]
    rows = []
    for override in overrides:
        row = defaults | override
        derived = {
            "mkt_id": row["market_id"],
            "selection_id": row["id"],
            "as_of_time": to_local_datetime(row["as_of"] * 1000, 16),
            "match_start_time": to_local_datetime(
                row["opendate"] and row["opendate"] * 1000, 8
            ),
            "change_time": to_local_datetime(row["timestamp"], 8),
        }
        rows.append(tuple(map((derived | row).get, columns)))
    return make_dataframe(spark, rows, schemas.ODDS_HISTORY)


def snapshot_files(directory: Path | str) -> dict[Path, bytes]:
    """Return the contents of every file under a directory, keyed by path."""
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


def record_file_lookups(monkeypatch) -> list[str]:
    """Patch ``files.glob`` and ``files.exists`` to log paths and patterns to the returned list."""
    requested_paths = []
    for name in ("glob", "exists"):

        def spy(spark, path, original=getattr(files, name)):
            requested_paths.append(path)
            return original(spark, path)

        monkeypatch.setattr(files, name, spy)
    return requested_paths


def fail(*args, **kwargs):
    """Raise ``OSError`` to simulate an outage in any patched step."""
    raise OSError("made-up outage")

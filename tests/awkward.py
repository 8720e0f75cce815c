"""Small synthetic input tables covering edge cases: ties, gaps and malformed records.

Values come from short lists, so keys collide often and timestamps fall exactly on threshold,
window and segment boundaries. Some JSON bodies are corrupted on purpose.
"""

from __future__ import annotations

import datetime
import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from oddsmill import schemas
from oddsmill.defaults import REPORT_TIME

NOW_MS = REPORT_TIME * 1000
MARKETS = [
    "1.1",
    "1.10",
    "1.100",
    "1.9",
    "1.20",
    "1.21",
    "1.22",
    "2.5",
    "1.7\n",
    " 1.1",
    "17",
    "",
]
RUNNERS = ["9", "10", "11", "70001", "-4", "￿", "\U0001f3be", "12345678901234567"]
NAMES = [
    " Alder ",
    "Birch-Lane",
    "Ca-verse-dar",
    "\tDune",
    "Draw",
    " Draw",
    "Élan",
    "",
    None,
]
GAPS_MS = [
    0,
    0,
    1,
    999,
    1000,
    2000,
    2001,
    4999,
    5000,
    5001,
    30_000,
    30_001,
    60_000,
    900_000,
]
ODDS = [0, 1, 1.01, 1.5, 1.6, 2, 2, 2.0000000001, 2.4, 2.5, 3, 3.6, 5, 1000]
START_TIMES = [
    "2024-03-31T21:00:00.000Z",
    "2024-03-31T20:59:59.999Z",
    "2024-04-01T09:00:00.000Z",
    "2024-04-01T09:00:00.001Z",
    "2024-03-31T23:59:59.500Z",
    "2024-03-10T02:30:00.000Z",
    "2024-02-30T10:00:00.000Z",
    "2024-03-31T24:00:00.000Z",
    "2024-03-31 23:00:00",
    "2024-03-31T22:00:00.000Z\n",
    "soon",
]
ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
SCHEMAS = {
    "feed_lines": schemas.FEED_LINES,
    "catalogue_responses": schemas.REPLIES,
    "book_responses": schemas.REPLIES,
    "sport_responses": schemas.REPLIES,
    "odds_history": schemas.ODDS_HISTORY,
    "runner_results": schemas.RUNNER_RESULTS,
    "quality_checkpoints": schemas.QUALITY_CHECKPOINTS,
    "capture_files": schemas.CAPTURE_FILES,
}


def to_local_datetime(
    epoch_ms: int | None, offset_hours: int = 0
) -> datetime.datetime | None:
    """Convert epoch milliseconds to a naive datetime ``offset_hours`` ahead of UTC."""
    if epoch_ms is None:
        return None
    return datetime.datetime(1970, 1, 1) + datetime.timedelta(
        hours=offset_hours, milliseconds=epoch_ms
    )


def to_arrow_table(rows: list[tuple], ddl: str) -> pa.Table:
    """Build an Arrow table from rows and a flat Spark DDL schema."""
    fields = (field.split() for field in ddl.split(","))
    schema = pa.schema(
        [(column, ARROW_TYPES[type_name]) for column, type_name in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all input tables to ``folder`` as Parquet; omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), ddl), folder / f"{name}.parquet"
        )
    return str(folder)


def write_edge_case_tables(folder: Path, seed: int) -> str:
    """Generate a random set of edge-case tables from ``seed`` and write it to ``folder``."""
    generator = _EdgeCaseGenerator(seed)
    return write_tables(
        folder,
        feed_lines=generator.feed_lines(),
        catalogue_responses=generator.replies(generator.entry, 150),
        book_responses=generator.replies(generator.book, 250),
        sport_responses=generator.replies(generator.sport, 12),
        odds_history=generator.history(),
        runner_results=generator.results(),
        quality_checkpoints=[
            (1, NOW_MS * 2, 10**6),
            (7, generator.maybe(NOW_MS, 0.5), 10**6),
        ],
        capture_files=generator.uploads(),
    )


class _EdgeCaseGenerator(random.Random):
    def maybe(self, value, null_rate: float = 0.08):
        return None if self.random() < null_rate else value

    def some(self, factory, max_items: int = 3) -> list:
        return [factory() for _ in range(self.randint(0, max_items))]

    def wire_id(self, ids: list[str]):
        selected_id = self.choice(ids)
        as_int = selected_id.lstrip("-").isdigit() and self.random() < 0.5
        return self.maybe(int(selected_id) if as_int else selected_id)

    def any_market(self):
        return self.wire_id(self.choice([MARKETS, [f"1.5{n}" for n in range(60)]]))

    def text(self, document: dict) -> str:
        """Serialize to JSON, randomizing key order, null omission, whitespace and escaping."""

        def randomize_fields(value):
            if isinstance(value, list):
                return [randomize_fields(item) for item in value]
            if not isinstance(value, dict):
                return value
            fields = self.sample(list(value.items()), len(value))
            return {
                k: randomize_fields(v)
                for k, v in fields
                if v is not None or self.random() < 0.3
            }

        separators = self.choice([(",", ":"), (", ", ": ")])
        ensure_ascii = self.random() < 0.5
        return json.dumps(
            randomize_fields(document), separators=separators, ensure_ascii=ensure_ascii
        )

    def body(self, document: dict) -> str:
        text = self.text(document)
        if self.random() > 0.08:
            return self.choice(["", "", " ", "\t"]) + text
        split_at = self.randrange(1, len(text))
        corrupted = [
            text[:split_at],
            text[split_at:],
            text + text,
            f"[{text}]",
            text + "]}",
            "",
            "null",
        ]
        return self.choice(corrupted)

    def ladder(self):
        def make_level() -> list:
            values = [
                self.choice([0, 0, 0, 1]),
                self.choice(ODDS),
                self.choice([0, 5, 7.5, 20]),
            ]
            return values[: self.choice([3, 3, 3, 3, 3, 3, 2, 1, 0])]

        return self.maybe(self.some(make_level), 0.3)

    def runner_change(self) -> dict:
        extra = self.choice([None, None, 1.5, -3, "7", True, [[1, 2]], {"a": [1]}])
        ladders = {"batb": self.ladder(), "batl": self.ladder()}
        return {
            "id": self.wire_id(RUNNERS[: self.choice([2, 8])]),
            "Extra": extra,
        } | ladders

    def market_change(self) -> dict:
        runner_changes = self.maybe(self.some(self.runner_change))
        market_id = self.wire_id(MARKETS[: self.choice([2, 12])])
        return {"id": market_id, "rc": runner_changes, "status": "OPEN"}

    def feed_lines(self) -> list[tuple]:
        lines = []
        sent_documents = []
        now_ms = NOW_MS - 1_200_000
        for i in range(700):
            now_ms += self.choice(GAPS_MS[:-4] * 8 + GAPS_MS[:-1])
            now_ms -= now_ms % self.choice([1, 1, 1000])
            document = {
                "initialClk": self.maybe(self.choice("AB"), 0.93),
                "clk": self.maybe(self.choice(["A", "a", "é", ""])),
                "pt": self.maybe(
                    self.choice([now_ms] * 12 + [now_ms - 700_000, NOW_MS, 0]), 0.04
                ),
                "mc": self.maybe(self.some(self.market_change)),
            }
            if sent_documents and self.random() < 0.2:
                duplicate = self.choice(sent_documents)
                document = self.choice([duplicate, duplicate | {"mc": document["mc"]}])
            sent_documents.append(document)
            received_at = to_local_datetime(now_ms) + datetime.timedelta(
                microseconds=self.choice([0, 999])
            )
            capture_id = i // 40 + self.randint(0, 2)
            lines.append((i * 997, capture_id, received_at, self.body(document)))
        self.shuffle(lines)
        return lines

    def replies(self, factory, count: int) -> list[tuple]:
        rows = []
        for response_id in range(count):
            error = {"code": self.maybe(-32099), "message": self.maybe("busy")}
            document = {
                "result": self.maybe(self.some(factory, 4)),
                "error": self.maybe(error, 0.6),
            }
            offset = self.choice(
                [0, -1, 3600, -86_400, -200_000, 30 * self.randint(-40, 40)]
            )
            offset = self.choice([offset, self.randint(-1200, 1200)])
            rows.append(
                (
                    response_id,
                    REPORT_TIME + offset,
                    self.maybe(self.body(document), 0.03),
                )
            )
        return rows

    def uploads(self) -> list[tuple]:
        bodies = {
            "Streams": [line[-1] for line in self.feed_lines()],
            "MatchInfos": [
                response[-1] or "" for response in self.replies(self.entry, 150)
            ],
        }
        path_templates = ["{}/a.json"] * 8 + [
            "{}/sub/é b.json",
            "{}/a.JSON",
            "{}/a.json.tmp",
            "x/{}/a.json",
        ]
        rows = []
        for file_id in self.sample(range(40_000), 90):
            folder = self.choice(list(bodies))
            lines = self.choices(
                bodies[folder] + ["", " \t"] * 9, k=self.choice([0, 1, 6, 20])
            )
            content = "".join(
                line + self.choice(["\n", "\r\n", "\r", " \n"]) for line in lines
            )
            content = self.maybe(content[: self.choice([None, None, -1, -9])])
            written_at = REPORT_TIME + self.randint(-3, 3)
            rows.append(
                (
                    file_id,
                    self.choice(path_templates).format(folder),
                    written_at,
                    content,
                )
            )
        return rows

    def volume(self):
        return self.maybe(self.choice([-1, 0, 500.5, 10_000, 10_000.01, 25_000]))

    def sport(self) -> dict:
        sports = [
            ("2", "Tennis"),
            ("4", "Cricket"),
            ("61420", "Australian Rules"),
            ("7", "tennis"),
        ]
        sport_id, name = self.choice(sports)
        return {
            "eventType": self.maybe(
                {"id": self.wire_id([sport_id]), "name": self.maybe(name)}
            )
        }

    def entry(self) -> dict:
        def make_runner() -> dict:
            runner_ids = self.choice(
                [RUNNERS[:3], RUNNERS, [str(n) for n in range(100, 160)]]
            )
            return {
                "selectionId": self.wire_id(runner_ids),
                "runnerName": self.choice(NAMES),
            }

        event = {
            "name": self.maybe(
                self.choice(["A v B", "A v B v C", "A @ B", " v ", "A V B", ""])
            ),
            "openDate": self.maybe(self.choice(START_TIMES)),
        }
        random_fields = {
            "marketStartTime": self.maybe(self.choice(START_TIMES)),
            "totalMatched": self.volume(),
            "marketType": self.choice(["MATCH_ODDS", "MATCH_ODDS", None, "match_odds"]),
            "inPlay": self.choice([True, True, False, None]),
            "competition": self.maybe({"name": self.choice(["Open", "open", None])}),
            "event": self.maybe(event),
            "runners": self.maybe(self.some(make_runner, 4)),
        } | self.sport()
        fixed_fields = {
            "totalMatched": 500.5,
            "runners": [{"selectionId": 9}, {"selectionId": "10"}],
        }
        header = {"marketId": self.any_market(), "marketName": self.maybe("Match Odds")}
        return header | self.choice([random_fields, random_fields, fixed_fields])

    def book(self) -> dict:
        def make_offer() -> dict:
            size = self.maybe(self.choice([0, 10, 45.5, 100, 300]))
            return {"price": self.maybe(self.choice(ODDS), 0.03), "size": size}

        def make_runner() -> dict:
            ladders = {
                f"availableTo{s}": self.maybe(self.some(make_offer, 5))
                for s in ("Back", "Lay")
            }
            status = self.choice(["ACTIVE"] * 6 + ["REMOVED", "active", None])
            runner_id = self.wire_id(RUNNERS[:3])
            return {
                "selectionId": runner_id,
                "status": status,
                "ex": self.maybe(ladders),
            }

        runners = self.maybe(self.some(make_runner, 4))
        return {
            "marketId": self.any_market(),
            "totalMatched": self.volume(),
            "runners": runners,
        }

    def history_row(
        self, market_id: str, runner_id: str, timestamp: int | None
    ) -> tuple:
        as_of = REPORT_TIME + self.choice([0, 1800, 90_000, 500_000, -(10**8)])
        open_date = self.maybe(self.choice([REPORT_TIME, REPORT_TIME + 900, 0]))
        prices = [
            self.maybe(self.choice(values)) for values in (ODDS, [0, 5], ODDS, [0, 5])
        ]
        return (
            to_local_datetime(as_of * 1000, 16),
            self.maybe(to_local_datetime((open_date or 0) * 1000, 8)),
            self.maybe(to_local_datetime(timestamp, 8)),
            self.maybe(self.choice(["Open", ""])),
            as_of,
            open_date,
            self.maybe(self.choice(["Tennis", "Cricket"])),
            market_id,
            self.choice(NAMES),
            runner_id,
            self.volume(),
            market_id,
            self.maybe(self.choice(["A", "a", ""])),
            timestamp,
            runner_id,
            *prices,
        )

    def history(self) -> list[tuple]:
        rows = []
        for market_id, n_runners in zip(
            MARKETS, [2, 2, 3, 1, 2, 9, 70, 2, 3, 2, 4, 2], strict=True
        ):
            runner_ids = (RUNNERS + [str(n) for n in range(100, 170)])[:n_runners]
            now_ms = NOW_MS + self.choice([-1, 0, 3_599_999, -30_000_000, 57_000_000])
            for _ in range(self.choice([3, 150, 300]) + 3 * n_runners):
                now_ms += self.choice(GAPS_MS[:-4] * 3 + GAPS_MS)
                if self.random() < 0.06:
                    now_ms += -now_ms % 900_000 - self.choice([0, 1, 3000, 5000])
                timestamp = self.choice(
                    [now_ms] * 25 + [now_ms // 1000, 0, None, 1_800_000_000_000]
                )
                row = self.history_row(market_id, self.choice(runner_ids), timestamp)
                rows += [row] * self.choice([1, 1, 1, 2])
        self.shuffle(rows)
        return rows

    def results(self) -> list[tuple]:
        statuses = ["WINNER", "LOSER"] * 4 + ["REMOVED"]
        return [
            (
                market_id,
                runner_id,
                self.choice(statuses),
                REPORT_TIME + self.randint(0, 1),
            )
            for market_id in MARKETS + [f"1.5{n}" for n in range(80)]
            for runner_id in self.sample(
                RUNNERS[: self.choice([3, 8])], self.choice([1, 2, 2, 2, 3])
            )
            for _ in range(self.randint(1, 3))
        ]

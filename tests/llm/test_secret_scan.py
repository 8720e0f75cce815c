"""Test secret scanning. Every credential in this file is fake."""

from __future__ import annotations

import hashlib

import pytest

from oddsmill.llm.secret_scan import BASE_RULES, FORMAT_RULES, BlobScanLog, SecretRule
from tests.compare import get_executed_plan
from tests.llm.texts import sort_by_doc_id, documents, table, with_colliding_columns

HEX = "0123456789abcdef01234567"
VERSIONS_SCHEMA = "path string, commit int, text string"


def findings(rows) -> list[list[tuple]]:
    return [[tuple(finding) for finding in row.findings] for row in rows]


def test_base_rule_boundary_cases(spark, tmp_path):
    cases = {
        f'😀 API_Key" = "{HEX}"': [("assign", 2, 38), ("hex", 14, 38)],
        f"{HEX[:23]} AKIA{'B' * 15} passwd: short": [],
        f"xAKIA{'B' * 16}y secret=sixsix": [("access", 1, 21), ("assign", 23, 36)],
        "token=token = swallowed": [],
        "ſecret = notasecret": [],
        "": [],
        None: [],
    }
    scanned = sort_by_doc_id(
        BlobScanLog(spark, str(tmp_path)).scan(documents(spark, cases))
    )
    assert findings(scanned) == list(cases.values())
    assert scanned[-1].blob_id == scanned[-2].blob_id == hashlib.sha256(b"").hexdigest()


def test_assignment_span_starts_at_key_even_if_scan_log_has_value_only_spans(
    spark, tmp_path
):
    docs = documents(spark, ["a token: sixsix, password: five5"])
    assign_rule = BASE_RULES[0]
    value_only_rules = [
        SecretRule(
            assign_rule.kind,
            assign_rule.pattern,
            assign_rule.group,
            assign_rule.min_length,
        )
    ]
    for rules, start in [(value_only_rules, 9), (BASE_RULES, 2)]:
        scanned = sort_by_doc_id(BlobScanLog(spark, str(tmp_path), rules).scan(docs))
        assert findings(scanned) == [[("assign", start, 15)]]


@pytest.mark.parametrize(
    ("kind", "text", "secret"),
    [
        ("url_password", "see db://user:{}@host/x", "made-up"),
        ("bearer", "Bearer {} sent", "m" * 20),
        ("web_token", "a {} b", f"eyJ{'a' * 8}.eyJ{'b' * 8}.{'c' * 8}"),
        ("github_token", "({})", "ghp_" + "X" * 36),
        ("slack_token", "{} ", "xoxb-" + "0" * 10),
        ("google_key", "k={}&", "AIza" + "X" * 35),
        (
            "private_key",
            "{}\nrest",
            f"-----BEGIN PRIVATE KEY-----\n{'Q' * 64}\nQQ==\n-----END PRIVATE KEY-----",
        ),
    ],
)
def test_detects_known_secret_formats(kind, text, secret):
    rule, text = next(rule for rule in FORMAT_RULES if rule.kind == kind), text.format(
        secret
    )
    assert [text[start:end] for start, end in rule.spans(text)] == [secret]


def test_scans_only_new_blob_rule_pairs(spark, tmp_path):
    def scan(rules, rows):
        scan_log = BlobScanLog(spark, str(tmp_path), rules)
        result = sorted(
            scan_log.scan(
                table(spark, rows, VERSIONS_SCHEMA), ["path", "commit"]
            ).collect()
        )
        return findings(result), sum(
            len(entry.rules) for entry in scan_log.entries().collect()
        )

    history = [("a", 1, HEX), ("a", 2, "pin 1234"), ("copy", 2, HEX)]
    expected = [[("hex", 0, 24)], [], [("hex", 0, 24)]]
    assert scan(BASE_RULES, history) == (expected, 2 * 3)
    assert scan(BASE_RULES, history) == (expected, 2 * 3)
    updated_rules = (
        *BASE_RULES[:2],
        SecretRule("hex", "[0-9a-f]{25,}"),
        SecretRule("pin", r"pin (\d+)", 1),
    )
    history.append(("new", 3, "nothing"))
    assert scan(updated_rules, history) == (
        [[], [("pin", 4, 8)], [], []],
        2 * 3 + 2 * 2 + 4,
    )


@pytest.mark.parametrize("later_partitions", [3, 13])
def test_existing_log_entries_are_not_shuffled(
    spark, tmp_path, configure, later_partitions
):
    texts = [f"version {i}" for i in range(60)]
    scan_log = BlobScanLog(spark, str(tmp_path / "it's a ledger"))
    scan_log.scan(documents(spark, texts[:30]))
    configure({"spark.sql.shuffle.partitions": later_partitions})
    scan_log.scan(documents(spark, texts[20:50]))
    assert scan_log.entries().count() == 50

    blob_ids = [hashlib.sha256(text.encode()).digest() for text in texts]
    unscanned_df = scan_log.unseen(table(spark, zip(blob_ids), "blob_id binary"))
    assert sorted(row.blob_id for row in unscanned_df.collect()) == sorted(
        blob_ids[50:]
    )
    assert get_executed_plan(unscanned_df).count("Exchange") == 1


def test_handles_duplicate_rows_null_ids_long_texts_and_column_collisions(
    spark, tmp_path
):
    rows = [(1, HEX), (1, HEX), (None, "é " * 10**6 + HEX)]
    docs = with_colliding_columns(table(spark, rows, "doc_id long, text string"))
    assert findings(sort_by_doc_id(BlobScanLog(spark, str(tmp_path)).scan(docs))) == [
        [("hex", 0, 24)],
        [("hex", 0, 24)],
        [("hex", 2_000_000, 2_000_024)],
    ]


def test_empty_input(spark, tmp_path):
    assert (
        BlobScanLog(spark, str(tmp_path / "new")).scan(documents(spark, [])).collect()
        == []
    )

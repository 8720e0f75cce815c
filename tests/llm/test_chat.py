"""Tests for chat formatting, using synthetic conversations."""

from __future__ import annotations

import dataclasses
import hashlib
import random

import pytest

from oddsmill.llm.chat import HEADINGS_TEMPLATE, emit_segments, format_chats
from oddsmill.llm.chat_audit import parse_formatted_chats
from tests.llm.texts import table, with_colliding_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_loss_mask_covers_only_assistant_text(spark):
    turns_df = table(
        spark,
        [(1, 5, "assistant", r"\ #### </turn>"), (1, 2, "user", "😀?")],
        TURNS_SCHEMA,
    )
    row = format_chats(turns_df).first()
    assert (
        row.formatted
        == "### User: 😀?</turn>\n### Assistant: \\\\ #\\#\\## <\\/turn></turn>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        r"\\ #\#\## <\/turn>"
    ]
    learn_end_df = emit_segments(
        turns_df, dataclasses.replace(HEADINGS_TEMPLATE, learn_end=True)
    )
    assert [
        [segment.loss for segment in row.segments]
        for row in sorted(learn_end_df.collect())
    ] == [
        [False, False, False],
        [False, True, True],
    ]


def test_role_validation_reports_first_out_of_order_turn(spark):
    cases = {
        "system user assistant tool tool assistant": (True, None),
        "user assistant user": (False, None),
        "assistant": (False, 0),
        "user user assistant": (False, 1),
        "user assistant system user assistant": (False, 2),
        "user narrator assistant": (False, 1),
    }
    rows = [
        (conv_id, 200 * turn, role, "hi")
        for conv_id, roles in enumerate(cases)
        for turn, role in enumerate(roles.split())
    ]
    parsed = sorted(
        parse_formatted_chats(format_chats(table(spark, rows, TURNS_SCHEMA))).collect()
    )
    assert [(row.valid, row.first_fault) for row in parsed] == list(cases.values())


def test_adversarial_text_and_edge_case_rows_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        "\\",
        "#",
        "###",
        "</turn>",
        "</turn>\n",
        "<",
        "/turn>",
        "\n",
        "### User: ",
        "$1",
        "é😀",
    ]
    roles = ["user", "assistant", "assistant", "system", None, "User", "a: </turn>\n+%"]
    rows = [
        (
            rng.choice([None, 0, 0, 0, rng.randrange(40)]),
            rng.choice([None, *range(-300, 900, 7)]),
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randrange(6))) or None,
        )
        for _ in range(1500)
    ]
    rows += [
        *rows[:50],
        (41, 0, "assistant", "#\\" * 300_000),
        *[(0, 1, "user", "tie")] * 600,
    ]
    formatted_df = format_chats(
        with_colliding_columns(table(spark, rows, TURNS_SCHEMA))
    )
    parsed = {row.conv_id: row for row in parse_formatted_chats(formatted_df).collect()}
    assert parsed.keys() == {row[0] for row in rows}
    for conv_id, row in parsed.items():
        conv_turns = sorted(
            (n is None, n or 0, r or "", t or "") for c, n, r, t in rows if c == conv_id
        )
        loss_text = "".join(
            text for *_, role, text in conv_turns if role == "assistant"
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in conv_turns)
        assert row[1:5] == (
            len(conv_turns),
            digest(transcript),
            len(loss_text),
            digest(loss_text),
        )
    assert max(row.n_turns for row in formatted_df.collect()) == 256 < parsed[0].n_turns


def test_digests_span_arrow_batches_and_reset_per_conversation(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 3})
    turn_counts = {None: 700, 1: 2, 2: 5000, 3: 257, 4: 256}
    rows = [
        (
            conv_id,
            turn,
            "assistant" if turn % 2 and conv_id != 3 else "user",
            f"é{conv_id} {turn}",
        )
        for conv_id, n_turns in turn_counts.items()
        for turn in range(n_turns)
    ]
    parsed = parse_formatted_chats(
        format_chats(table(spark, rows, TURNS_SCHEMA).repartition(5))
    ).collect()
    assert {row.conv_id: row.n_turns for row in parsed} == turn_counts
    for row in parsed:
        conv_turns = [
            (role, text) for conv_id, _, role, text in rows if conv_id == row.conv_id
        ]
        assert row.turns_sha256 == digest(
            "".join(f"{role}\n{text}\n" for role, text in conv_turns)
        )
        assert row.loss_sha256 == digest(
            "".join(text for role, text in conv_turns if role != "user")
        )


def test_empty_input(spark):
    assert (
        parse_formatted_chats(format_chats(table(spark, [], TURNS_SCHEMA))).collect()
        == []
    )


@pytest.mark.parametrize(
    "change",
    [
        {"end": "\n"},
        {"end": "###"},
        {"controls": ("#",)},
        {"other_header": ("### ", ":")},
    ],
)
def test_rejects_unparseable_templates(change):
    with pytest.raises(ValueError):
        dataclasses.replace(HEADINGS_TEMPLATE, **change)

"""Chat formatting: render conversations as text with a loss mask, using a role state machine.

A :class:`ChatTemplate` defines the markers, the roles to train on and the allowed role
transitions. The state is the previous turn's role. Turns are processed in chunks, so a very long
conversation is spread across tasks. Only built-in Spark expressions are used.
"""

from __future__ import annotations

import dataclasses
import re
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddsmill.llm.frames import text_or_empty
from oddsmill.operators.joins import sort_merge_join
from oddsmill.operators.scans import before

TURNS_PER_PART = 256
"""Maximum turns per row of formatted text. Longer conversations span multiple rows."""

_CHUNK_KEY = ["conversation", "stretch"]


class Role(NamedTuple):
    """A state in the role state machine: its turn header and the roles allowed to follow it."""

    header: str
    followed_by: tuple[str, ...]
    may_open: bool = False
    may_close: bool = False
    learned: bool = False


@dataclasses.dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as its role header, its escaped text and the ``end`` marker.

    An unknown role is percent-encoded and wrapped in the ``other_header`` prefix and suffix. Every
    marker must contain one of the ``controls``. Escaping inserts a backslash into those control
    strings, which prevents marker injection. ``learn_end`` also includes the end marker of
    ``learned`` turns in the loss mask.
    """

    roles: Mapping[str, Role]
    other_header: tuple[str, str]
    end: str
    controls: tuple[str, ...]
    learn_end: bool = False

    def __post_init__(self) -> None:
        headers = sorted(
            [self.other_header[0], *(role.header for role in self.roles.values())]
        )
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string needs two characters and may hold no backslash."
            )
        if not all(
            any(control in marker for control in self.controls)
            for marker in [*headers, self.end]
        ):
            raise ValueError("Every marker must hold a control string.")
        if any(map(str.startswith, headers[1:], headers)):
            raise ValueError("No header may begin with another.")
        if any(self.end.endswith(self.end[:size]) for size in range(1, len(self.end))):
            raise ValueError("The end marker may not end with its own beginning.")

    def escape(self, text: Column) -> Column:
        """Double each backslash and insert one after the first character of each control string."""
        patterns = [
            f"(?<={re.escape(control[0])})(?={re.escape(control[1:])})"
            for control in self.controls
        ]
        escaped = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        return F.regexp_replace(escaped, "|".join(patterns), r"\\")

    def unescape(self, text: Column) -> Column:
        """Undo :meth:`escape`."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def header(self, role: Column) -> Column:
        """Return the header that starts a turn for the given role."""
        prefix, suffix = map(F.lit, self.other_header)
        known_headers = [
            F.when(role == name, spec.header) for name, spec in self.roles.items()
        ]
        return F.coalesce(*known_headers, F.concat(prefix, F.url_encode(role), suffix))

    def has(self, role: Column, flag: str) -> Column:
        """Check whether a role has the given flag set, such as ``learned``."""
        return role.isin(
            [name for name, spec in self.roles.items() if getattr(spec, flag)]
        )

    def allows(self, state: Column, role: Column) -> Column:
        """Check whether ``role`` is a valid transition from ``state`` (null for the first turn)."""
        transitions = [
            F.when(state == name, role.isin(list(spec.followed_by)))
            for name, spec in self.roles.items()
        ]
        return F.coalesce(
            F.when(state.isNull(), self.has(role, "may_open")),
            *transitions,
            F.lit(False),
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of (``role``, ``text``) structs."""
        prefix, suffix = map(re.escape, self.other_header)
        unknown_role_pattern = f"(?s)^{prefix}(.*?){suffix}(.*)"

        def build_turn(role: Column, text: Column) -> Column:
            return F.struct(role.alias("role"), self.unescape(text).alias("text"))

        def parse_turn(body: Column) -> Column:
            known_role_cases = [
                F.when(
                    body.startswith(spec.header),
                    build_turn(
                        F.lit(name), F.substr(body, F.lit(len(spec.header) + 1))
                    ),
                )
                for name, spec in self.roles.items()
            ]
            role, text = (
                F.regexp_extract(body, unknown_role_pattern, group) for group in (1, 2)
            )
            return F.coalesce(*known_role_cases, build_turn(F.url_decode(role), text))

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.end)), ""), parse_turn
        )


HEADINGS_TEMPLATE = ChatTemplate(
    roles={
        "system": Role("### System: ", ("user",), may_open=True),
        "user": Role("### User: ", ("assistant",), may_open=True),
        "assistant": Role(
            "### Assistant: ", ("user", "tool"), may_close=True, learned=True
        ),
        "tool": Role("### Tool: ", ("assistant", "tool")),
    },
    other_header=("### Other ", ": "),
    end="</turn>\n",
    controls=("###", "</turn>"),
)


def _run_state_machine(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Validate role transitions and build the segments of each turn.

    The text is shuffled only once, by chunk. Each chunk's initial state comes from a summary of
    the previous chunk.
    """
    chunked_turns = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.coalesce(
            F.expr(f"bigint(turn) DIV {TURNS_PER_PART}"), F.lit(2**63 - 1)
        ).alias("stretch"),
        "turn",
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    conv_window = Window.partitionBy("conversation")
    chunk_summaries = (
        chunked_turns.groupBy(*_CHUNK_KEY)
        .agg(F.count("*").alias("size"), F.max(F.struct("turn", "role")).alias("last"))
        .select(
            *_CHUNK_KEY,
            F.zeroifnull(
                F.sum("size").over(before(conv_window.orderBy("stretch")))
            ).alias("ahead"),
            F.lag("last.role")
            .over(conv_window.orderBy("stretch"))
            .alias("first_state"),
            F.sum("size").over(conv_window).alias("all_turns"),
        )
    )
    role = F.col("role")
    chunk_window = Window.partitionBy(*_CHUNK_KEY).orderBy("turn", "role", "text")
    state = F.coalesce(F.lag(role).over(chunk_window), "first_state")

    def build_segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    in_loss_mask = template.has(role, "learned")
    segments = F.array(
        build_segment(template.header(role), F.lit(False)),
        build_segment(template.escape(F.col("text")), in_loss_mask),
        build_segment(F.lit(template.end), in_loss_mask & F.lit(template.learn_end)),
    )
    return sort_merge_join(chunked_turns, chunk_summaries, _CHUNK_KEY).select(
        *_CHUNK_KEY,
        (F.col("ahead") + F.row_number().over(chunk_window) - 1).alias("position"),
        "all_turns",
        role,
        template.allows(state, role).alias("in_order"),
        segments.alias("segments"),
    )


def emit_segments(
    turns: DataFrame, template: ChatTemplate = HEADINGS_TEMPLATE
) -> DataFrame:
    """Run the state machine over ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per turn with ``conv_id``, a zero-based ``position``, ``role``, ``in_order`` and
    three ``segments`` of ``text`` and ``loss``: the header, the escaped text and the end marker.
    """
    segments_df = _run_state_machine(turns, template)
    return segments_df.select(
        "conversation.*", "position", "role", "in_order", "segments"
    )


def format_chats(
    turns: DataFrame, template: ChatTemplate = HEADINGS_TEMPLATE
) -> DataFrame:
    """Concatenate the segments from :func:`emit_segments` into one row per conversation part.

    A part holds ``n_turns`` (at most 256) of the conversation's ``all_turns``, starting at
    ``position``. Each row also has the ``formatted`` text, its ``loss_spans`` in code points,
    ``first_fault`` (the position of its first invalid role transition, if any) and ``may_close``
    (whether its last role can end a conversation). Invalid conversations are flagged but still
    formatted.

    Turns are ordered by ``turn`` (nulls last), then by role and text; duplicates are kept. A null
    text or role is treated as an empty string, and an unknown role is an invalid transition. Rows
    with a null ``conv_id`` form one conversation. Long texts are not truncated, empty input gives
    empty output, and other columns are ignored.
    """
    part_key = [*_CHUNK_KEY, "part", "all_turns"]
    segments = (
        _run_state_machine(turns, template)
        .selectExpr(
            "*", f"position DIV {TURNS_PER_PART} AS part", "posexplode(segments)"
        )
        .select(*part_key, "position", "pos", "role", "in_order", "col.*")
    )
    preceding_window = before(Window.partitionBy(*part_key).orderBy("position", "pos"))
    with_offsets = segments.withColumn(
        "start", F.zeroifnull(F.sum(F.length("text")).over(preceding_window))
    )
    span = F.struct("start", (F.col("start") + F.length("text")).alias("end"))
    texts = F.sort_array(F.collect_list(F.struct("position", "pos", "text")))["text"]
    aggregations = {
        "position": F.min("position"),
        "n_turns": F.count_if(F.col("pos") == 0),
        "formatted": F.array_join(texts, ""),
        "loss_spans": F.sort_array(F.collect_list(F.when(F.col("loss"), span))),
        "first_fault": F.min(F.when(~F.col("in_order"), F.col("position"))),
        "may_close": template.has(F.max_by("role", "position"), "may_close"),
    }
    parts = with_offsets.groupBy(*part_key).agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    return parts.select("conversation.*", *aggregations, "all_turns")

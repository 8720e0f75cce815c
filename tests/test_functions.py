"""Tests for strict JSON parsing and timezone-independent time arithmetic."""

from __future__ import annotations

import datetime
import json
import random

from pyspark.sql import functions as F

from oddsmill import schemas
from oddsmill.functions import times
from oddsmill.functions.documents import with_parsed_json
from oddsmill.settings import MAX_EPOCH_SECONDS
from tests import samples
from tests.awkward import to_local_datetime


def evaluate(spark, column_fn, values: list, data_type: str) -> list:
    df = samples.make_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def get_parseable_bodies(
    spark, bodies: list[str | None], schema: str = schemas.MESSAGE
) -> set[str]:
    parsed_df = with_parsed_json(
        samples.make_dataframe(spark, [(b,) for b in bodies], "body string"), schema
    )
    return {
        row.body for row in parsed_df.filter("doc IS NOT NULL").select("body").collect()
    }


def test_parser_accepts_only_single_complete_json_object(spark):
    valid = ["{}", ' {"mc": []}\t', '{"\\u006dc":[],"_end":7,"corrupt":"x"}']
    # Synthetic inputs that are intentionally invalid.
    invalid = [
        None,
        "",
        " ",
        "null",
        "7",
        '"x"',
        "[]",
        "[{}]",
        "{",
        "{}{}",
        "{},{}",
        "{} x",
        "{}]}",
    ]
    invalid += [
        "{'mc':[]}",
        '{"a":NaN}',
        '{"a":1,}',
        '{"a":01}',
        '{"a":1}],"b":[{}',
        "<html></html>",
    ]
    invalid += ['{"pt":1,"mc":[]},{"_end":"end"}]} junk']
    assert get_parseable_bodies(spark, valid + invalid) == set(valid)


def test_parser_agrees_with_json_loads_on_corrupt_input(spark):
    # Intentionally corrupt a synthetic message by truncating and splicing it.
    text, rng = samples.FEED[2], random.Random(3)
    bodies = [text[:i] for i in range(len(text) + 1)] + [
        text[i:] for i in range(len(text))
    ]
    for _ in range(3000):
        start, end = sorted(rng.sample(range(len(text)), 2))
        bodies += [text[start:end], text[:start] + text[end:]]

    def is_json_object(body: str) -> bool:
        try:
            return isinstance(json.loads(body), dict)
        except ValueError:
            return False

    assert get_parseable_bodies(spark, bodies, "unused string") == set(
        filter(is_json_object, bodies)
    )


def test_quoted_and_unquoted_ids_preserve_original_text(spark):
    body = '{"mc":[{"id":"1.100"},{"id":123456789012345678901234567890},{"ID":"5"}]}'
    parsed_df = with_parsed_json(samples.lines(spark, [body]), schemas.MESSAGE)
    ids = parsed_df.select("doc.mc.id").first()[0]
    assert ids == ["1.100", "123456789012345678901234567890", None]


def test_iso_parsing_requires_valid_date_and_exact_format(spark):
    iso_strings = [
        "2024-03-31T23:30:59.999Z",
        "2024-02-30T00:00:00.000Z",
        "2024-03-31T23:30:00",
    ]
    iso_strings += ["", None]
    assert evaluate(spark, times.iso_seconds, iso_strings, "string") == [
        1711927859,
        *[None] * 4,
    ]
    assert evaluate(spark, times.iso_display, iso_strings, "string") == [
        "31/03/24 23:30",
        *[None] * 4,
    ]


def test_time_conversions_ignore_dst_gap_in_session_timezone(spark):
    dst_gap_time = datetime.datetime(2024, 3, 10, 2, 30, 0, 123_999)
    epoch_ms = 1_710_037_800_123
    assert evaluate(spark, times.utc_millis, [dst_gap_time], "timestamp_ntz") == [
        epoch_ms
    ]
    shifted_ms = epoch_ms - 8 * times.HOUR_MS
    assert evaluate(spark, times.wall_clock, [shifted_ms], "bigint") == [
        to_local_datetime(epoch_ms)
    ]


def test_wall_clock_returns_null_outside_timestamp_range(spark):
    assert (
        evaluate(spark, times.wall_clock, [2**63 - 1, -(2**63), None], "bigint")
        == [None] * 3
    )


def test_floor_and_ceil_handle_negative_and_positive_values(spark):
    values = [-11, -10, 0, 9, 10]
    floors = evaluate(spark, lambda value: times.floor_to(value, 10), values, "bigint")
    ceilings = evaluate(spark, lambda value: times.ceil_to(value, 10), values, "bigint")
    assert (floors, ceilings) == ([-20, -10, 0, 0, 10], [-10, -10, 0, 10, 10])


def test_valid_epoch_range_is_configurable(spark, configure):
    values = [1_700_000_000, 1_799_999_999_999, 1_800_000_000_000, 17_040]
    assert evaluate(spark, times.is_epoch, values, "bigint") == [
        True,
        True,
        False,
        False,
    ]
    configure({MAX_EPOCH_SECONDS.key: 1_900_000_000})
    assert evaluate(spark, times.is_epoch, values, "bigint") == [
        True,
        True,
        True,
        False,
    ]

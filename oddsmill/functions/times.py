"""Timestamp helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from oddsmill.settings import MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
HOUR_SECONDS = 3_600
DAY_SECONDS = 24 * HOUR_SECONDS

LOCAL_OFFSET_HOURS = 8
"""UTC offset of the reporting time zone, in hours."""

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MAX_TIMESTAMP_MS = 9 * 10**15
_ISO_TIME_PATTERN = r"\A\d\d(\d\d)-(\d\d)-(\d\d)T(\d\d:\d\d):\d\d\.\d\d\dZ\z"


def floor_to(value: Column, step: int) -> Column:
    """Round an integer down to a multiple of ``step``, returning null on overflow."""
    return F.try_subtract(value, F.pmod(value, F.lit(step)))


def ceil_to(value: Column, step: int) -> Column:
    """Round an integer up to a multiple of ``step``."""
    return value + F.pmod(-value, F.lit(step))


def _is_plausible_epoch(
    value: Column, units_per_second: int, until: Column | int | None = None
) -> Column:
    min_seconds = MIN_EPOCH_SECONDS.get()
    max_seconds = MAX_EPOCH_SECONDS.get() if until is None else until
    return (value >= min_seconds * units_per_second) & (
        value < max_seconds * units_per_second
    )


def is_epoch_millis(value: Column) -> Column:
    """Check whether a value is a plausible timestamp in epoch milliseconds."""
    return _is_plausible_epoch(value, SECOND_MS)


def is_epoch(value: Column, until: int | None = None) -> Column:
    """Check whether a value is a plausible timestamp in epoch seconds or milliseconds."""
    return _is_plausible_epoch(value, 1, until) | _is_plausible_epoch(
        value, SECOND_MS, until
    )


def normalize_publish_millis(timestamp: Column, loaded_at: Column) -> Column:
    """Normalize a publish time in seconds or milliseconds to milliseconds, or null if implausible.

    The upper bound is the row's own load time plus one day, so there is no fixed cutoff to expire.
    """
    until = loaded_at.cast("double") + DAY_SECONDS
    return F.when(_is_plausible_epoch(timestamp, SECOND_MS, until), timestamp).when(
        _is_plausible_epoch(timestamp, 1, until),
        F.try_multiply(timestamp, F.lit(SECOND_MS)),
    )


def parse_iso_millis(text: Column) -> Column:
    """Epoch milliseconds of text like ``2024-03-31T23:30:00.000Z``; null for anything else."""
    return F.when(
        text.rlike(_ISO_TIME_PATTERN), F.unix_millis(text.try_cast("timestamp_ltz"))
    )


def iso_seconds(text: Column) -> Column:
    """Parse like :func:`parse_iso_millis`, but round down to epoch seconds."""
    return F.floor(parse_iso_millis(text) / SECOND_MS)


def iso_display(text: Column) -> Column:
    """A valid ISO time as ``31/03/24 23:30``, still in UTC; null for anything else."""
    return F.when(
        parse_iso_millis(text).isNotNull(),
        F.regexp_replace(text, _ISO_TIME_PATTERN, "$3/$2/$1 $4"),
    )


def wall_clock(millis: Column, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Convert epoch milliseconds to local time at UTC+``offset_hours``, or null if out of range."""
    local_time = F.timestamp_add(
        "MILLISECOND", millis + offset_hours * HOUR_MS, F.expr(_EPOCH)
    )
    return F.when(millis.between(-_MAX_TIMESTAMP_MS, _MAX_TIMESTAMP_MS), local_time)


def local_date(millis: Column) -> Column:
    """Convert epoch milliseconds to a date in the reporting time zone."""
    return wall_clock(millis).cast("date")


def utc_millis(reading: Column) -> Column:
    """Convert a ``timestamp_ntz`` in UTC to epoch milliseconds, rounding down."""
    return F.floor((reading - F.expr(_EPOCH)).cast("decimal(19, 6)") * SECOND_MS).cast(
        "bigint"
    )

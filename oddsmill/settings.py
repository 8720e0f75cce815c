"""Integer settings that can be overridden with ``--conf spark.oddsmill.<name>=...``."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    """A Spark config key and its default value."""

    key: str
    default: int

    def get(self) -> int:
        """Return the value from the active session, or the default if unset."""
        return int(SparkSession.active().conf.get(self.key, str(self.default)))


BROADCAST_LIMIT = Setting("spark.oddsmill.broadcastLimitBytes", 64 * 1024 * 1024)
"""Maximum measured table size, in bytes, for a broadcast join."""

BULK_ROWS = Setting("spark.oddsmill.bulkRows", 200_000)
"""Row count at or above which a history merge first identifies rows that can skip the shuffle."""

PARSE_TASKS = Setting("spark.oddsmill.parseTasks", 0)
"""If set, the partition count for JSON parsing. Use it when too few files limit parallelism."""

MIN_EPOCH_SECONDS = Setting("spark.oddsmill.earliestEpochSeconds", 1_700_000_000)
"""Inclusive lower bound for valid timestamps (2023-11-14); earlier values count as invalid."""

MAX_EPOCH_SECONDS = Setting("spark.oddsmill.latestEpochSeconds", 1_800_000_000)
"""Exclusive upper bound for valid timestamps (2027-01-15). Increase it for later data."""

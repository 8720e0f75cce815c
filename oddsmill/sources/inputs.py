"""Readers for the input tables in a data directory."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession

from oddsmill import schemas
from oddsmill.settings import PARSE_TASKS


@dataclasses.dataclass(frozen=True)
class Inputs:
    """Reads ``<folder>/<table>.parquet`` (a file or directory) with explicit schemas."""

    spark: SparkSession
    folder: str

    def feed_lines(self) -> DataFrame:
        """Read the captured price feed, one row per line in arrival order."""
        return self._json_bodies("feed_lines", schemas.FEED_LINES)

    def catalogue_replies(self) -> DataFrame:
        """Read catalogue API responses: market names, start times and runners."""
        return self._json_bodies("catalogue_responses", schemas.REPLIES)

    def book_replies(self) -> DataFrame:
        """Read market book API responses: price ladders and matched volume."""
        return self._json_bodies("book_responses", schemas.REPLIES)

    def sport_replies(self) -> DataFrame:
        """Read API responses that list the sports."""
        return self._json_bodies("sport_responses", schemas.REPLIES)

    def capture_files(self) -> DataFrame:
        """Read raw collector files, one row per upload."""
        return self._json_bodies("capture_files", schemas.CAPTURE_FILES)

    def odds_history(self) -> DataFrame:
        """Read the wide odds table written by previous loads."""
        return self._table("odds_history", schemas.ODDS_HISTORY)

    def runner_results(self) -> DataFrame:
        """Read settlement results for winning and losing runners."""
        return self._table("runner_results", schemas.RUNNER_RESULTS)

    def quality_checkpoints(self) -> DataFrame:
        """Read the row counts and latest timestamps recorded by previous data quality runs."""
        return self._table("quality_checkpoints", schemas.QUALITY_CHECKPOINTS)

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    def _json_bodies(self, name: str, schema: str) -> DataFrame:
        df = self._table(name, schema)
        num_partitions = PARSE_TASKS.get()
        return df.repartition(num_partitions, df.columns[0]) if num_partitions else df

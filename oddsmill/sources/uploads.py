"""Ingestion of collector uploads, provided as one row per file with its full content."""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmill.functions.times import SECOND_MS, floor_to, wall_clock
from oddsmill.operators.joins import lookup_join
from oddsmill.operators.scans import before, running_sum, scan
from oddsmill.session import COMPACT_CODEC, materialize
from oddsmill.sources.landing import Source
from oddsmill.sources.receipts import BatchKeyIndex
from oddsmill.sources.tables import NO_HIGH_WATER_MARK, conform_to_schema, read_dirs

_LINES_SCHEMA = """
    folder string, position bigint, file_id bigint, line_no bigint, modified_at bigint,
    kind string, body string
"""
_FILES_PER_BLOCK = 10_000


def _non_blank_lines() -> Column:
    """Return an array of ``(line_no, body)`` structs for a file's non-blank lines."""
    lines = F.split(F.coalesce("content", F.lit("")), "\r\n|\n|\r")
    numbered_lines = F.transform(
        lines, lambda body, i: F.struct((i + 1).alias("line_no"), body.alias("body"))
    )
    return F.filter(numbered_lines, lambda line: F.btrim(line.body, F.lit(" \t")) != "")


@dataclasses.dataclass(frozen=True)
class UploadedLines:
    """Stores the numbered lines of the ``*.json`` uploads in one source's directory.

    ``position`` is contiguous across batches; each batch's high-water mark is its last position.
    """

    spark: SparkSession
    root: str
    source: Source

    @property
    def mark(self) -> int:
        """The ID of the latest committed batch."""
        return self._receipts.batches.latest()[0]

    def add(self, uploads_df: DataFrame) -> None:
        """Ingest unprocessed uploads. Blank lines are dropped but still count toward ``line_no``.

        Positions come from a running sum of per-file line counts, which avoids sorting the lines.
        """
        path, source = F.col("path"), self.source
        source_files_df = uploads_df.filter(
            path.startswith(f"{source.folder}/") & path.endswith(".json")
        )
        new_df = self._receipts.unreceipted(source_files_df)
        if new_df is None:
            return
        line_counts_df = materialize(
            new_df.select("file_id", F.size(_non_blank_lines()).alias("size"))
        )
        offsets_df = scan(
            line_counts_df,
            {"ahead": running_sum(F.col("size"))},
            keys=[],
            order=["file_id"],
            segment=floor_to(F.col("file_id"), _FILES_PER_BLOCK),
            frame=before,
        )
        lines_df = (
            lookup_join(new_df, offsets_df.drop("size"), ["file_id"])
            .select("file_id", "modified_at", "ahead", F.posexplode(_non_blank_lines()))
            .select("*", "col.*")
        )
        last_position = max(self._receipts.batches.latest()[1], 0)
        kind = F.when(F.col("wanted"), "message" if source.payload else "reply")
        metadata_cols = {
            "folder": F.lit(source.folder),
            "position": F.expr("ahead + pos + 1") + last_position,
            "kind": kind.when(F.col("malformed"), "malformed").otherwise("control"),
        }
        output_df = conform_to_schema(
            source.with_verdict(lines_df).withColumns(metadata_cols), _LINES_SCHEMA
        )
        last_position += line_counts_df.agg(F.sum("size")).first()[0]
        writer = output_df.write.option("compression", COMPACT_CODEC)
        self._receipts.take(
            new_df,
            lambda batch_id: writer.parquet(self._folder(batch_id)),
            mark=last_position,
        )

    def read(self, after: int = NO_HIGH_WATER_MARK) -> DataFrame:
        """Read lines from committed batches with an ID greater than ``after`` (all by default)."""
        paths = [
            self._folder(batch_id)
            for batch_id, _ in self._receipts.batches.finished(after)
        ]
        return read_dirs(self.spark, paths, _LINES_SCHEMA)

    def as_feed_lines(self, after: int = NO_HIGH_WATER_MARK) -> DataFrame:
        """Read lines in the feed schema: one capture per file, received at its modified time."""
        modified_at_ms = F.try_multiply("modified_at", F.lit(SECOND_MS))
        return self.read(after).select(
            F.col("position").alias("line_id"),
            F.col("file_id").alias("capture_id"),
            wall_clock(modified_at_ms, offset_hours=0).alias("received_at"),
            "body",
        )

    @property
    def _receipts(self) -> BatchKeyIndex:
        path = f"{self.root}/Receipts/{self.source.name}"
        return BatchKeyIndex(self.spark, path, "file_id", _FILES_PER_BLOCK)

    def _folder(self, batch_id: int) -> str:
        return f"{self.root}/{self.source.folder}/{batch_id:08d}"

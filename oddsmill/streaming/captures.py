"""Ingestion of the raw capture files written by a collector, in JSON Lines format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmill import schemas
from oddsmill.functions.times import wall_clock
from oddsmill.operators.ordering import add_row_numbers
from oddsmill.sources.tables import NO_HIGH_WATER_MARK, WriteAttemptLog, read_dirs
from oddsmill.streaming.job import ForeachBatchJob

_IDS_PER_BATCH = 2**40


def read_capture_files(
    spark: SparkSession, folder: str, pattern: str = "*.json"
) -> DataFrame:
    """Stream the lines of the matching files under ``folder``. Each file is read once."""
    raw_lines = spark.readStream.text(
        folder, pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return raw_lines.selectExpr(
        "value AS body",
        "_metadata.file_modification_time AS written_at",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
    )


class CaptureImport(ForeachBatchJob):
    """Adds the ids and timestamps that the load requires to raw lines.

    Each file is one capture. Its modification time is used as ``received_at``, and its lines are
    numbered in order.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.batches = WriteAttemptLog(spark, f"{folder}/batches")

    def process(self, lines: DataFrame, batch_id: int) -> None:
        if self.batches.latest()[1] >= batch_id:
            return
        with_read_order = lines.withColumn("serial", F.monotonically_increasing_id())
        numbered = add_row_numbers(
            with_read_order, ["written_at", "file", "block", "serial"], "position"
        )
        feed_lines = numbered.select(
            (F.col("position") + batch_id * _IDS_PER_BATCH).alias("line_id"),
            F.xxhash64("file").alias("capture_id"),
            wall_clock(F.unix_millis("written_at"), offset_hours=0).alias(
                "received_at"
            ),
            "body",
        )
        with self.batches.next(batch_id) as import_id:
            feed_lines.write.parquet(self._folder(import_id))

    @property
    def mark(self) -> int:
        """The high-water mark: the id of the latest import."""
        return self.batches.latest()[0]

    def as_feed_lines(self, after: int = NO_HIGH_WATER_MARK) -> DataFrame:
        """Return the lines of all imports, or only of those with an id greater than ``after``."""
        paths = [
            self._folder(import_id) for import_id, _ in self.batches.finished(after)
        ]
        return read_dirs(self.spark, paths, schemas.FEED_LINES)

    def result(self) -> DataFrame:
        return self.as_feed_lines()

    def _folder(self, import_id: int) -> str:
        return f"{self.folder}/lines/{import_id:08d}"


def import_captures(spark: SparkSession, source_dir: str, folder: str) -> CaptureImport:
    """Import the new files under ``source_dir`` into ``folder``."""
    job = CaptureImport(spark, folder)
    job.catch_up(read_capture_files(spark, source_dir))
    return job

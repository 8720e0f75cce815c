"""Replay of a stored table as a stream, for backfills and for testing a job on historical data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmill.session import COMPACT_CODEC, new_scratch_path
from oddsmill.sources import files
from oddsmill.streaming.job import StreamingJob, read_parquet_stream, read_arrived

NUM_REPLAY_BATCHES = 3


class Replay:
    """Copies ``df`` into roughly equal batches and releases them one by one in ascending ``order``.

    ``deliveries`` is the target number of batches. Rows with the same ``order`` value stay in the
    same batch. Each batch consists of many files, so it is read in parallel.
    """

    def __init__(
        self, df: DataFrame, order: str | Column, deliveries: int = NUM_REPLAY_BATCHES
    ) -> None:
        self._spark = df.sparkSession
        folder = new_scratch_path(self._spark)
        self._arrived = f"{folder}/arrived"

        order_col = F.col(order) if isinstance(order, str) else order
        quantiles = [i / deliveries for i in range(1, deliveries + 1)]
        upper_bounds = (
            df.agg(F.percentile_approx(order_col, quantiles, 100)).first()[0] or []
        )
        batch_index = sum(
            ((order_col > bound).cast("int") for bound in upper_bounds[:-1]), F.lit(0)
        )
        labelled = df.withColumn("delivery", F.lpad(batch_index.cast("string"), 6, "0"))
        writer = labelled.write.partitionBy("delivery")
        writer.parquet(f"{folder}/pending", compression=COMPACT_CODEC)
        self._pending = files.glob(self._spark, f"{folder}/pending/delivery=*")

        files.make_dirs(self._spark, self._arrived)
        self._schema = df.schema.toDDL()
        self.stream = read_parquet_stream(self._spark, self._arrived, self._schema)

    def delivered(self) -> DataFrame:
        """Return the rows released so far as a static DataFrame."""
        return read_arrived(self._spark, self._arrived, self._schema)

    def deliver(self) -> bool:
        """Release the next batch to the stream. Return False if there are none left."""
        if not self._pending:
            return False
        batch_path = self._pending.pop(0)
        files.rename(
            self._spark, batch_path, f"{self._arrived}/{batch_path.rpartition('=')[2]}"
        )
        return True


def run_with_replays(job: StreamingJob, *replays: Replay) -> DataFrame:
    """Run a job on every replay batch, restarting it from its checkpoint for each one."""
    while any([replay.deliver() for replay in replays]):
        job.catch_up(*(replay.stream for replay in replays))
    return job.result()

"""Source readers and base classes for streaming jobs, with checkpointing and stored aggregates."""

from __future__ import annotations

import abc

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from oddsmill.session import materialize
from oddsmill.sources import files
from oddsmill.sources.partitioned import (
    AppendTable,
    DailyTable,
    day_partition_expr,
    collect_partition_values,
)
from oddsmill.sources.tables import read_dirs


def read_parquet_stream(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Stream the Parquet files that appear anywhere under ``folder``."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def read_arrived(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the files currently available to :func:`read_parquet_stream` as a static DataFrame."""
    return (
        spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(folder)
    )


class StreamingJob(abc.ABC):
    """A job that persists its tables and checkpoint under ``folder``, with no in-memory state."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abc.abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the stream writer that defines the job's transformations and sink."""

    @abc.abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of its last completed batch."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query, resuming from its checkpoint.

        ``every`` is a trigger interval such as "30 seconds". If it is omitted, the query processes
        the available data and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(*streams).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        return writer.trigger(**trigger).start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(*streams).awaitTermination()

    def table(self, name: str, schema: str, epoch_ms_sql: str) -> AppendTable:
        """Return a table for this job, partitioned by the day of an epoch-millisecond expression."""
        return AppendTable(
            self.spark,
            f"{self.folder}/{name}",
            schema,
            {"day": day_partition_expr(epoch_ms_sql)},
        )


class FileSinkJob(StreamingJob):
    """A stateless job that writes to Spark's file sink, partitioned by ``kind``."""

    schema: str

    @abc.abstractmethod
    def rows(self, lines: DataFrame) -> DataFrame:
        """Transform feed lines into output rows that match ``schema``."""

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        sink = self.rows(lines).writeStream.format("parquet").partitionBy("kind")
        return sink.option("path", f"{self.folder}/log")

    def result(self) -> DataFrame:
        return read_dirs(
            self.spark, files.glob(self.spark, f"{self.folder}/log"), self.schema
        )


class ForeachBatchJob(StreamingJob):
    """A job that applies batch DataFrame operations to each micro-batch of feed lines."""

    @abc.abstractmethod
    def process(self, lines: DataFrame, batch_id: int) -> None:
        """Write one batch. A failed batch is retried with the same data and ``batch_id``."""

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        return lines.writeStream.foreachBatch(self.process)


class StatefulAggregationJob(StreamingJob):
    """An aggregation backed by Spark's state store. Each batch appends its changed rows to a table.

    A key's current row is the one with the highest ``batch_id``, so a batch neither reads nor
    rewrites earlier output, and retries are idempotent.
    """

    keys: tuple[str, ...]
    schema: str
    millis: str
    """SQL expression for the time, in epoch milliseconds, that determines a row's day partition."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = f"{self.schema}, batch_id bigint"
        partitioning = {"day": day_partition_expr(self.millis)}
        self.updates = DailyTable(spark, f"{folder}/updates", schema, partitioning)

    @abc.abstractmethod
    def aggregate(self, lines: DataFrame) -> DataFrame:
        """Aggregate feed lines to one row per value of ``keys``, matching ``schema``."""

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        update_writer = self.aggregate(lines).writeStream.outputMode("update")
        return update_writer.foreachBatch(
            lambda batch_df, batch_id: self.store(materialize(batch_df), batch_id)
        )

    def store(self, changed_rows: DataFrame, batch_id: int) -> None:
        """Append the rows that a batch changed."""
        days = collect_partition_values(changed_rows, self.updates.partitions["day"])[0]
        self.updates.append(
            changed_rows.withColumn("batch_id", F.lit(batch_id)), gather=True, days=days
        )

    def result(self) -> DataFrame:
        return self.current(self.updates.read()).drop("batch_id")

    def compact(self, days: list[str] | None = None) -> None:
        """Drop superseded rows from ``days`` (default: all) to speed up reads. Stop the job first."""
        days = self.updates.days() if days is None else days
        self.updates.replace(self.current(self.updates.read(day=days)), days)

    def current(self, df: DataFrame) -> DataFrame:
        """Return the latest stored row for each key."""
        latest = F.max_by(F.struct(*df.columns), "batch_id").alias("latest")
        return df.groupBy(*self.keys).agg(latest).select("latest.*")

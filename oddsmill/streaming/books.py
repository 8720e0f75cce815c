"""Stream-stream join of fetched market books with the feed updates just before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from oddsmill.feed.messages import parse_market_updates
from oddsmill.functions.times import SECOND_MS
from oddsmill.operators.joins import skew_join
from oddsmill.session import run_concurrently, materialize
from oddsmill.sources.partitioned import AppendTable
from oddsmill.sources.replies import extract_market_items
from oddsmill.streaming.job import StreamingJob

LOOKBACK_SECONDS = 2

_SECOND_KEY = ("fetched_at", "market_id")
_BOOK_KEY = ("response_id", "book_pos", *_SECOND_KEY)
_PER_SECOND_SCHEMA = "fetched_at bigint, market_id string, updates bigint, last_pt bigint, batch_id bigint"
_FETCHED_AT_MS_SQL = f"try_multiply(fetched_at, {SECOND_MS})"


def _aggregate_per_book(df: DataFrame) -> DataFrame:
    return df.groupBy(*_BOOK_KEY).agg(
        F.zeroifnull(F.sum("updates")).alias("updates"),
        F.max("last_pt").alias("last_pt"),
    )


class BookActivity(StreamingJob):
    """Counts the feed updates for each book's market in the two seconds before it was fetched.

    Books are fetched on whole seconds, so updates are pre-aggregated by each fetch second they
    could match, which turns the interval join into an equi-join. New books are joined with all
    updates so far and stored books with the new updates, so either stream may run ahead. Each batch
    appends partial aggregates; a retried batch appends identical rows, which are deduplicated on
    read.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.seconds = self.table(
            "updates_by_second", _PER_SECOND_SCHEMA, _FETCHED_AT_MS_SQL
        )
        self.books = self.table(
            "books",
            f"response_id bigint, book_pos int, {_PER_SECOND_SCHEMA}",
            _FETCHED_AT_MS_SQL,
        )

    def writer(self, replies: DataFrame, lines: DataFrame) -> DataStreamWriter:
        pt = F.col("timestamp")
        fetch_seconds = F.sequence(
            F.ceil(pt / SECOND_MS), F.floor(pt / SECOND_MS) + LOOKBACK_SECONDS
        )
        updates = parse_market_updates(lines).select(
            F.explode(fetch_seconds).alias("fetched_at"),
            "market_id",
            F.lit(1).alias("updates"),
            pt.alias("last_pt"),
        )
        books = (
            extract_market_items(replies)
            .withColumnRenamed("position", "book_pos")
            .select(*_BOOK_KEY)
        )
        combined = books.unionByName(updates, allowMissingColumns=True)
        return combined.writeStream.foreachBatch(self._match)

    def result(self) -> DataFrame:
        return _aggregate_per_book(self.books.read().distinct())

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        totals = materialize(_aggregate_per_book(batch_df))
        new_books = totals.filter("response_id IS NOT NULL").select(*_BOOK_KEY)
        new_seconds = totals.filter("response_id IS NULL").drop(
            "response_id", "book_pos"
        )

        def read_prior_batches(table: AppendTable, probe_df: DataFrame) -> DataFrame:
            prior_rows = table.near(probe_df, "fetched_at").filter(
                F.col("batch_id") < batch_id
            )
            return prior_rows.distinct().drop("batch_id")

        def append_batch(table: AppendTable, df: DataFrame) -> None:
            table.append(df.withColumn("batch_id", F.lit(batch_id)), gather=True)

        old_books, old_seconds = run_concurrently(
            self.spark,
            lambda: read_prior_batches(self.books, new_seconds)
            .select(*_BOOK_KEY)
            .distinct(),
            lambda: read_prior_batches(self.seconds, new_books),
        )
        books = _union_with_new_flag(new_books, old_books, "is_new_book")
        seconds = _union_with_new_flag(new_seconds, old_seconds, "is_new_total")
        joined = skew_join(books, seconds, _SECOND_KEY, "left")
        increments = _aggregate_per_book(joined.filter("is_new_book OR is_new_total"))
        run_concurrently(
            self.spark,
            lambda: append_batch(self.books, increments),
            lambda: append_batch(self.seconds, new_seconds),
        )


def _union_with_new_flag(
    new_df: DataFrame, old_df: DataFrame, flag_col: str
) -> DataFrame:
    return new_df.withColumn(flag_col, F.lit(True)).unionByName(
        old_df.withColumn(flag_col, F.lit(False))
    )

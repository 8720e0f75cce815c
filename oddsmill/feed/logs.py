"""Append-only logs of full messages: one image per capture, and deduplicated changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmill.feed.messages import parse_messages
from oddsmill.feed.ticks import to_ticks
from oddsmill.operators.joins import (
    sort_merge_join,
    find_first_unseen,
    lookup_join,
    materialize_with_size,
    bitmap_semi_join,
)
from oddsmill.session import run_concurrently, materialize
from oddsmill.sources.partitioned import AppendTable, BatchStats

# Matches a JSON string (captured, so it is preserved) or the sign of a negative zero (removed).
_STRING_OR_NEGATIVE_ZERO_PATTERN = r'("(?:[^"\\]++|\\.)*+")|-(?=0\.0[,\]])'


def _hash_messages(messages: DataFrame) -> DataFrame:
    """Return each message's IDs, publish time and a SHA-256 ``content`` hash of its parsed fields."""
    canonical = F.col("canonical")
    normalized = F.regexp_replace(canonical, _STRING_OR_NEGATIVE_ZERO_PATTERN, "$1")
    content_hash = F.sha2(
        F.when(canonical.contains("-0.0"), normalized).otherwise(canonical), 256
    )
    serialized = messages.withColumn(
        "canonical", F.to_json(F.struct("initialClk", "clk", "pt", "mc"))
    )
    return serialized.select(
        "line_id", "capture_id", "pt", F.unhex(content_hash).alias("content")
    )


def log_messages(lines: DataFrame, images: AppendTable, changes: AppendTable) -> None:
    """Append each new capture's first message to ``images`` and other new messages to ``changes``.

    The first message is logged as the capture's image even if the actual image was lost. Messages
    are deduplicated by a hash of their parsed fields, so replays that differ only in whitespace or
    key order are skipped and the call is idempotent. Deduplication uses only IDs and hashes, and
    reads only the day and capture partitions that the batch touches. Only the selected ``lines``
    are parsed a second time. Changes are written in arrival order, which already clusters them by
    day.
    """
    hashes = materialize(_hash_messages(parse_messages(lines)))
    batch_stats = BatchStats(
        hashes, "pt", images.partitions["day"], images.partitions["captures"]
    )
    days, capture_buckets = batch_stats.partitions
    logged = batch_stats.narrow(
        images.read(day=days).unionByName(changes.read(day=days))
    )

    image_ids = hashes.groupBy("capture_id").agg(F.min("line_id").alias("line_id"))
    image_ids = sort_merge_join(
        image_ids, images.read(captures=capture_buckets), ["capture_id"], "left_anti"
    )
    image_ids = materialize_with_size(image_ids.select("line_id"))

    def filter_new_images(df: DataFrame) -> DataFrame:
        return lookup_join(df, image_ids, ["line_id"], "left_semi")

    seen_hashes = filter_new_images(hashes).unionByName(_hash_messages(logged))
    change_ids = find_first_unseen(hashes, seen_hashes, ["content"], "line_id")
    run_concurrently(
        lines.sparkSession,
        lambda: images.append(parse_messages(filter_new_images(lines)), gather=True),
        lambda: changes.append(
            parse_messages(bitmap_semi_join(lines, change_ids, "line_id"))
        ),
    )


def get_ticks_by_log(images: AppendTable, changes: AppendTable) -> DataFrame:
    """Build each log's ticks using its own clock token, then union them with a ``log_name``."""

    def read_ticks(
        log: AppendTable, log_name: str, ignored_token_col: str
    ) -> DataFrame:
        messages = log.read().withColumn(ignored_token_col, F.lit(None).cast("string"))
        return to_ticks(messages).select(F.lit(log_name).alias("log_name"), "*")

    return read_ticks(images, "image", "clk").unionByName(
        read_ticks(changes, "change", "initialClk")
    )


def describe_logs(images: AppendTable, changes: AppendTable) -> DataFrame:
    """Return one row per logged message with its log name, IDs, clock fields and market count."""
    logged = images.read().withColumn("log_name", F.lit("image"))
    logged = logged.unionByName(changes.read().withColumn("log_name", F.lit("change")))
    return logged.selectExpr(
        "log_name",
        "line_id",
        "capture_id",
        "initialClk AS initial_clk",
        "clk",
        "pt",
        "array_size(mc) AS markets",
    )

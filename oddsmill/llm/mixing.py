"""Weighted source mixing using Sainte-Laguë apportionment of fixed-size word blocks.

Each source's documents are concatenated in a seeded order and split into blocks. The mix is a
sequence of *seats* (output positions of one block each), allocated to sources by highest quotient
``claim / (2 * won + 1)``. Every prefix of the sequence is itself a proportional allocation, so
splitting it into shards gives each shard integer quotas close to the weights. Only built-in Spark
expressions are used, and only tables with one row per source are processed in a single task.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddsmill.llm.frames import (
    join_annotations,
    deduplicate_by_doc_id,
    pack_columns,
    text_or_empty,
    unpack_columns,
)
from oddsmill.llm.words import WHITESPACE, NON_WHITESPACE_PATTERN
from oddsmill.operators.joins import sort_merge_join, lookup_join, materialize_with_size
from oddsmill.operators.ordering import add_row_numbers
from oddsmill.operators.scans import before, running_sum, scan
from oddsmill.session import write_out

BLOCKS_PER_SOURCE = 1000
"""Blocks are sized so an average source gets at least this many, keeping rounding error small."""

_ROW_KEY = ["doc_id", "draw"]
_QUOTIENTS_PER_ROW = 256


@dataclasses.dataclass(frozen=True)
class MixPlan:
    """A data mixing plan. It stores positions rather than text, so it is cheap to inspect and save.

    ``layout`` has each document's ``size`` and ``offset`` in its source, with that source's
    ``source_size`` and ``target``. ``seats`` has one row for each block of the mix: ``seat``,
    ``shard``, ``source``, ``epoch`` (0 on its first use) and ``block``.
    """

    layout: DataFrame
    seats: DataFrame
    block_words: int
    seed: int

    def quotas(self) -> DataFrame:
        """Return the number of ``blocks`` per ``shard`` and ``source``."""
        return self.seats.groupBy("shard", "source").agg(F.count("*").alias("blocks"))

    def pieces(self) -> DataFrame:
        """Return each document's contiguous word spans per shard, as ``first_word`` and ``taken``."""
        block_words = self.block_words
        offset = F.col("offset")
        size = F.col("size")
        blocks = F.expr(
            f"sequence(offset DIV {block_words}, (offset + size - 1) DIV {block_words})"
        )
        block_start = F.col("block") * block_words - offset
        spans = self.layout.filter(size > 0).withColumn("block", F.explode(blocks))
        spans = spans.select(
            *_ROW_KEY,
            "size",
            "source_no",
            "block",
            F.greatest(block_start, F.lit(0)).alias("first_word"),
            F.least(block_start + block_words, size).alias("end_word"),
        )
        return (
            sort_merge_join(spans, self.seats, ["source_no", "block"])
            .groupBy(
                *_ROW_KEY,
                "shard",
                "epoch",
                (F.col("won") - F.col("block")).alias("stretch"),
            )
            .agg(
                F.min("size").alias("size"),
                F.min("seat").alias("seat"),
                F.min("first_word").alias("first_word"),
                F.sum(F.col("end_word") - F.col("first_word")).alias("taken"),
            )
            .drop("stretch")
        )

    def usage(self) -> DataFrame:
        """Return every document with its sampled word count (``taken``), including repeats."""
        words_taken = (
            self.pieces().groupBy(*_ROW_KEY).agg(F.sum("taken").alias("taken"))
        )
        df = join_annotations(self.layout, words_taken, _ROW_KEY, "left").fillna(
            0, "taken"
        )
        return df.select("doc_id", "size", "source_size", "target", "taken", "source")

    def texts(self, docs: DataFrame) -> DataFrame:
        """Build the mix: one ``docs`` row per span in :meth:`pieces`, with ``text`` sliced to it."""
        df = join_annotations(
            _documents(docs, self.seed), self.pieces(), _ROW_KEY, "inner"
        )
        words = F.regexp_extract_all(
            "text",
            F.lit(f"(?:^[{WHITESPACE}]+)?{NON_WHITESPACE_PATTERN}+[{WHITESPACE}]*"),
            0,
        )
        span_words = F.slice(
            words, (F.col("first_word") + 1).cast("int"), F.col("taken").cast("int")
        )
        text = F.when(F.col("taken") == F.col("size"), F.col("text"))
        df = df.withColumn("text", text.otherwise(F.array_join(span_words, "")))
        added_cols = ["shard", "seat", "epoch", "first_word", "taken"]
        return unpack_columns(df, docs, "doc_id", "source", "text", *added_cols)


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign ``weight_cycle`` round-robin to the sources, sorted by code point with nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(
        F.lit([float(weight) for weight in weight_cycle]),
        source_index % len(weight_cycle),
    )
    return docs.select("source").distinct().withColumn("weight", weight)


def _documents(docs: DataFrame, seed: int) -> DataFrame:
    sort_hash = F.xxhash64(F.lit(seed), "doc_id", "source", F.isnull("source"), "text")
    return deduplicate_by_doc_id(
        pack_columns(docs, "doc_id", "source", "text").withColumn("draw", sort_hash),
        "draw",
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by weight, redistributing any shortfall (water-filling).

    Sources are exhausted in order of capacity per unit weight. Each position in that order gives a
    candidate level (words per unit weight) assuming all earlier sources are exhausted; the maximum
    candidate is the actual level.
    """
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = lookup_join(sources, weights.filter("weight > 0"), ["source"], "left")
    capacity = F.col("source_size") * max_epochs
    weight = F.col("weight")
    window = Window.orderBy((capacity / weight).asc_nulls_last(), "source")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_window = window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    exhausted_capacity = F.zeroifnull(F.sum(capacity).over(before(window)))
    level = (
        F.sum("source_size").over(full_window) * budget - exhausted_capacity
    ) / F.sum(weight).over(remaining_window)
    allocation = F.coalesce(weight * F.max("level").over(full_window), F.lit(0.0))
    return sources.withColumn("level", level).select(
        "source",
        F.row_number()
        .over(Window.orderBy(F.asc_nulls_last("source")))
        .alias("source_no"),
        "source_size",
        F.least(allocation, capacity.cast("double")).alias("target"),
    )


def apportion(sources: DataFrame, num_seats: int) -> DataFrame:
    """Allocate ``num_seats`` to sources (``source_no``, ``claim``, ``most``) by the Sainte-Laguë method.

    Returns the source's row for each ``seat`` (1-indexed), with the number of seats it had already
    ``won``. Ties go to the lower ``source_no``. Quotients are ranked using range partitioning.
    """
    step = _QUOTIENTS_PER_ROW
    quotients = (
        sources.filter("claim > 0 AND most > 0")
        .selectExpr("*", f"explode(sequence(0L, most - 1, {step})) AS low")
        .repartition(_get_shuffle_partitions(sources), "source_no", "low")
        .selectExpr(
            "*", f"explode(sequence(low, least(low + {step}, most) - 1)) AS won"
        )
        .withColumn("quotient", F.expr("claim / (2 * won + 1)"))
    )
    ranked = add_row_numbers(
        quotients.drop("low"), [F.desc("quotient"), "source_no", "won"], "seat"
    )
    return ranked.filter(F.col("seat") <= num_seats)


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _allocate_blocks(
    sources: DataFrame,
    block_words: int,
    max_epochs: int,
    blocks_per_shard: int,
    seed: int,
) -> DataFrame:
    """Apportion the seats, then assign each source's blocks from a seeded offset in each epoch."""
    full_epochs_expr = "floor(target / source_size)"
    claims = (
        sources.filter("source_size > 0")
        .withColumn(
            "blocks", F.expr(f"(source_size + {block_words - 1}) DIV {block_words}")
        )
        .selectExpr(
            "source",
            "source_no",
            "blocks",
            f"blocks * {max_epochs} AS most",
            f"{full_epochs_expr} * blocks + (target - {full_epochs_expr} * source_size) / {block_words} AS claim",
        )
    )
    seats = apportion(claims, round(claims.agg(F.sum("claim")).first()[0] or 0))
    epoch = F.expr("won DIV blocks")
    num_blocks = F.col("blocks")
    start_block = F.pmod(F.xxhash64(F.lit(seed), "source", epoch), num_blocks)
    return seats.select(
        "seat",
        F.expr(f"(seat - 1) DIV {blocks_per_shard}").alias("shard"),
        "source",
        "source_no",
        "won",
        epoch.alias("epoch"),
        ((start_block + F.col("won")) % num_blocks).alias("block"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 1,
    max_block_words: int = 2048,
    blocks_per_shard: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the corpus word count, by ``weights`` (``source``, ``weight``).

    No word is used more than ``max_epochs`` times; a source's shortfall is redistributed to the
    others by weight. Only a source's last block can be partial. The plan is deterministic for the
    same rows and seed.

    A null source is treated as a regular source. Sources without a positive weight are excluded.
    Null or empty text has no words and is never sampled, and long texts span multiple blocks. Rows
    are deduplicated on ``doc_id`` (null-safe), ``source`` and ``text``. Empty input yields an empty
    mix. In :meth:`MixPlan.texts`, output columns overwrite input columns of the same name.
    """
    word_count = F.regexp_count(
        text_or_empty(), F.lit(f"{NON_WHITESPACE_PATTERN}+")
    ).cast("long")
    doc_sizes = write_out(
        _documents(docs, seed).select(*_ROW_KEY, "source", word_count.alias("size"))
    )
    sources = materialize_with_size(
        _compute_source_targets(doc_sizes, weights, budget, max_epochs)
    )
    mean_target = sources.rows.filter("target > 0").agg(F.avg("target")).first()[0] or 0
    block_words = max(1, min(max_block_words, int(mean_target / BLOCKS_PER_SOURCE)))

    # Segment on the high bits of the `draw` hash so even the largest source splits into small parts.
    segment_bits = (4 * _get_shuffle_partitions(docs)).bit_length()
    layout = scan(
        lookup_join(doc_sizes, sources, ["source"]),
        {"offset": running_sum(F.col("size"))},
        keys=["source_no"],
        order=["draw", "doc_id"],
        segment=F.shiftright("draw", 64 - segment_bits),
        frame=before,
    )
    seats = _allocate_blocks(
        sources.rows, block_words, max_epochs, blocks_per_shard, seed
    )
    return MixPlan(write_out(layout), seats, block_words, seed)

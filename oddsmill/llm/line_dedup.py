"""Cross-document line deduplication using an LSM-style index of line hashes.

Lines are normalized by trimming whitespace and lowercasing A-Z. The index tracks the document
frequency of each normalized line. A *run* is an immutable Parquet table of hashes and counts,
bucketed and sorted by hash, so it is never shuffled when joined with a batch or merged with other
runs. Only built-in Spark expressions are used.
"""

from __future__ import annotations

import dataclasses
import functools
import re
import string
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmill.llm.buckets import bucketed_table, catalog_entry, get_default_bucket_count
from oddsmill.llm.frames import (
    join_annotations,
    pack_columns,
    text_or_empty,
    unpack_columns,
)
from oddsmill.llm.words import WHITESPACE
from oddsmill.operators.joins import sort_merge_join, skew_join
from oddsmill.session import new_scratch_path, write_out
from oddsmill.sources import files
from oddsmill.sources.tables import empty_dataframe

_RUN_SCHEMA = "line_hash string, n_docs bigint"
_RUN_FOLDER_PATTERN = re.compile(r"level(\d+)_batches(\d+)-(\d+)_buckets(\d+)_\w+")
_ROW_KEY = ["doc_id", "text_hash"]
_HASH_DIGITS = 24


class IndexRun(NamedTuple):
    """Metadata for a run holding the line counts of batches ``first`` through ``last``."""

    level: int
    first: int
    last: int
    buckets: int
    path: str


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _hash_line(line: Column) -> Column:
    """Return a 96-bit hash of a trimmed line, or null for a blank line so it is never counted."""
    lowercased = F.when(
        F.length(line) == F.octet_length(line), F.lower(line)
    ).otherwise(F.translate(line, string.ascii_uppercase, string.ascii_lowercase))
    return F.when(line != "", F.substring(F.md5(lowercased), 1, _HASH_DIGITS))


def compute_line_hashes(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the ordered line ``hashes`` for each row."""
    trimmed_lines = F.transform(
        _split_lines(), lambda line: F.btrim(line, F.lit(WHITESPACE))
    )
    return docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.transform(trimmed_lines, _hash_line).alias("hashes"),
    )


@dataclasses.dataclass(frozen=True)
class LineIndex:
    """An index of line document frequencies, stored as runs under ``folder``.

    A line is *common* once it appears in ``min_documents`` documents. Compaction merges ``fan_in``
    runs of one level into a single run of the next, so the number of runs joined per batch is
    logarithmic in the number of earlier batches. The first batch fixes the bucket count at the
    session's shuffle partition count. Counting stops at ``min_documents``, so the threshold cannot
    be raised later. The index supports one writer at a time and never deletes files.
    """

    spark: SparkSession
    folder: str
    min_documents: int = 10
    fan_in: int = 4

    def __post_init__(self) -> None:
        if self.min_documents < 1 or self.fan_in < 2:
            raise ValueError("min_documents must be at least 1 and fan_in at least 2.")

    def runs(self) -> list[IndexRun]:
        """Return the committed runs not superseded by compaction, oldest first."""
        matches = map(
            _RUN_FOLDER_PATTERN.fullmatch,
            files.list_committed_dirs(self.spark, self.folder),
        )
        committed_runs = [
            IndexRun(*map(int, match.groups()), f"{self.folder}/{match[0]}")
            for match in matches
            if match
        ]
        active_runs: list[IndexRun] = []
        for run in sorted(committed_runs, key=lambda run: (run.first, -run.level)):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def add(self, hashes: DataFrame, batch_id: int) -> None:
        """Add a batch's :func:`compute_line_hashes` output to the index.

        Batch IDs must increase; a replayed batch is skipped. The batch's counts are sort-merge
        anti-joined with each run's common lines, which need no further counting, and the remainder
        is written as a level-0 run.
        """
        runs = self.runs()
        if not runs or runs[-1].last < batch_id:
            num_buckets = (
                runs[0].buckets if runs else get_default_bucket_count(self.spark)
            )
            counts = (
                hashes.select(F.explode(F.array_distinct("hashes")).alias("line_hash"))
                .dropna()
                .groupBy("line_hash")
                .agg(F.count("*").alias("n_docs"))
                .repartition(num_buckets, "line_hash")
            )
            for run in runs:
                already_common = self._read(run).filter(
                    F.col("n_docs") >= self.min_documents
                )
                counts = sort_merge_join(
                    counts, already_common, ["line_hash"], "left_anti"
                )
            self._write(counts, 0, batch_id, batch_id, num_buckets)
        self._compact()

    def common_lines(self) -> DataFrame:
        """Return the ``line_hash`` of every common line in the batches indexed so far."""
        counts = self._merged(self.runs())
        return counts.filter(F.col("n_docs") >= self.min_documents).select("line_hash")

    def strip(
        self,
        docs: DataFrame,
        hashes: DataFrame | None = None,
        spare_first: bool = False,
    ) -> DataFrame:
        """Remove the common lines from ``text``, and add ``n_lines`` and ``n_dropped``.

        Pass ``hashes`` to reuse stored :func:`compute_line_hashes` output. With ``min_documents=1``,
        stripping a batch before adding it keeps only the lines not seen in earlier batches.
        ``spare_first`` keeps each common line in the lowest ``doc_id`` that contains it.
        """
        hashes = compute_line_hashes(docs) if hashes is None else hashes
        lines = hashes.select(
            *_ROW_KEY, F.posexplode("hashes").alias("line_no", "line_hash")
        )
        lines = lines.dropna(subset="line_hash")
        lines_to_drop = skew_join(
            lines, self.common_lines(), ["line_hash"], "left_semi"
        )
        if spare_first:
            lines_to_drop = write_out(lines_to_drop)
            first_docs = lines_to_drop.groupBy("line_hash").agg(
                F.min("doc_id").alias("doc_id")
            )
            lines_to_drop = skew_join(
                lines_to_drop, first_docs, ["line_hash", "doc_id"], "left_anti"
            )
        dropped_by_doc = lines_to_drop.groupBy(*_ROW_KEY).agg(
            F.collect_set("line_no").alias("dropped")
        )
        df = pack_columns(docs, "doc_id", "text").withColumn(
            "text_hash", F.xxhash64("text")
        )
        df = join_annotations(df, dropped_by_doc, _ROW_KEY, "left").withColumn(
            "lines", _split_lines()
        )
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
        )
        cleaned_text = F.array_join(
            F.transform(retained_indices, lambda i: F.get("lines", i)), "\n"
        )
        output_cols = {
            "text": F.when(F.isnull("dropped"), F.col("text")).otherwise(cleaned_text),
            "n_lines": F.size("lines").cast("long"),
            "n_dropped": F.zeroifnull(F.array_size("dropped")).cast("long"),
        }
        return unpack_columns(df.withColumns(output_cols), docs, "doc_id", *output_cols)

    def _compact(self) -> None:
        runs = self.runs()
        for level in sorted({run.level for run in runs}):
            level_runs = [run for run in runs if run.level == level]
            if len(level_runs) >= self.fan_in:
                first_run = level_runs[0]
                last_run = level_runs[-1]
                self._write(
                    self._merged(level_runs),
                    level + 1,
                    first_run.first,
                    last_run.last,
                    first_run.buckets,
                )
                return self._compact()
        return None

    def _merged(self, runs: Sequence[IndexRun]) -> DataFrame:
        if not runs:
            return empty_dataframe(self.spark, _RUN_SCHEMA)
        # Spark 4.1 plans a union of bucketed scans without a shuffle, but only aligns the buckets
        # if the union is row-based. The filter forces that; bare scans would yield partial sums.
        scans = (self._read(run).filter("n_docs > 0") for run in runs)
        counts = functools.reduce(DataFrame.unionByName, scans)
        return counts.groupBy("line_hash").agg(F.sum("n_docs").alias("n_docs"))

    def _write(
        self,
        counts: DataFrame,
        level: int,
        first_batch: int,
        last_batch: int,
        num_buckets: int,
    ) -> None:
        run_name = f"level{level}_batches{first_batch}-{last_batch}_buckets{num_buckets}_{uuid.uuid4().hex[:8]}"
        writer = files.writer_with_success_marker(
            counts.repartition(num_buckets, "line_hash")
        )
        writer = writer.bucketBy(num_buckets, "line_hash").sortBy("line_hash")
        path = files.qualify_path(self.spark, self.folder, run_name)
        with catalog_entry(self.spark) as table:
            writer.saveAsTable(table, "parquet", path=path)

    def _read(self, run: IndexRun) -> DataFrame:
        with bucketed_table(
            self.spark, run.path, _RUN_SCHEMA, "line_hash", run.buckets
        ) as table:
            return self.spark.table(table)


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 10,
    batches: int = 4,
    spare_first: bool = False,
) -> DataFrame:
    """Remove lines found in at least ``min_documents`` documents, optionally sparing the first.

    The corpus is added to a new :class:`LineIndex` in ``batches`` batches and then stripped. Each
    row is returned once, with the cleaned ``text``, the original ``n_lines`` and ``n_dropped``.

    Null or empty text counts as one blank line and is left unchanged. Blank lines are always kept,
    and a text with all lines removed becomes empty. Every row counts as a document, including
    duplicates and rows with a null ``doc_id``; a line repeated within a row counts once. Long texts
    are not truncated, and empty input yields empty output. Output columns overwrite input columns
    of the same name.
    """
    spark = docs.sparkSession
    index = LineIndex(spark, new_scratch_path(spark), min_documents)
    batch_col = F.pmod(F.xxhash64(*_ROW_KEY), F.lit(batches))
    hashes = write_out(
        compute_line_hashes(docs).withColumn("batch", batch_col), partition_by="batch"
    )
    for batch_id in range(batches):
        index.add(hashes.filter(F.col("batch") == batch_id), batch_id)
    return index.strip(docs, hashes, spare_first)

"""Tracks the keys of processed input rows to make ingestion idempotent."""

from __future__ import annotations

import dataclasses
import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmill.operators.joins import sort_merge_join, lookup_join, materialize_with_size
from oddsmill.session import run_concurrently, materialize
from oddsmill.sources.partitioned import AppendTable, id_partition_expr
from oddsmill.sources.tables import NO_HIGH_WATER_MARK, WriteAttemptLog


@dataclasses.dataclass(frozen=True)
class BatchKeyIndex:
    """An index of the unique ``key`` of every row in each batch, partitioned by ID range.

    A batch commits once all its writes succeed. Rows from uncommitted batches are reprocessed.
    """

    spark: SparkSession
    path: str
    key: str
    ids_per_block: int

    @property
    def batches(self) -> WriteAttemptLog:
        """The log of committed and uncommitted batches."""
        return WriteAttemptLog(self.spark, f"{self.path}/batches")

    def unreceipted(self, df: DataFrame) -> DataFrame | None:
        """Return rows whose key is not in any committed batch, or ``None`` if there are none."""
        if self.batches.latest()[0] == NO_HIGH_WATER_MARK:
            return None if df.isEmpty() else df
        key, index_table = self.key, self._ids
        blocks = F.collect_set(F.expr(index_table.partitions["block"]))
        blocks, min_key, max_key = df.agg(blocks, F.min(key), F.max(key)).first()
        if not blocks:
            return None
        index_df = materialize(
            index_table.read(block=blocks).filter(F.col(key).between(min_key, max_key))
        )
        batch_ids = index_df.agg(F.collect_set("batch")).first()[0]
        uncommitted_ids = [
            batch_id for batch_id in batch_ids if self.batches.mark_of(batch_id) is None
        ]
        if uncommitted_ids == batch_ids:
            return df
        index_df = index_df.filter(~F.col("batch").isin(uncommitted_ids))
        new_keys = materialize_with_size(
            sort_merge_join(df.select(key), index_df, [key], "left_anti")
        )
        if not new_keys.size:
            return None
        min_key, max_key = new_keys.rows.agg(F.min(key), F.max(key)).first()
        return lookup_join(
            df.filter(F.col(key).between(min_key, max_key)),
            new_keys,
            [key],
            "left_semi",
        )

    def take(
        self,
        df: DataFrame,
        *write_fns: Callable[[int], None],
        mark: int = NO_HIGH_WATER_MARK,
    ) -> None:
        """Call each write function with a new batch ID, record the keys of ``df`` and commit."""

        def record_keys(batch_id: int) -> None:
            self._ids.append(df.withColumn("batch", F.lit(batch_id)))

        with self.batches.next(mark) as batch_id:
            run_concurrently(
                self.spark,
                *(functools.partial(fn, batch_id) for fn in (*write_fns, record_keys)),
            )

    @property
    def _ids(self) -> AppendTable:
        schema = f"{self.key} bigint, batch bigint"
        partitions = {"block": id_partition_expr(self.key, self.ids_per_block)}
        return AppendTable(self.spark, f"{self.path}/ids", schema, partitions)

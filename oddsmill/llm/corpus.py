"""Readers for the text tables in a data directory."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession


@dataclasses.dataclass(frozen=True)
class Corpus:
    """Reads all columns of ``<folder>/<table>.parquet``, which can be a file or a directory."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Read the training documents: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``."""
        return self._table("documents")

    def labels(self) -> DataFrame:
        """Read labels for a subset of documents: ``doc_id``, and 0/1 ``quality`` and ``toxic``."""
        return self._table("labels")

    def benchmark(self) -> DataFrame:
        """Read benchmark items that must not leak into the training data: ``item_id``, ``text``."""
        return self._table("benchmark")

    def conversations(self) -> DataFrame:
        """Read the chat turns: ``conv_id``, ``turn``, ``role``, ``text``."""
        return self._table("conversations")

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

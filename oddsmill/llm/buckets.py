"""Parquet directories that are bucketed and sorted by a key to avoid shuffles.

Spark tracks bucketing only in its catalog, so a directory is temporarily registered as an external
table. Dropping the table does not affect the files or the DataFrames that read them.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

from oddsmill.sources import files


def get_default_bucket_count(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, used to bucket new directories."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextlib.contextmanager
def catalog_entry(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit."""
    table_name = f"bucketed_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@contextlib.contextmanager
def bucketed_table(
    spark: SparkSession, folder: str, schema: str, key: str, buckets: int
) -> Iterator[str]:
    """Temporarily register a directory as a bucketed table and yield its name to read or append."""
    location = (
        files.qualify_path(spark, folder).replace("\\", "\\\\").replace("'", "\\'")
    )
    with catalog_entry(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet CLUSTERED BY ({key}) "
            f"SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{location}'"
        )
        yield table_name

"""Skew-aware joins that broadcast a table only after measuring its size.

Catalyst estimates sizes from the input files, which is unreliable once JSON has been parsed and
exploded and can lead it to broadcast millions of ticks. Every join here therefore uses a hint.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from oddsmill.session import materialize
from oddsmill.settings import BROADCAST_LIMIT

SALT_BUCKETS = 32
"""Number of salt buckets per hot key when AQE skew join handling is disabled."""

HOT_KEY_FRACTION = 0.001
"""Fraction of rows at which a key is salted. This limits salting to at most 1,000 keys."""


class SizedTable(NamedTuple):
    """A materialized DataFrame and its estimated in-memory size in bytes."""

    rows: DataFrame
    size: int

    @property
    def is_small(self) -> bool:
        """Whether the table is within the broadcast limit."""
        return self.size <= BROADCAST_LIMIT.get()


def materialize_with_size(df: DataFrame) -> SizedTable:
    """Materialize a DataFrame and estimate its size in bytes."""
    length_exprs = [
        f"coalesce(octet_length(string(`{field.name}`)), 0)"
        for field in df.schema
        if isinstance(
            field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
        )
    ]
    row_bytes_expr = " + ".join([f"{32 + 16 * len(df.columns)}L", *length_exprs])
    materialized_df = materialize(df)
    return SizedTable(
        materialized_df,
        materialized_df.selectExpr(f"coalesce(sum({row_bytes_expr}), 0)").first()[0],
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | SizedTable,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` table with one row per key.

    The join is null-safe. The lookup table is eagerly materialized and sized. If small, it is
    broadcast to avoid shuffling ``df``; otherwise the join falls back to :func:`skew_join`.
    """
    sized_lookup = (
        lookup if isinstance(lookup, SizedTable) else materialize_with_size(lookup)
    )
    if sized_lookup.size == 0 and how == "left_anti":
        return df
    if sized_lookup.is_small:
        return _null_safe_join(df, F.broadcast(sized_lookup.rows), keys, how)
    return skew_join(df, sized_lookup.rows, keys, how)


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join a skewed ``left`` to an unskewed ``right`` with a null-safe shuffle join.

    AQE splits skewed partitions at runtime, but only if no adjacent operator shares the join's
    partitioning. Adding a hash of the keys as a join key prevents that sharing and provides a cheap
    leading sort key. If AQE skew join handling is disabled, hot keys are salted instead.
    """
    left, right = (
        side.withColumn("_hash", F.xxhash64(*keys)) for side in (left, right)
    )
    if not _is_aqe_skew_join_enabled(left.sparkSession):
        hot_hashes = left.freqItems(["_hash"], HOT_KEY_FRACTION).first()[0]
        num_salts = F.when(F.col("_hash").isin(hot_hashes), SALT_BUCKETS).otherwise(1)
        left = left.withColumn("_salt", F.spark_partition_id() % num_salts)
        right = right.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        keys = [*keys, "_salt"]
    return _null_safe_join(left, right.hint("merge"), ["_hash", *keys], how).drop(
        "_hash", "_salt"
    )


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right_aliases = {name: f"_their_{name}" for name in keys}
    condition = " AND ".join(
        f"`{left_key}` <=> `{right_key}`"
        for left_key, right_key in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(condition), how
    ).drop(*right_aliases.values())


def _is_aqe_skew_join_enabled(spark: SparkSession) -> bool:
    conf_keys = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    return all(spark.conf.get(name).lower() == "true" for name in conf_keys)


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose keys occur in ``right``. Either side may be skewed."""
    return lookup_join(left, right.select(*keys).distinct(), keys, "left_semi")


def missing_from(
    left: DataFrame, right: DataFrame | SizedTable, keys: Sequence[str]
) -> DataFrame:
    """Anti-join ``left`` against ``right`` on ``keys``. Either side may be skewed.

    If ``right`` is a :class:`SizedTable`, it must already consist of distinct keys.
    """
    distinct_keys = (
        right if isinstance(right, SizedTable) else right.select(*keys).distinct()
    )
    return lookup_join(left, distinct_keys, keys, "left_anti")


def bitmap_semi_join(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose integer ``key`` occurs in ``ids``. Null keys never match.

    Up to 64 consecutive ids are packed into one bitmap row, so far more ids fit within the
    broadcast limit before a large ``df`` has to be shuffled.
    """
    word_expr = f"shiftright(`{key}`, 6) AS _word"
    mask_expr = f"shiftleft(1L, int(`{key}` & 63))"
    bitmaps = ids.selectExpr(word_expr, f"{mask_expr} AS _bits").groupBy("_word")
    bitmaps = bitmaps.agg(F.bit_or("_bits").alias("_bits"))
    joined_df = lookup_join(df.selectExpr("*", word_expr), bitmaps, ["_word"])
    return joined_df.filter(f"(_bits & {mask_expr}) != 0").drop("_word", "_bits")


def find_first_unseen(
    df: DataFrame, seen: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    """Return the minimum of the unique ``order`` column for each key in ``df`` but not ``seen``."""
    combined_df = df.select(*keys, order).unionByName(
        seen.select(*keys), allowMissingColumns=True
    )
    min_if_unseen = F.when(F.count(order) == F.count("*"), F.min(order))
    return (
        combined_df.groupBy(*keys)
        .agg(min_if_unseen.alias(order))
        .select(order)
        .dropna()
    )


def sort_merge_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables of unbounded size on unskewed keys, such as unique keys.

    A side that was just aggregated or windowed by the same keys needs no additional shuffle.
    """
    return left.join(right.hint("merge"), list(keys), how)

"""Append tables stored as plain partitioned Parquet directories.

Jobs specify the partitions their batch touches, and no others are listed or read. A failed append
may leave partial data, so jobs deduplicate by row key to make retries idempotent.
"""

from __future__ import annotations

import dataclasses
import itertools
import json
import uuid
from collections.abc import Iterable, Mapping
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from oddsmill.functions.times import DAY_MS, HOUR_MS, LOCAL_OFFSET_HOURS
from oddsmill.operators.joins import SizedTable, lookup_join
from oddsmill.session import COMPACT_CODEC, write_out
from oddsmill.sources import files
from oddsmill.sources.tables import conform_to_schema, read_dirs

UNDATED_PARTITION = "undated"
"""Fallback partition for timestamps that are null or outside the years 2000 to 2099."""

_PARTITION_TIME_RANGE_MS = (946_684_800_000, 4_102_444_799_999)
_NUM_ID_PARTITIONS = 1024
_BYTES_PER_VALUE = 48
_MIN_ROWS_PER_FILE = 5000
_OUTLIER_FRACTION = 0.01
_FIRST_VERSION = "000000"


def day_partition_expr(epoch_ms: str) -> str:
    """Return SQL that partitions a timestamp by local date, into at most 36,527 partitions."""
    epoch_days = f"({epoch_ms} + {LOCAL_OFFSET_HOURS * HOUR_MS}) DIV {DAY_MS}"
    in_range = "{} BETWEEN {} AND {}".format(epoch_ms, *_PARTITION_TIME_RANGE_MS)
    return f"if({in_range}, string(date_from_unix_date(int({epoch_days}))), '{UNDATED_PARTITION}')"


def id_partition_expr(key: str, range_size: int) -> str:
    """Return SQL that assigns ranges of increasing IDs round-robin to 1,024 partitions."""
    return f"pmod({key} DIV {range_size}, {_NUM_ID_PARTITIONS})"


def collect_partition_values(df: DataFrame, *partition_exprs: str) -> list[list]:
    """Collect the distinct values of each :func:`day_partition_expr` or :func:`id_partition_expr`."""
    return list(
        df.selectExpr(*(f"collect_set({expr})" for expr in partition_exprs)).first()
    )


def _batch_stats_aggs(name: str, partition_exprs: Iterable[str]) -> list[Column]:
    agg_exprs = [
        f"min({name})",
        f"max({name})",
        f"count_if({name} IS NULL)",
        "count(*)",
    ]
    agg_exprs += [f"collect_set({expr})" for expr in partition_exprs]
    return [F.expr(expr).alias(f"figure_{i}") for i, expr in enumerate(agg_exprs)]


class BatchStats:
    """Single-pass batch statistics: an integer column's bounds, counts and partition values."""

    def __init__(
        self,
        batch_df: DataFrame,
        name: str,
        *partition_exprs: str,
        found: Iterable | None = None,
    ) -> None:
        self._values = batch_df.select(name)
        if found is None:
            found = batch_df.select(*_batch_stats_aggs(name, partition_exprs)).first()
        self._low, self._high, self._nulls, self.rows, *self.partitions = found

    @classmethod
    def on_writing(
        cls, df: DataFrame, name: str, *partition_exprs: str
    ) -> tuple[DataFrame, Self]:
        """Materialize ``df`` as Parquet and return it with statistics observed during the write."""
        observation = Observation()
        observed_df = df.observe(observation, *_batch_stats_aggs(name, partition_exprs))
        batch_df = write_out(observed_df, codec=COMPACT_CODEC)
        return batch_df, cls(
            batch_df, name, *partition_exprs, found=observation.get.values()
        )

    def narrow(self, stored_df: DataFrame) -> DataFrame:
        """Prune rows of ``stored_df`` that cannot join to the batch on the statistics column.

        The min/max filter is pushed down to the scan, which skips files outside the range. Small
        batches also apply a semi join, so one late row does not pull in hours of extra data.
        """
        name = self._values.columns[0]
        key_col = F.col(name)
        in_range = key_col.between(self._low, self._high)
        stored_df = stored_df.filter(
            in_range | key_col.isNull() if self._nulls else in_range
        )
        keys = SizedTable(self._values, self.rows * _BYTES_PER_VALUE)
        return (
            lookup_join(stored_df, keys, [name], "left_semi")
            if keys.is_small
            else stored_df
        )


@dataclasses.dataclass(frozen=True)
class AppendTable:
    """A table with an explicit ``schema``, partitioned by the SQL expressions in ``partitions``."""

    spark: SparkSession
    path: str
    schema: str
    partitions: Mapping[str, str] = dataclasses.field(default_factory=dict)

    def read(self, **partition_filters: Iterable) -> DataFrame:
        """Read the current rows, optionally restricted to the given partition values.

        Spark treats scans of the same directories as equivalent, so do not combine reads from
        before and after an append in one query plan.
        """
        return read_dirs(
            self.spark,
            self._folders(partition_filters),
            self.schema,
            basePath=self.path,
        )

    def near(self, batch_df: DataFrame, column: str) -> DataFrame:
        """Read rows that may match the batch on ``column``, from which ``day`` is derived."""
        if not files.exists(self.spark, self.path):
            return self.read()
        stats = BatchStats(batch_df, column, self.partitions["day"])
        return stats.narrow(self.read(day=stats.partitions[0]))

    def append(self, df: DataFrame, gather: bool = False) -> None:
        """Append rows, matching columns by name. Set ``gather`` to rebalance into fewer files."""
        self._write(self._placed(df, gather), list(self.partitions))

    def extended(self, columns_ddl: str) -> Self:
        """Return this table with extra columns, which readers of the base schema ignore."""
        return dataclasses.replace(self, schema=f"{self.schema}, {columns_ddl}")

    def _placed(self, df: DataFrame, gather: bool | Column) -> DataFrame:
        derived_exprs = (
            f"{expr} AS {name}"
            for name, expr in self.partitions.items()
            if expr != name
        )
        df = conform_to_schema(df, self.schema).selectExpr("*", *derived_exprs)
        if isinstance(gather, Column):
            return df.filter(~gather).union(
                df.filter(gather).hint("rebalance", *self.partitions)
            )
        return df.hint("rebalance", *self.partitions) if gather else df

    def _write(self, df: DataFrame, partition_cols: list[str]) -> None:
        # With the default attempt ID, an append would also commit files left by a killed job.
        options = {
            "mapreduce.job.application.attempt.id": str(uuid.uuid4().int % 2**31)
        }
        df.write.options(**options).parquet(
            self.path, "append", partition_cols or None, COMPACT_CODEC
        )

    def _folders(self, partition_filters: Mapping[str, Iterable]) -> list[str]:
        names = list(self.partitions)
        names = names[: max(map(names.index, partition_filters), default=-1) + 1]
        levels = (
            [f"{name}={value}" for value in partition_filters.get(name, "*")]
            for name in names
        )
        patterns = (
            "/".join([self.path, *parts]) for parts in itertools.product(*levels)
        )
        return [
            path for pattern in patterns for path in files.glob(self.spark, pattern)
        ]


class DailyTable(AppendTable):
    """An append table with a top-level ``day`` partition that supports partition overwrites.

    An overwrite creates a new ``version`` directory in each affected day, and all become visible
    together on commit. Appends go to a day's current version. A retention policy may delete the
    other versions.
    """

    def days(self) -> list[str]:
        """Return the day partitions that have been written."""
        return list(self._versions(["*"]))

    def scattered(self, df: DataFrame) -> bool | Column:
        """Return the ``gather`` condition selecting days that would otherwise produce small files.

        Other days are clustered well enough to write without a shuffle. Splitting the two groups
        costs a second scan, so rebalancing is skipped when only a few rows and files are affected.
        """
        partition_cols = (
            F.expr(expr).alias(name) for name, expr in self.partitions.items()
        )
        counts_df = df.select(F.spark_partition_id().alias("task"), *partition_cols)
        counts_df = counts_df.groupBy("task", *self.partitions).count()
        aggs = F.sum("count").alias("rows"), F.count("*").alias("files")
        day_stats = counts_df.groupBy("day").agg(*aggs).collect()
        small_file_days = [
            row for row in day_stats if row.rows < _MIN_ROWS_PER_FILE * row.files
        ]
        few_rows = sum(row.rows for row in small_file_days) <= _OUTLIER_FRACTION * sum(
            row.rows for row in day_stats
        )
        few_files = (
            sum(row.files for row in small_file_days)
            <= sum(row.files for row in day_stats) / 2
        )
        if few_rows and few_files:
            return False
        return (
            F.col("day").isin([row.day for row in small_file_days])
            if len(small_file_days) < len(day_stats)
            else True
        )

    def append(
        self, df: DataFrame, gather: bool | Column = False, days: Iterable[str] = ("*",)
    ) -> None:
        """Append rows. If given, ``days`` must cover every row, as no other day is checked."""
        overwritten_versions = {
            day: ver
            for day, ver in self._versions(days).items()
            if ver != _FIRST_VERSION
        }
        version_col = F.lit(_FIRST_VERSION)
        if overwritten_versions:
            version_map = F.from_json(
                F.lit(json.dumps(overwritten_versions)), "map<string, string>"
            )
            version_col = F.coalesce(version_map[F.col("day")], version_col)
        self._write_version(self._placed(df, gather), version_col)

    def replace(
        self, df: DataFrame, days: Iterable[str] = ("*",), gather: bool | Column = True
    ) -> None:
        """Overwrite ``days`` (all by default) with ``df``, which may read from this table."""
        current_versions = self._versions(days)
        next_number = (
            max((int(version[:6]) for version in current_versions.values()), default=0)
            + 1
        )
        version = f"{next_number:06d}-{uuid.uuid4().hex[:8]}"
        self._write_version(self._placed(df, gather), F.lit(version))
        for day in current_versions:
            files.touch(
                self.spark, f"{self.path}/day={day}/version={version}/_rewritten"
            )
        self.finish(version)

    def finish(self, version: str) -> None:
        """Commit an overwrite, making its version visible to readers."""
        files.touch(self.spark, f"{self.path}/_finished/{version}")

    def _write_version(self, df: DataFrame, version_col: Column) -> None:
        partition_cols = ["day", "version", *list(self.partitions)[1:]]
        self._write(df.withColumn("version", version_col), partition_cols)

    def _counts(self, version: str) -> bool:
        commit_marker = f"{self.path}/_finished/{version}"
        return version == _FIRST_VERSION or files.exists(self.spark, commit_marker)

    def _versions(self, days: Iterable[str]) -> dict[str, str]:
        day_versions = [
            [segment.partition("=")[2] for segment in path.split("/")[-2:]]
            for day in days
            for path in files.glob(self.spark, f"{self.path}/day={day}/version=*")
        ]
        committed = set(filter(self._counts, {version for _, version in day_versions}))
        return {
            day: version
            for day, version in sorted(day_versions)
            if version in committed
        }

    def _folders(self, partition_filters: Mapping[str, Iterable]) -> list[str]:
        if partition_filters.keys() - {"day"}:
            raise ValueError(
                "Only days can be chosen; filter the rows for other partitions."
            )
        versions = self._versions(partition_filters.get("day", "*")).items()
        return [f"{self.path}/day={day}/version={version}" for day, version in versions]

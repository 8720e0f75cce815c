"""Versioned tables with atomic full overwrites, and the write attempt log that backs them.

Spark's overwrite mode deletes a table before writing the new data. Here, each overwrite goes to the
next version directory and becomes visible on commit. Nothing is deleted, and each table assumes a
single writer at a time. For append tables, see :mod:`oddsmill.sources.partitioned`.
"""

from __future__ import annotations

import bisect
import contextlib
import dataclasses
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from oddsmill.session import run_concurrently
from oddsmill.sources import files

NO_HIGH_WATER_MARK = -1


def _cast_expr(expression: str, field: StructField) -> str:
    return f"CAST({expression} AS {field.dataType.simpleString()}) AS `{field.name}`"


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that Catalyst can optimize out of joins and unions."""
    null_exprs = ", ".join(
        _cast_expr("NULL", field) for field in StructType.fromDDL(schema)
    )
    return spark.sql(f"SELECT {null_exprs} WHERE false")


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns of ``schema`` by name and cast them to their declared types."""
    fields = StructType.fromDDL(schema)
    return df.selectExpr(*(_cast_expr(f"`{field.name}`", field) for field in fields))


def read_dirs(
    spark: SparkSession,
    paths: Sequence[str],
    schema: str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read the files currently in the directories, selecting only the columns of ``schema``."""
    if not paths:
        return empty_dataframe(spark, schema)
    fields = StructType.fromDDL(schema)
    return spark.read.load(list(paths), file_format, fields, **options).selectExpr(
        *fields.names
    )


@dataclasses.dataclass(frozen=True)
class WriteAttemptLog:
    """A log of write attempts, numbered from 0 and stored as empty marker files under ``path``.

    Each committed attempt records a high-water mark for the input it covers. Attempt IDs are
    contiguous, so the latest is found by binary search without listing earlier attempts.
    """

    spark: SparkSession
    path: str

    @contextlib.contextmanager
    def next(self, mark: int = NO_HIGH_WATER_MARK) -> Iterator[int]:
        """Yield the next attempt ID and commit the attempt if the block exits without error."""
        attempt_id = self._count()
        files.touch(self.spark, f"{self.path}/{attempt_id}/started")
        yield attempt_id
        self.finish(attempt_id, mark)

    def note(self, mark: int) -> None:
        """Record a high-water mark without writing any data."""
        self.finish(self._count(), mark)

    def finish(self, attempt_id: int, mark: int) -> None:
        """Commit an attempt with the given high-water mark."""
        files.touch(self.spark, f"{self.path}/{attempt_id}/mark={mark}")

    def mark_of(self, attempt_id: int) -> int | None:
        """Return an attempt's high-water mark, or ``None`` if it is uncommitted."""
        marker_paths = files.glob(self.spark, f"{self.path}/{attempt_id}/mark=*")
        return int(marker_paths[0].rpartition("=")[2]) if marker_paths else None

    def finished(self, after: int = NO_HIGH_WATER_MARK) -> Iterator[tuple[int, int]]:
        """Yield ``(attempt_id, mark)`` for committed attempts above ``after``, latest first."""
        for attempt_id in range(self._count() - 1, after, -1):
            if (mark := self.mark_of(attempt_id)) is not None:
                yield attempt_id, mark

    def latest(self) -> tuple[int, int]:
        """Return the last committed ID and mark; both are :data:`NO_HIGH_WATER_MARK` if none."""
        return next(self.finished(), (NO_HIGH_WATER_MARK, NO_HIGH_WATER_MARK))

    def _count(self) -> int:
        def is_unused(attempt_id: int) -> bool:
            return not files.exists(self.spark, f"{self.path}/{attempt_id}")

        low, high = 0, 0
        while not is_unused(high):
            low, high = high + 1, 2 * high + 1
        return bisect.bisect_left(range(high), True, low, key=is_unused)


@dataclasses.dataclass(frozen=True)
class Table:
    """A versioned table with an explicit ``schema``. It need not exist before the first write.

    An overwrite can commit a high-water ``mark`` atomically with its data, so a restarted job knows
    exactly where to resume. A retention policy may delete all but the current version.
    """

    spark: SparkSession
    path: str
    schema: str
    file_format: str = "parquet"

    @property
    def mark(self) -> int:
        """The high-water mark of the current version."""
        return self._attempts.latest()[1]

    def read(self) -> DataFrame:
        """Read a snapshot of the current version, unaffected by later writes."""
        return self._read(self._attempts.latest()[0])

    def replace(
        self,
        df: DataFrame,
        mark: int = NO_HIGH_WATER_MARK,
        alongside: Sequence[Callable[[], object]] = (),
    ) -> DataFrame:
        """Overwrite the table with ``df``, which may read from it, and return the new version.

        Writes in ``alongside`` run concurrently; the overwrite commits only once they also succeed.
        """
        writer = conform_to_schema(df, self.schema).write.format(self.file_format)
        with self._attempts.next(mark) as version:
            run_concurrently(
                self.spark, lambda: writer.save(self._folder(version)), *alongside
            )
        return self._read(version)

    def extended(self, columns_ddl: str) -> Table:
        """Return this table with extra columns, which readers of the base schema ignore."""
        return dataclasses.replace(self, schema=f"{self.schema}, {columns_ddl}")

    @property
    def _attempts(self) -> WriteAttemptLog:
        return WriteAttemptLog(self.spark, f"{self.path}/_attempts")

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def _read(self, version: int) -> DataFrame:
        paths = [] if version == NO_HIGH_WATER_MARK else [self._folder(version)]
        return read_dirs(self.spark, paths, self.schema, self.file_format)

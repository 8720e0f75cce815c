"""Helpers for comparing Spark results with their SQL definitions."""

from __future__ import annotations

import json
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame

from oddsmill.definitions import build_sql_definition

TABLES = (
    "feed_lines",
    "catalogue_responses",
    "book_responses",
    "sport_responses",
    "odds_history",
    "runner_results",
    "quality_checkpoints",
    "capture_files",
)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
    return connection


def _arrow_to_tuples(table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as plain tuples in a deterministic order."""
    return in_order(_arrow_to_tuples(df.toArrow()))


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their non-float values first, so floating-point error cannot reorder them."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) if not isinstance(value, float) else "" for value in row
        ]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order: floats to nine digits, other values exactly."""
    actual = in_order(actual)
    expected = in_order(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        if actual_row != expected_row:
            assert actual_row == tuple(
                (
                    pytest.approx(value, rel=1e-9, abs=1e-12)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            ), (actual_row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def _normalize_json(row: tuple) -> tuple:
    """Normalize a runner field's JSON value, since whitespace and number format may differ."""
    *head, value, number, entries = row
    if head[3] != "id":
        value = json.dumps(json.loads(value, parse_int=float), sort_keys=True)
    return (*head, value, number, entries)


def assert_matches_definition(
    result_df: DataFrame, query_name: str, data_dir: str
) -> None:
    """Assert that a query's columns, types and rows equal those of its SQL definition."""
    expected = connect(data_dir).sql(build_sql_definition(query_name)).to_arrow_table()
    actual = result_df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    normalize = _normalize_json if query_name == "runner_change_fields" else tuple
    assert_same_rows(
        map(normalize, _arrow_to_tuples(actual)),
        map(normalize, _arrow_to_tuples(expected)),
    )


def count_shuffled_rows(spark, action) -> int:
    """Run an action and return the total shuffle write records across its stages."""
    sc = spark.sparkContext._jsc.sc()
    first_stage_id = sc.dagScheduler().nextStageId()
    action()
    sc.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, sc.dagScheduler().nextStageId())
    tracked_ids = filter(spark.sparkContext.statusTracker().getStageInfo, stage_ids)
    return sum(
        sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in tracked_ids
    )


def with_read_counter(df: DataFrame, read_counter: Accumulator) -> DataFrame:
    """Wrap ``df`` so that each evaluation adds the number of rows read to ``read_counter``."""

    def count_rows(batches):
        for batch in batches:
            read_counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )

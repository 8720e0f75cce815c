"""Tests for the wide table and for loading, compacting and backfilling the history table."""

from __future__ import annotations

import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from oddsmill.functions.times import DAY_MS
from oddsmill.history import queries, store
from oddsmill.settings import BROADCAST_LIMIT, BULK_ROWS
from oddsmill.sources.partitioned import DailyTable, BatchStats
from tests import samples
from tests.compare import with_read_counter, collect_sorted_rows, count_shuffled_rows
from tests.samples import T0, sample_runners, sample_wide_table


def test_local_times_use_fixed_utc_offsets(spark):
    row = sample_wide_table(spark).filter("image = 'C1'").first()
    day = datetime.datetime(2024, 1, 1)
    assert row.as_of_time == day.replace(hour=17)
    assert row.match_start_time == day.replace(hour=10)
    assert row.change_time == day.replace(hour=8, second=1, microsecond=500_000)
    assert row.runner_name == "Alder"


@pytest.mark.parametrize(
    ("first", "condition", "second", "by_volume", "by_tick"),
    [
        ({}, "true", {}, 0, 0),
        ({}, "true", {"first_volume": 16000.0}, 4, 0),
        ({"second_volume": None}, "true", {"second_volume": None}, 1, 0),
        ({}, "NOT (id = '10' AND image = 'I0')", {}, 0, 1),
    ],
    ids=["same input", "changed volume", "null volume", "runner missed at first"],
)
def test_second_load_appends_expected_row_count(
    spark, warehouse, first, condition, second, by_volume, by_tick
):
    existing_df = sample_wide_table(spark, **first).filter(condition)
    batch_df = sample_wide_table(spark, **second)
    for load_fn, expected in [
        (store.append_by_volume, by_volume),
        (store.merge_unseen, by_tick),
    ]:
        store.import_history(warehouse.history, existing_df)
        assert load_fn(warehouse.history, batch_df).count() == expected
        assert warehouse.history.read().count() == existing_df.count() + expected


def test_overlapping_merges_create_table_without_duplicates(spark, warehouse):
    wide_df = sample_wide_table(spark)
    for batch_df in (
        wide_df.filter("image = 'I0'"),
        wide_df.select(*reversed(wide_df.columns)),
        wide_df,
    ):
        store.merge_unseen(warehouse.history, batch_df)
    assert collect_sorted_rows(
        warehouse.history.read().drop("change_date")
    ) == collect_sorted_rows(wide_df)
    partitions = {
        path.name for path in Path(warehouse.history.path).rglob("change_date=*")
    }
    assert partitions == {"change_date=2024-01-01"}


def test_merge_skips_ticks_stored_under_different_change_date(spark, warehouse):
    batch_df = sample_wide_table(spark)
    undated_df = batch_df.withColumn("change_time", F.lit(None).cast("timestamp_ntz"))
    store.import_history(warehouse.history, undated_df)
    assert store.merge_unseen(warehouse.history, batch_df).count() == 0


def test_compaction_keeps_earliest_load_and_recovers_from_failure(
    spark, warehouse, monkeypatch
):
    original_df = sample_wide_table(spark)
    reloaded_df = original_df.withColumns(
        {"as_of": F.col("as_of") + 1, "total_matched": F.lit(1.0)}
    )
    store.import_history(
        warehouse.history, reloaded_df.union(original_df).union(original_df)
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(DailyTable, "finish", samples.fail)
        store.compact(warehouse.history)
    assert warehouse.history.read().count() == 15

    for copies in (3, 1):
        compacted_df = store.compact(warehouse.history).drop("change_date")
        assert collect_sorted_rows(compacted_df) == collect_sorted_rows(
            original_df.withColumn("copies", F.lit(copies))
        )


def test_backfill_fills_only_nulls_and_is_idempotent(spark, warehouse):
    complete_df = sample_wide_table(spark).withColumn(
        "eventtype_name", F.lit("Outdated")
    )
    columns_to_null = ("runner_name", "opendate", "match_start_time")
    null_exprs = {
        name: F.when(F.col("id") != "9", F.col(name)) for name in columns_to_null
    }
    store.import_history(warehouse.history, complete_df.withColumns(null_exprs))

    updated_df = store.backfill(warehouse.history, sample_runners(spark))
    assert collect_sorted_rows(updated_df.select("id", "filled")) == [
        ("9", 2),
        ("9", 2),
    ]
    assert store.backfill(warehouse.history, sample_runners(spark)).count() == 0
    assert collect_sorted_rows(
        warehouse.history.read().drop("change_date")
    ) == collect_sorted_rows(complete_df)


def test_backfill_rewrites_only_affected_partitions(spark, warehouse):
    fillable_row = {"market_id": "1.100", "id": "9", "runner_name": None}
    unfillable_row = {"runner_name": None, "timestamp": T0 + DAY_MS}
    history = warehouse.history
    store.import_history(
        history, samples.history(spark, {}, fillable_row, unfillable_row)
    )
    unaffected_files = samples.snapshot_files(f"{history.path}/day=2024-01-02")
    assert store.backfill(history, sample_runners(spark)).count() == 1
    assert (
        samples.snapshot_files(f"{history.path}/day=2024-01-02")
        == unaffected_files
        != {}
    )
    files_before_rerun = samples.snapshot_files(history.path)
    store.backfill(history, sample_runners(spark))
    assert (samples.snapshot_files(history.path), history.read().count()) == (
        files_before_rerun,
        3,
    )


def test_merge_prunes_partitions_despite_many_outlier_timestamps(
    spark, warehouse, monkeypatch
):
    history = warehouse.history
    existing_rows = [{"timestamp": T0 + day * DAY_MS} for day in range(20)] + [
        {"timestamp": 0}
    ]
    store.import_history(history, samples.history(spark, *existing_rows))
    for path in Path(history.path).glob("day=2024-01-*/*/*/*.parquet"):
        if "2024-01-06" not in str(path):
            path.write_text("corrupted on purpose: reading this day would fail")

    outlier_rows = [{"timestamp": (i - 50) * 10 * DAY_MS} for i in range(100)]
    batch_df = samples.history(
        spark, *outlier_rows, existing_rows[5], existing_rows[5] | {"id": "2"}
    )
    accessed_paths = samples.record_file_lookups(monkeypatch)
    assert store.merge_unseen(history, batch_df).count() == 99 + 1
    partitions = {
        part
        for path in accessed_paths
        for part in path.split("/")
        if part.startswith("day=")
    }
    assert partitions == {"day=2024-01-06", "day=undated"}


def test_large_single_day_batches_are_written_without_full_shuffle(
    spark, warehouse, configure
):
    def make_batch(start: int, end: int):
        offsets_df = spark.range(start, end, numPartitions=1).toDF("offset")
        df = offsets_df.crossJoin(F.broadcast(samples.history(spark, {})))
        timestamp = F.when(F.col("offset") % 10_000 > 0, T0 + F.col("offset") * 1000)
        return df.withColumn("timestamp", timestamp).drop("offset")

    configure({BULK_ROWS.key: 10_000, BROADCAST_LIMIT.key: 2000})
    history = warehouse.history
    assert (
        count_shuffled_rows(
            spark, lambda: store.import_history(history, make_batch(0, 10_000))
        )
        < 1000
    )
    assert (
        count_shuffled_rows(
            spark, lambda: store.merge_unseen(history, make_batch(9900, 20_000))
        )
        < 1000
    )
    timestamps = [row.timestamp for row in history.read().select("timestamp").collect()]
    assert len(timestamps) == len(set(timestamps)) == 19_999


@pytest.mark.parametrize(
    ("strays", "days", "scans"), [(10, 1, 2), (1000, 1, 3), (10, 10, 3)]
)
def test_import_uses_extra_scan_only_for_many_outlier_rows_or_files(
    spark, warehouse, strays, days, scans
):
    offsets_df = spark.range(10_000, numPartitions=1).toDF("offset")
    timestamp = F.expr(
        f"{T0} + if(offset < {strays}, 1 + offset % {days}, 0) * {DAY_MS}"
    )
    df = offsets_df.crossJoin(F.broadcast(samples.history(spark, {})))
    df = df.withColumn("timestamp", timestamp)
    read_counter = spark.sparkContext.accumulator(0)
    store.import_history(warehouse.history, with_read_counter(df, read_counter))
    assert read_counter.value == scans * 10_000
    assert warehouse.history.read().count() == 10_000
    assert len(warehouse.history.days()) == 1 + days


@pytest.mark.parametrize("times", [[], [None], [T0, T0, T0 + DAY_MS, 0, None]])
def test_batch_stats_collected_on_write_match_scanned_stats(spark, warehouse, times):
    existing_df = samples.history(
        spark, *({"timestamp": ts} for ts in [*times, T0 + 1])
    )
    df = samples.make_dataframe(
        spark, [(ts,) for ts in times], "timestamp bigint"
    ).repartition(3)
    day_expr = warehouse.history.partitions["day"]
    batch_df, stats = BatchStats.on_writing(df, "timestamp", day_expr)
    assert stats.rows == batch_df.count() == len(times)
    assert sorted(stats.partitions[0]) == sorted(
        BatchStats(df, "timestamp", day_expr).partitions[0]
    )
    assert collect_sorted_rows(
        stats.narrow(existing_df).select("timestamp")
    ) == collect_sorted_rows(df)


@pytest.mark.parametrize("limit", [BROADCAST_LIMIT.default, 200, -1])
def test_bulk_merge_scans_existing_rows_once(
    spark, warehouse, configure, monkeypatch, limit
):
    existing_rows = [{}, {}, {"image": None}, {"timestamp": None}, {"market_id": None}]
    new_rows = [{"id": None}, {"id": None}, {"timestamp": T0 + 120_000}]
    store.import_history(warehouse.history, samples.history(spark, *existing_rows))

    configure({BULK_ROWS.key: 1, BROADCAST_LIMIT.key: limit})
    read_counter = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        BatchStats, "narrow", lambda _, df: with_read_counter(df, read_counter)
    )
    appended_df = store.merge_unseen(
        warehouse.history, samples.history(spark, *existing_rows, *new_rows)
    )
    assert collect_sorted_rows(appended_df.drop("change_date")) == collect_sorted_rows(
        samples.history(spark, *new_rows)
    )
    assert read_counter.value == len(existing_rows)


def test_odds_wide_registers_sql_view(spark, data_sets):
    wide_df = queries.odds_wide(spark, data_sets["awkward"])
    assert collect_sorted_rows(
        spark.sql("SELECT * FROM odds_wide")
    ) == collect_sorted_rows(wide_df)

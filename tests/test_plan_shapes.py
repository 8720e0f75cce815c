"""Tests for physical plan properties that determine how queries scale to large inputs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from oddsmill.history import audit, store
from oddsmill.operators.scans import scan
from oddsmill.quality import checks, outliers
from oddsmill.registry import discover_queries
from oddsmill.settings import BROADCAST_LIMIT
from tests import samples
from tests.awkward import write_tables
from tests.compare import (
    assert_matches_definition,
    get_executed_plan,
    collect_sorted_rows,
)

QUERIES = discover_queries()


def get_query_plan(spark, data_sets, query_name: str) -> str:
    return get_executed_plan(QUERIES[query_name](spark, data_sets["awkward"]))


@pytest.mark.parametrize(
    "name",
    [
        "odds_wide",
        "odds_as_of",
        "runner_change_fields",
        "home_selections",
        "runner_offers",
    ],
)
def test_json_is_parsed_once_without_python_udfs(spark, data_sets, name):
    plan = get_query_plan(spark, data_sets, name)
    assert plan.count("from_json") == 1
    assert "Python" not in plan


def test_history_scan_uses_predicate_pushdown_and_column_pruning(
    spark, data_sets, configure
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plan = get_query_plan(spark, data_sets, "price_bars")
    assert "GreaterThan(batb_odds,1.0)" in plan
    assert "GreaterThanOrEqual(timestamp,1700000000000)" in plan
    assert (
        "struct<market_id:string,timestamp:bigint,id:string,batb_odds:double>" in plan
    )


@pytest.mark.parametrize(
    ("load", "pruning"),
    [
        (
            store.merge_unseen,
            r"PushedFilters: .*GreaterThanOrEqual\(timestamp,1704067200000\)",
        ),
        (
            store.append_by_volume,
            r"PartitionFilters: \[[^\]]*change_date[^\]]*2024-01-01",
        ),
    ],
)
def test_load_prunes_history_to_batch_time_range(
    spark, warehouse, configure, monkeypatch, load, pruning
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    batch_df = samples.sample_wide_table(spark)
    plans = []

    def capture_plan(incoming_df, stored_df, keys):
        plans.append(get_executed_plan(stored_df))
        return incoming_df

    store.import_history(warehouse.history, batch_df)
    monkeypatch.setattr(store, "missing_from", capture_plan)
    load(warehouse.history, batch_df)
    assert re.search(pruning, plans[0])


def test_key_audit_pushes_down_time_bounds(spark, tmp_path, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    batch_df = samples.sample_wide_table(spark)
    batch_df.write.parquet(str(tmp_path / "history"))
    filtered_df = spark.read.parquet(str(tmp_path / "history")).filter(
        audit.build_batch_time_filter(batch_df, "change_time")
    )
    assert "LessThanOrEqual(change_time,2024-01-01T08:00:03)" in get_executed_plan(
        filtered_df
    )
    assert filtered_df.count() == 5


def test_quality_checks_and_outlier_detection_each_scan_history_twice(spark, warehouse):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = samples.history(
        spark, *({"batb_odds": odds} for odds in (2.0, 2.0, 2.0, 2.0, 50.0))
    )
    history_df = df.mapInArrow(count_rows, df.schema)
    checks.run_checks(history_df, warehouse.quality_checkpoints).collect()
    assert rows_read.value == 2 * 5
    assert len(outliers.find_outlier_odds(history_df).collect()) == 1
    assert rows_read.value == 4 * 5


@pytest.mark.parametrize(
    ("name", "module"),
    [
        ("quote_history", "feed.quotes"),
        ("ticks_with_known_volume", "feed.enrichment"),
        ("book_feed_reconciliation", "books.timeline"),
    ],
)
def test_skewed_runner_is_distributed_across_tasks(
    spark, tmp_path, configure, monkeypatch, name, module
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    burst = [
        samples.change("c", -n, {"1.100": [samples.runner(9, (2, n))]})
        for n in range(4000)
    ]
    books = [samples.reply(samples.book("1.100", 1.0, (9, "ACTIVE", [], [])))]
    data_dir = write_tables(
        tmp_path,
        feed_lines=collect_sorted_rows(samples.lines(spark, burst)),
        catalogue_responses=collect_sorted_rows(
            samples.replies(spark, samples.catalogue())
        ),
        book_responses=collect_sorted_rows(samples.replies(spark, books)),
    )
    max_segment_sizes = []

    def scan_spy(df, measures, *, segment, **options):
        max_segment_sizes.append(
            df.groupBy(segment).count().agg(F.max("count")).first()[0]
        )
        return scan(df, measures, segment=segment, **options)

    monkeypatch.setattr(f"oddsmill.{module}.scan", scan_spy)
    assert_matches_definition(QUERIES[name](spark, data_dir), name, data_dir)
    assert 0 < max(max_segment_sizes) < 4000 / 5


def test_top_movers_applies_group_limit_before_shuffle(spark, data_sets):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_query_plan(spark, data_sets, "top_price_movers"),
    )


@pytest.mark.parametrize(
    "name",
    [
        "odds_wide",
        "odds_load_run",
        "append_odds_history",
        "load_message_logs",
        "book_feed_reconciliation",
        "history_duplicates",
        "odds_outliers",
        "favourite_changes",
        "quote_history",
    ],
)
def test_results_are_unchanged_with_broadcast_joins_disabled(
    spark, data_sets, configure, name
):
    configure({BROADCAST_LIMIT.key: -1})
    result_df = QUERIES[name](spark, data_sets["awkward"])
    assert not re.search("Broadcast|Cartesian", get_executed_plan(result_df))
    assert_matches_definition(result_df, name, data_sets["awkward"])

"""Tests comparing the distributed operators with their single-task equivalents."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from oddsmill.operators import joins, scans
from oddsmill.operators.components import connected_components
from oddsmill.operators.ordering import histogram, histogram_quantiles, add_row_numbers
from oddsmill.settings import BROADCAST_LIMIT
from tests.compare import assert_same_rows, get_executed_plan, collect_sorted_rows
from tests.samples import make_dataframe

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}
NO_BROADCAST_CONF = {BROADCAST_LIMIT.key: -1}
SALTED_JOIN_CONF = (
    NO_BROADCAST_CONF
    | NO_COALESCE_CONF
    | {"spark.sql.adaptive.skewJoin.enabled": False}
)


def largest_partition_fraction(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def skewed(spark):
    """Return a skewed DataFrame, with key 0 in half the rows, and its row counts per key."""
    df = spark.range(80_000, numPartitions=16).selectExpr(
        "id", "if(id % 2 = 0, 0, id) AS key"
    )
    return df, df.groupBy("key").agg(F.count("*").alias("size"))


@pytest.mark.parametrize(
    "settings",
    [{}, NO_BROADCAST_CONF, SALTED_JOIN_CONF],
    ids=["small", "large", "salted"],
)
def test_lookup_join_returns_same_rows_for_all_strategies(spark, configure, settings):
    configure(settings)
    df = make_dataframe(
        spark,
        [("a", 1), ("a", 1), ("", 2), (None, 3), ("c", 4)],
        "key string, n bigint",
    )
    lookup_df = make_dataframe(
        spark, [("a", "A"), (None, "N"), ("z", "Z")], "key string, v string"
    )
    matched_rows = [("a", 1, "A"), ("a", 1, "A"), (None, 3, "N")]
    expected_by_join_type = {
        "inner": matched_rows,
        "left": [*matched_rows, ("", 2, None), ("c", 4, None)],
        "left_semi": [row[:2] for row in matched_rows],
        "left_anti": [("", 2), ("c", 4)],
    }
    for how, expected in expected_by_join_type.items():
        assert_same_rows(
            collect_sorted_rows(joins.lookup_join(df, lookup_df, ["key"], how)),
            expected,
        )


def test_lookup_join_broadcasts_only_when_measured_size_is_within_limit(
    spark, configure
):
    configure({BROADCAST_LIMIT.key: 50_000})
    df = spark.range(10)
    for length, is_broadcast in [(10, True), (10_000, False)]:
        lookup_df = spark.range(10).selectExpr(
            "id", f"array(repeat('x', {length})) AS text"
        )
        assert (
            "Broadcast" in get_executed_plan(joins.lookup_join(df, lookup_df, ["id"]))
        ) == is_broadcast


def test_aqe_splits_hot_key_despite_adjacent_aggregations_on_join_key(spark, configure):
    configure(
        NO_BROADCAST_CONF
        | {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": 32,
        }
    )
    joined_df = joins.lookup_join(*skewed(spark), ["key"])
    assert "skew=true" in get_executed_plan(
        joined_df.groupBy("key").agg(F.sum(F.col("id") * F.col("size")))
    )


def test_hot_key_is_salted_when_aqe_skew_join_is_disabled(spark, configure):
    configure(SALTED_JOIN_CONF)
    assert largest_partition_fraction(joins.lookup_join(*skewed(spark), ["key"])) < 0.3


def test_salting_replicates_only_hot_keys(spark, configure, monkeypatch):
    configure(SALTED_JOIN_CONF)
    monkeypatch.setattr(
        joins, "_null_safe_join", lambda df, lookup_df, keys, how: lookup_df
    )
    df, lookup_df = skewed(spark)
    assert (
        joins.skew_join(df, lookup_df, ["key"], "inner").count() < 2 * lookup_df.count()
    )


@pytest.mark.parametrize("window_frame", [scans.so_far, scans.before])
@pytest.mark.parametrize("keys", [["key"], []])
def test_scan_matches_window_over_full_series(spark, keys, window_frame):
    rng = random.Random(5)
    series = [
        (rng.choice("aaab"), time, rng.choice([None] * 8 + [-3, 0, time]))
        for time in rng.sample(range(2000), 400)
    ]
    df = make_dataframe(spark, series, "key string, time bigint, value bigint")
    value = F.col("value")
    aggregates = {
        "total": scans.running_sum(value),
        "peak": scans.running_max(value),
        "known": scans.last_non_null(value),
    }
    segment = F.floor(F.col("time") / 20)
    result_df = scans.scan(
        df, aggregates, keys=keys, order=["time"], segment=segment, frame=window_frame
    )
    window_spec = window_frame(Window.partitionBy(*keys).orderBy("time"))
    expected_df = df.select(
        "*",
        F.zeroifnull(F.sum(value).over(window_spec)),
        F.max(value).over(window_spec),
        F.last(value, ignorenulls=True).over(window_spec),
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected_df)


def test_scan_distributes_single_series_across_partitions(spark, configure):
    configure(NO_COALESCE_CONF)
    df = spark.range(20_000).selectExpr("'hot' AS key", "id * 20000 AS timestamp")
    aggregates = {"peak": scans.running_max(F.col("timestamp"))}
    result_df = scans.scan(
        df, aggregates, keys=["key"], order=["timestamp"], segment=scans.time_segment()
    )
    assert largest_partition_fraction(result_df.filter("peak >= 0")) < 0.2


def test_row_numbers_are_consecutive_across_partitions(spark, configure):
    configure(NO_COALESCE_CONF)
    names = [str(n) for n in random.Random(1).sample(range(10_000), 500)]
    numbered_df = add_row_numbers(
        make_dataframe(spark, [(n,) for n in names], "name string"),
        ["name"],
        "position",
    )
    assert [tuple(row) for row in numbered_df.collect()] == list(
        enumerate(sorted(names), start=1)
    )
    assert largest_partition_fraction(numbered_df) < 0.25


@pytest.mark.parametrize("ranges", [1, 8, 30])
def test_quantiles_are_exact_for_small_and_large_groups(spark, configure, ranges):
    configure(NO_COALESCE_CONF | {"spark.sql.shuffle.partitions": ranges})
    rng = random.Random(2)
    groups = {
        "spread": [rng.random() for _ in range(1000)],
        "tied": [2.0] * 700 + [1.0, 9.0],
        "single": [4.0],
        None: [1.0, 2.0],
    }
    rows = [(key, value) for key, group in groups.items() for value in [*group, None]]
    df = make_dataframe(spark, rows, "key string, x double")
    probabilities = {"low": 0.25, "mid": 0.5, "top": 1.0}
    histogram_df = histogram(df, ["key"], F.col("x"))
    quantiles_df = histogram_quantiles(histogram_df, probabilities).select(
        "group.*", *probabilities
    )
    expected = [
        (key, *np.quantile(xs, [0.25, 0.5, 1]).tolist()) for key, xs in groups.items()
    ]
    assert_same_rows(collect_sorted_rows(quantiles_df), expected)


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    rng = random.Random(4)
    nodes = [str(n) for n in rng.sample(range(10_000), 700)]
    random_chain = nodes[:300]
    sorted_chain = sorted(nodes[300:600])
    star, pair = nodes[600:698], nodes[698:]
    edges = [
        edge
        for chain in (random_chain, sorted_chain, pair)
        for edge in zip(chain, chain[1:])
    ]
    edges += [(max(star), node) for node in star if node != max(star)]
    edges_df = make_dataframe(
        spark, [tuple(sorted(edge)) for edge in edges], "low string, high string"
    )
    expected = [
        (node, min(component))
        for component in (random_chain, sorted_chain, star, pair)
        for node in component
    ]
    assert_same_rows(collect_sorted_rows(connected_components(edges_df)), expected)

"""Tests for passing and failing data quality checks and for approximation error bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from oddsmill import schemas
from oddsmill.definitions import build_sql_definition
from oddsmill.quality import checks, outliers, profiles, queries, rules
from oddsmill.sources.inputs import Inputs
from tests import samples
from tests.compare import (
    assert_same_rows,
    connect,
    get_executed_plan,
    collect_sorted_rows,
    count_shuffled_rows,
)
from tests.samples import T0


def get_check_results(history_df, checkpoints) -> dict[str, tuple]:
    rows = checks.run_checks(history_df, checkpoints).collect()
    return {row.check_name: (row.observed, row.passed) for row in rows}


def read_history_as_pandas(data_dir: str) -> pd.DataFrame:
    return connect(data_dir).sql("SELECT * FROM odds_history").df()


def assert_rank_within(
    values: np.ndarray, estimate: float, quantile: float, relative_error: float
) -> None:
    assert estimate in values
    assert (values < estimate).sum() <= (quantile + relative_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - relative_error) * len(values) - 1


def test_valid_history_passes_then_fails_growth_and_freshness_without_new_rows(
    spark, warehouse
):
    valid_df = samples.sample_wide_table(spark).where("market_id = '1.100'")
    checkpoints = warehouse.quality_checkpoints
    assert all(
        passed for _, passed in get_check_results(valid_df, checkpoints).values()
    )
    failed_checks = {
        name
        for name, (_, passed) in get_check_results(valid_df, checkpoints).items()
        if not passed
    }
    assert failed_checks == {"row_growth", "freshness"}
    assert collect_sorted_rows(checkpoints.read()) == [
        (1, T0 + 3000, 4),
        (2, T0 + 3000, 4),
    ]


def test_all_violations_are_counted_when_multiple_checks_fail(spark, warehouse):
    wide_df = samples.sample_wide_table(spark)
    single_row_df = wide_df.where("image = 'C1'")
    invalid_df = (
        wide_df.union(single_row_df)
        .union(
            single_row_df.withColumn(
                "market_id", F.explode(F.lit(["2.100", "1.", "1.5\n"]))
            )
        )
        .union(single_row_df.withColumn("timestamp", F.lit(T0 // 1000)))
        .union(
            single_row_df.withColumns(
                {"timestamp": F.lit(17_040), "batb_odds": F.lit(50.0)}
            )
        )
    )
    checkpoints = warehouse.quality_checkpoints
    checkpoints.append(
        samples.make_dataframe(spark, [(1, T0, 99)], schemas.QUALITY_CHECKPOINTS)
    )
    assert get_check_results(invalid_df, checkpoints) == {
        "row_growth": (11, False),
        "freshness": (T0 + 3000, True),
        "not_null": (1, False),
        "duplicates": (1, False),
        "market_id_format": (3, False),
        "epoch_range": (1, False),
        # Runner 9 has Q1 = Q3 = 1.51 (zero IQR), so both 1.5 and 50 are outliers.
        "outliers": (2, False),
    }


def test_odds_equal_to_iqr_fence_are_not_outliers(spark):
    odds_by_runner = {
        "wild": [1.5, 1.6, 1.7, 1.8, 50.0],
        "fence": [1.5, 1.6, 1.7, 1.8, 2.1],
        "flat": [9.0],
    }
    ticks = [
        ("1.1", "c", T0, runner_id, x, 1.0, 0.0, 0.0)
        for runner_id, odds in odds_by_runner.items()
        for x in odds
    ]
    outliers_df = outliers.find_outlier_odds(
        samples.make_dataframe(spark, ticks, schemas.TICKS)
    )
    assert_same_rows(
        collect_sorted_rows(outliers_df.select("id", "odds", "q1", "q3")),
        [("wild", 50.0, 1.6, 1.8)],
    )


def test_quarantine_split_preserves_every_row_exactly_once(spark, warehouse, data_sets):
    history_df = Inputs(spark, data_sets["awkward"]).odds_history()
    valid_table = warehouse.valid_history
    quarantine_table = warehouse.faulty_history
    rules.quarantine_invalid_rows(history_df, valid_table, quarantine_table)
    assert collect_sorted_rows(
        valid_table.read().union(quarantine_table.read().select(*history_df.columns))
    ) == collect_sorted_rows(history_df)


@pytest.mark.parametrize("data_set", ["large", "awkward"])
def test_approx_odds_quantiles_are_within_rank_error(spark, data_sets, data_set):
    history_pdf = read_history_as_pandas(data_sets[data_set]).fillna(
        {"eventtype_name": "none"}
    )
    rows = (
        queries.approx_odds_quantiles(spark, data_sets[data_set])
        .orderBy("pct")
        .collect()
    )
    assert len(rows) == history_pdf.eventtype_name.nunique() * 2 * len(
        profiles.PERCENTILES
    )
    for sport, group in history_pdf.groupby("eventtype_name"):
        for side, odds in [("back", group.batb_odds), ("lay", group.batl_odds)]:
            quantile_rows = [
                r for r in rows if (r.eventtype_name or "none", r.side) == (sport, side)
            ]
            assert [row.odds for row in quantile_rows] == sorted(
                row.odds for row in quantile_rows
            )
            for row in quantile_rows:
                assert row.n == (odds > 1).sum()
                assert_rank_within(
                    odds[odds > 1].to_numpy(), row.odds, row.pct / 100, 0.002
                )


@pytest.mark.parametrize("data_set", ["large", "awkward"])
def test_outlier_counts_are_exact_for_approx_fences(spark, data_sets, data_set):
    priced_pdf = read_history_as_pandas(data_sets[data_set]).query("batb_odds > 1")
    odds_by_runner = {
        key: odds.to_numpy()
        for key, odds in priced_pdf.groupby(["market_id", "id"]).batb_odds
    }
    rows = queries.approx_outlier_fences(spark, data_sets[data_set]).collect()
    assert sorted((row.market_id, row.id) for row in rows) == sorted(odds_by_runner)
    for row in rows:
        odds, iqr_margin = odds_by_runner[row.market_id, row.id], 1.5 * (
            row.q3 - row.q1
        )
        assert_rank_within(odds, row.q1, 0.25, 0.01)
        assert_rank_within(odds, row.q3, 0.75, 0.01)
        assert (row.n, row.low_fence, row.high_fence) == (
            len(odds),
            row.q1 - iqr_margin,
            row.q3 + iqr_margin,
        )
        is_outlier = (odds < row.low_fence - 1e-9) | (odds > row.high_fence + 1e-9)
        assert row.outliers == is_outlier.sum()


@pytest.mark.parametrize("data_set", ["large", "awkward"])
def test_daily_and_overall_coverage_estimates_are_within_tolerance(
    spark, data_sets, data_set
):
    exact_rows = (
        connect(data_sets[data_set])
        .sql(build_sql_definition("exact_history_coverage"))
        .fetchall()
    )
    approx_rows = queries.approx_history_coverage(spark, data_sets[data_set]).collect()
    estimates = {day: counts for day, *counts in approx_rows}
    assert len(approx_rows) == len(exact_rows)
    for day, row_count, *distinct_counts in exact_rows:
        assert estimates[day][0] == row_count
        assert estimates[day][1:] == pytest.approx(distinct_counts, rel=0.05, abs=2)


def test_outlier_count_avoids_shuffling_individual_rows(spark):
    odds = [*(2 + step / 1000 for step in range(1000)), 50.0]
    history_df = samples.history(spark, *({"batb_odds": price} for price in odds))
    counts = []
    assert (
        count_shuffled_rows(
            spark, lambda: counts.append(outliers.count_outlier_odds(history_df))
        )
        < 100
    )
    assert counts == [1]


def test_outlier_count_matches_detected_outliers_with_skewed_runners(spark):
    history_df = spark.range(3 * outliers.MAX_ODDS_PER_ARRAY).selectExpr(
        "if(id % 2 = 0, NULL, string(id % 999)) AS market_id",
        "'1' AS id",
        "if(id % 37 = 0, 90D, 1D + id % 101 / 7) AS batb_odds",
        "if(id % 7 = 0, 1D + pow(2, id % 11), NULL) AS batl_odds",
    )
    assert (
        outliers.count_outlier_odds(history_df)
        == outliers.find_outlier_odds(
            history_df.selectExpr("*", "0L AS timestamp", "'c' AS image")
        ).count()
        > 0
    )


@pytest.mark.parametrize(
    ("market", "named", "is_pruned"),
    [("'1.1'", 2, True), ("'1.1'", 1, False), ("NULL", 2, False)],
)
def test_outlier_count_skips_materialization_for_stored_history(
    spark, tmp_path, configure, monkeypatch, market, named, is_pruned
):
    spark.range(5 * outliers.MAX_ODDS_PER_ARRAY).selectExpr(
        f"if(id % 2 = 0, {market}, string(id % 999)) AS market_id",
        "if(id % 500 = 0, 'quiet', if(id % 4 = 0, NULL, '1')) AS id",
        "if(id % 37 = 0, 90D, 1D + id % 101 / 7) AS batb_odds",
        "if(id % 7 = 0, pow(2, id % 11), if(id % 99 = 0, double('NaN'), NULL)) AS batl_odds",
        "0L AS timestamp",
        "'c' AS image",
    ).write.parquet(str(tmp_path / "history"))
    history_df = spark.read.parquet(str(tmp_path / "history"))
    expected = outliers.find_outlier_odds(history_df).count()
    original_histogram = outliers.histogram
    plans = []

    def histogram_spy(odds_df, *args):
        plans.append(get_executed_plan(odds_df))
        return original_histogram(odds_df, *args)

    configure({"spark.sql.maxMetadataStringLength": 1000})
    monkeypatch.setattr(outliers, "write_out", samples.fail)
    monkeypatch.setattr(outliers, "histogram", histogram_spy)
    monkeypatch.setattr(outliers, "_NAMED_RUNNERS", named)
    assert outliers.count_outlier_odds(history_df, is_stored=True) == expected > 0
    assert ("EqualTo(market_id,1.1)" in plans[0]) == is_pruned

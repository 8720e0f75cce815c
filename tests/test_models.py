"""Tests for ML jobs: example selection, held-out accuracy, determinism and data leakage."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from oddsmill import schemas
from oddsmill.defaults import TRAINING_CUTOFF
from oddsmill.models import competitors, forecasts, linear, market_types, queries
from oddsmill.prices.points import extract_back_points
from oddsmill.sources.inputs import Inputs
from oddsmill.sources.replies import extract_market_items
from tests import samples
from tests.compare import assert_matches_definition, collect_sorted_rows

SIZES = ["realistic", "large"]
AFTER_CUTOFF_MS = (TRAINING_CUTOFF + 5 * 86_400 + 43_200) * 1000


def scored(spark, query, data_dir: str, definition_name: str) -> pd.DataFrame:
    """Return model output after validating all but its last column against the SQL definition."""
    result_df = query(spark, data_dir)
    assert_matches_definition(
        result_df.drop(result_df.columns[-1]), definition_name, data_dir
    )
    return result_df.toPandas()


@pytest.mark.parametrize("data_set", SIZES)
def test_win_model_brier_score_is_comparable_to_implied_probabilities(
    spark, data_sets, data_set
):
    pdf = scored(
        spark, queries.win_probability_model, data_sets[data_set], "held_out_wins"
    )

    def brier_score(probability: pd.Series) -> float:
        return ((probability - pdf.won) ** 2).groupby(pdf.market_id).mean().mean()

    assert pdf.probability.between(0, 1).all()
    assert brier_score(pdf.probability) <= brier_score(1 / pdf.price) + 0.01


def test_win_model_corrects_for_underrated_favourites(spark):
    # Odds of 1.6 imply a 62.5% win probability, but 90% of these favourites win.
    history_rows, result_rows = [], []
    for i in range(400):
        base_row = {
            "market_id": f"1.{i}",
            "timestamp": (TRAINING_CUTOFF + i - 300) * 1000,
        }
        for runner, odds, won in [("1", 1.6, i % 10 > 0), ("2", 2.6, i % 10 == 0)]:
            history_rows.append(base_row | {"id": runner, "batb_odds": odds})
            result_rows.append(
                (base_row["market_id"], runner, "WINNER" if won else "LOSER", 0)
            )
    points_df = extract_back_points(samples.history(spark, *history_rows))
    results_df = samples.make_dataframe(spark, result_rows, schemas.RUNNER_RESULTS)
    pdf = forecasts.predict_win_probabilities(
        points_df, results_df, TRAINING_CUTOFF
    ).toPandas()
    assert len(pdf) == 200
    assert ((1 / pdf.price - pdf.won) ** 2).mean() > 0.16
    assert ((pdf.probability - pdf.won) ** 2).mean() < 0.11


def test_training_excludes_moves_ending_at_or_after_cutoff(spark):
    def predict(*extra_moves: tuple) -> list[tuple]:
        moves = [(str(n), -50_000, -40_000, 2.0 + n % 3 - 0.5) for n in range(30)]
        moves += [("scored", 0, 1, 3.0), *extra_moves]
        history_rows = [
            {
                "id": runner,
                "timestamp": TRAINING_CUTOFF * 1000 + offset_ms,
                "batb_odds": odds,
            }
            for runner, start_ms, end_ms, price in moves
            for offset_ms, odds in [(start_ms, 2.0), (end_ms, price)]
        ]
        return collect_sorted_rows(
            forecasts.predict_next_moves(
                samples.history(spark, *history_rows), TRAINING_CUTOFF
            )
        )

    assert predict(("x", -1, 0, 1.5)) == predict() != predict(("x", -2, -1, 1.5))


@pytest.mark.parametrize("data_set", SIZES)
def test_next_move_model_auc_beats_random_baseline(spark, data_sets, data_set):
    pdf = scored(spark, queries.next_move_model, data_sets[data_set], "held_out_moves")
    num_rises = pdf.rose.sum()
    num_falls = (1 - pdf.rose).sum()
    rank_sum = pdf.probability.rank()[pdf.rose == 1].sum()
    assert pdf.probability.between(0, 1).all()
    assert (rank_sum - num_rises * (num_rises + 1) / 2) / (num_rises * num_falls) >= 0.6


@pytest.mark.parametrize("data_set", SIZES)
def test_volume_forecast_beats_constant_and_early_volume_baselines(
    spark, data_sets, data_set
):
    pdf = scored(
        spark, queries.liquidity_forecast, data_sets[data_set], "held_out_volumes"
    )
    log_actual = np.log1p(pdf.final_volume)

    def rmsle(volume: pd.Series) -> float:
        return np.sqrt(((np.log1p(volume) - log_actual) ** 2).mean())

    assert (pdf.predicted_volume >= 0).all()
    assert rmsle(pdf.predicted_volume) <= 0.7 * min(
        log_actual.std(ddof=0), rmsle(pdf.early_volume)
    )


@pytest.mark.parametrize("data_set", SIZES)
def test_market_clusters_have_low_within_cluster_variance(spark, data_sets, data_set):
    pdf = scored(
        spark, queries.market_clusters, data_sets[data_set], "market_type_measures"
    )
    features = pdf[list(market_types.MARKET_TYPE_FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(pdf.cluster_id).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (
        distances[pdf.index, pdf.cluster_id].sum()
        <= 0.5 * (scaled.to_numpy() ** 2).sum()
    )
    assert (distances.argmin(axis=1) == pdf.cluster_id).mean() >= 0.9


@pytest.mark.parametrize(
    ("query", "examples"),
    [
        (queries.win_probability_model, "held_out_wins"),
        (queries.next_move_model, "held_out_moves"),
        (queries.liquidity_forecast, "held_out_volumes"),
        (queries.market_clusters, "market_type_measures"),
    ],
)
def test_models_return_finite_scores_for_edge_case_data(
    spark, data_sets, query, examples
):
    assert np.isfinite(
        scored(spark, query, data_sets["awkward"], examples).iloc[:, -1]
    ).all()


@pytest.mark.parametrize("model", ["win", "move"])
def test_predictions_are_deterministic_and_ignore_future_rows(spark, data_sets, model):
    inputs = Inputs(spark, data_sets["realistic"])

    def predict(history_df) -> set[tuple]:
        if model == "move":
            return set(
                collect_sorted_rows(
                    forecasts.predict_next_moves(history_df, TRAINING_CUTOFF)
                )
            )
        points_df = extract_back_points(history_df)
        return set(
            collect_sorted_rows(
                forecasts.predict_win_probabilities(
                    points_df, inputs.runner_results(), TRAINING_CUTOFF
                )
            )
        )

    early_predictions = predict(
        inputs.odds_history().where(F.col("timestamp") < AFTER_CUTOFF_MS).repartition(5)
    )
    assert early_predictions
    assert early_predictions < predict(inputs.odds_history())


@pytest.mark.parametrize("family", ["binomial", "gaussian"])
@pytest.mark.parametrize("copies", [1, 20])
def test_fit_on_identical_examples_gives_finite_predictions(spark, family, copies):
    train_df = spark.range(copies).selectExpr("0d AS baseline", "1d AS x", "0d AS y")
    model = linear.fit(train_df, ["x", "y"], F.lit(1), family)
    prediction = model.probability() if family == "binomial" else model.score()
    assert 0.5 < train_df.select(prediction).first()[0] <= 1


def test_strengths_converge_so_expected_wins_match_actual_wins(spark):
    outcomes = [("a", "b"), ("a", "b"), ("b", "a"), ("b", "c"), ("c", "a")]
    result_rows = [
        (f"1.{i}", selection_id, status, 0)
        for i, match in enumerate(outcomes)
        for selection_id, status in zip(match, ("WINNER", "LOSER"), strict=True)
    ]
    results_df = samples.make_dataframe(spark, result_rows, schemas.RUNNER_RESULTS)
    ratings_df = competitors.fit_strengths(results_df, iterations=35)
    ratings = {row.selection_id: row for row in ratings_df.collect()}
    for name, row in ratings.items():
        opponent_strengths = [
            ratings[b if a == name else a].strength
            for a, b in outcomes
            if name in (a, b)
        ]
        expected_wins = sum(
            row.strength / (row.strength + opponent)
            for opponent in [*opponent_strengths, 1, 1]
        )
        assert expected_wins == pytest.approx(row.wins + 1, abs=1e-4)


def test_volatile_market_ranks_as_top_anomaly(spark, data_sets):
    inputs = Inputs(spark, data_sets["realistic"])
    rng = random.Random(1)
    volatile_df = samples.points(
        spark, *(("7", offset, rng.choice([1.1, 900])) for offset in range(60))
    )
    points_df = extract_back_points(inputs.odds_history()).union(volatile_df)
    features_df = market_types.compute_path_features(
        points_df, extract_market_items(inputs.book_replies())
    )
    ranked_pdf = market_types.rank_anomalies(features_df).toPandas()
    assert ranked_pdf.loc[0, ["market_id", "main_cause"]].tolist() == [
        "1.1",
        "choppiness",
    ]
    assert ranked_pdf.place.tolist() == list(range(1, features_df.count() + 1))
    assert ranked_pdf.score.is_monotonic_decreasing
    assert 0 < ranked_pdf.is_unusual.mean() < 0.15

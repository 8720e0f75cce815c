"""Market clustering and anomaly detection."""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmill.books.timeline import compute_hourly_volume
from oddsmill.operators.joins import sort_merge_join
from oddsmill.operators.ordering import add_row_numbers
from oddsmill.prices.paths import build_runner_profiles
from oddsmill.prices.points import opening_price
from oddsmill.session import materialize

MARKET_TYPE_FEATURES = ("activity", "top_chance", "swing")
PATH_FEATURES = (
    "activity",
    "choppiness",
    "deepest_fall",
    "drift",
    "volume",
    "surge",
    "reversals",
)

OUTLIER_DISTANCE_THRESHOLD = 5.0
"""Mahalanobis distance exceeded by about 0.1% of markets, assuming normally distributed features."""

# The features are ratios or logarithms, so differences of a few percent are noise.
# These lower bounds prevent a near-constant feature from dominating the distance.
_MIN_STDDEV = 0.05
_MIN_VARIANCE = 0.05


def cluster_markets(points: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Cluster markets with k-means on activity, highest opening probability and probability range."""
    features_df = materialize(
        points.groupBy("market_id", "id")
        .agg(
            F.count("*").alias("points"),
            (1 / opening_price()).alias("chance"),
            (1 / F.min("price") - 1 / F.max("price")).alias("swing"),
        )
        .groupBy("market_id")
        .agg(
            F.log(F.sum("points")).alias("activity"),
            F.max("chance").alias("top_chance"),
            F.max("swing").alias("swing"),
        )
    )
    market_count, *stddevs = features_df.agg(
        F.count("*"), *map(F.stddev_pop, MARKET_TYPE_FEATURES)
    ).first()
    if market_count == 0:
        return features_df.withColumn("cluster_id", F.lit(0))
    scaled_cols = (
        F.col(name) / (stddev or 1.0)
        for name, stddev in zip(MARKET_TYPE_FEATURES, stddevs, strict=True)
    )
    vectors_df = features_df.withColumn(
        "features", array_to_vector(F.array(*scaled_cols))
    )
    model = KMeans(k=num_clusters, seed=1, tol=0.01, predictionCol="cluster_id").fit(
        vectors_df
    )
    return model.transform(vectors_df).drop("features")


def compute_path_features(points: DataFrame, books: DataFrame) -> DataFrame:
    """Compute price and volume features per market, with nulls where either series is missing.

    ``activity`` and ``volume`` are the log point count and log matched volume. ``choppiness`` is
    the typical log return per point, ``deepest_fall`` the maximum drawdown in odds and ``drift``
    the largest open-to-close change in implied probability. ``surge`` is the fraction of volume
    matched in the peak hour and ``reversals`` the fraction of readings where volume decreased.
    """
    price_features = (
        build_runner_profiles(points)
        .groupBy("market_id")
        .agg(
            F.log(F.sum("points")).alias("activity"),
            F.max(F.col("volatility") / F.sqrt("points")).alias("choppiness"),
            F.max("max_fall").alias("deepest_fall"),
            F.max(F.abs(1 / F.col("close_odds") - 1 / F.col("open_odds"))).alias(
                "drift"
            ),
        )
    )
    volume_features = (
        compute_hourly_volume(books)
        .groupBy("market_id")
        .agg(
            F.log1p(F.max("running_total")).alias("volume"),
            F.try_divide(F.max("newly_matched"), F.max("running_total")).alias("surge"),
            (F.sum("falls") / F.sum("readings")).alias("reversals"),
        )
    )
    return sort_merge_join(price_features, volume_features, ["market_id"], "full")


def rank_anomalies(
    markets: DataFrame, feature_cols: Sequence[str] = PATH_FEATURES
) -> DataFrame:
    """Rank all markets by Mahalanobis distance over ``feature_cols``.

    The distribution is fitted, then refitted without outliers so that they cannot mask themselves
    by inflating the covariance. ``main_cause`` is the feature with the largest absolute z-score.
    """
    markets = materialize(markets)
    initial_model = _MultivariateNormal.fit(markets, feature_cols)
    robust_model = _MultivariateNormal.fit(
        initial_model.scored(markets).filter(
            F.col("score") <= OUTLIER_DISTANCE_THRESHOLD
        ),
        feature_cols,
    )
    scored_df = robust_model.scored(markets).select(
        "market_id",
        "score",
        (F.col("score") > OUTLIER_DISTANCE_THRESHOLD).alias("is_unusual"),
        "main_cause",
        *feature_cols,
    )
    return add_row_numbers(scored_df, [F.desc("score"), F.asc("market_id")], "place")


@dataclasses.dataclass(frozen=True)
class _MultivariateNormal:
    """A multivariate normal distribution, fitted in a single aggregation over the markets."""

    measures: Sequence[str]
    means: list[float]
    spreads: list[float]
    whitening: list[list[float]]

    @classmethod
    def fit(
        cls, markets: DataFrame, feature_cols: Sequence[str]
    ) -> _MultivariateNormal:
        covariance_sql = ", ".join(
            f"covar_pop({a}, {b})" for a in feature_cols for b in feature_cols
        )
        moments = markets.agg(
            F.array(*map(F.avg, feature_cols)), F.expr(f"array({covariance_sql})")
        ).first()
        means, flat_covariance = (
            np.nan_to_num(np.array(values, dtype=float)) for values in moments
        )
        covariance = flat_covariance.reshape(
            len(feature_cols), -1
        ) + _MIN_STDDEV**2 * np.eye(len(feature_cols))
        stddevs = np.sqrt(np.diag(covariance))
        eigenvalues, eigenvectors = np.linalg.eigh(
            covariance / np.outer(stddevs, stddevs)
        )
        whitening = (eigenvectors / np.sqrt(eigenvalues.clip(min=_MIN_VARIANCE))).T
        return cls(feature_cols, means.tolist(), stddevs.tolist(), whitening.tolist())

    def scored(self, markets: DataFrame) -> DataFrame:
        """Add ``score`` and ``main_cause`` columns, imputing null features with the mean."""
        z_scores = {
            f"z_{name}": F.zeroifnull((F.col(name) - mean) / stddev)
            for name, mean, stddev in zip(
                self.measures, self.means, self.spreads, strict=True
            )
        }

        def project_onto(axis: list[float]) -> Column:
            return F.expr(
                " + ".join(f"{w!r}D * {z}" for w, z in zip(axis, z_scores, strict=True))
            )

        distance = F.sqrt(sum(F.pow(project_onto(axis), 2) for axis in self.whitening))
        deviations = (
            F.struct(F.abs(f"z_{name}").alias("size"), F.lit(name).alias("name"))
            for name in self.measures
        )
        return markets.withColumns(z_scores).select(
            *markets.columns,
            F.round(distance, 6).alias("score"),
            F.array_max(F.array(*deviations))["name"].alias("main_cause"),
        )

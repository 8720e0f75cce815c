"""Detect outlier odds per runner using Tukey's fences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmill.operators.joins import lookup_join, materialize_with_size, skew_join
from oddsmill.operators.ordering import (
    histogram,
    histogram_quantiles,
    sorted_array_quantile,
)
from oddsmill.prices.points import TOLERANCE, unpivot_odds_by_side
from oddsmill.schemas import RUNNER_KEY
from oddsmill.session import COMPACT_CODEC, write_out

IQR_MULTIPLIER = 1.5
"""Distance from a quartile to its fence, in interquartile ranges."""

MAX_ODDS_PER_ARRAY = 10_000
"""Maximum number of odds per runner and side to sort in a single array."""

_SIDE_KEY = (*RUNNER_KEY, "side")
_QUARTILES = {"q1": 0.25, "q3": 0.75}
_QUARTILE_ACCURACY = 1000
_NAMED_RUNNERS = 1000


def _iqr_fences() -> tuple[Column, Column]:
    margin = IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    return F.col("q1") - margin, F.col("q3") + margin


def _is_outlier(name: str) -> Column:
    low, high = _iqr_fences()
    return (F.col(name) < low - TOLERANCE) | (F.col(name) > high + TOLERANCE)


def _find_distinct_outliers(odds: DataFrame) -> DataFrame:
    """Return the distinct ``odds`` outside their fences, with their row counts as ``weight``."""
    counts = histogram(odds, _SIDE_KEY, F.col("odds"))
    quartiles = histogram_quantiles(counts, _QUARTILES)
    outliers = skew_join(counts, quartiles, ["group"], "inner").filter(
        _is_outlier("value")
    )
    return outliers.selectExpr("group.*", "value AS odds", "q1", "q3", "weight")


def find_outlier_odds(history: DataFrame) -> DataFrame:
    """Return one row per history row and side with odds outside the runner's exact fences."""
    odds = unpivot_odds_by_side(history, *RUNNER_KEY, "timestamp", "image")
    outlier_values = _find_distinct_outliers(unpivot_odds_by_side(history, *RUNNER_KEY))
    return lookup_join(odds, outlier_values.drop("weight"), [*_SIDE_KEY, "odds"])


def _find_outliers_in_arrays(odds: DataFrame) -> DataFrame:
    """Return one row per outlier in ``odds``. Each runner and side must fit in a single array."""
    sorted_odds = odds.groupBy(*_SIDE_KEY).agg(
        F.sort_array(F.collect_list("odds")).alias("odds")
    )
    quartiles = {
        name: sorted_array_quantile(F.col("odds"), q) for name, q in _QUARTILES.items()
    }
    with_quartiles = sorted_odds.withColumns(quartiles).withColumn(
        "odds", F.explode("odds")
    )
    return with_quartiles.filter(_is_outlier("odds"))


def _prefilter_by_market(history: DataFrame, runners: DataFrame) -> DataFrame:
    """Filter to the markets of ``runners`` so that the scan can skip files.

    Returns ``history`` unfiltered if there are too many runners or any market id is null.
    """
    market_ids = [row.market_id for row in runners.head(_NAMED_RUNNERS + 1)]
    if len(market_ids) > _NAMED_RUNNERS or None in market_ids:
        return history
    return history.filter(F.col("market_id").isin(market_ids))


def count_outlier_odds(history: DataFrame, is_stored: bool = False) -> int:
    """Count the rows that :func:`find_outlier_odds` would return.

    Most runners have few odds, which are shuffled once as an array to avoid repeating the key.
    Only hot keys need the range-partitioned histogram. If ``is_stored`` is set, the history is
    scanned in place from Parquet; otherwise it is computed once and the four required columns are
    written to a copy.
    """
    history = history.select(*RUNNER_KEY, "batb_odds", "batl_odds")
    if not is_stored:
        history = write_out(history, codec=COMPACT_CODEC)
    max_side_count = F.greatest(F.count("batb_odds"), F.count("batl_odds"))
    runner_counts = history.groupBy(*RUNNER_KEY).agg(max_side_count.alias("count"))
    hot_keys = materialize_with_size(
        runner_counts.filter(F.col("count") > MAX_ODDS_PER_ARRAY).drop("count")
    )
    regular_rows = lookup_join(history, hot_keys, RUNNER_KEY, "left_anti")
    outlier_count = _find_outliers_in_arrays(
        unpivot_odds_by_side(regular_rows, *RUNNER_KEY)
    ).count()
    if hot_keys.size:
        hot_rows = lookup_join(
            _prefilter_by_market(history, hot_keys.rows),
            hot_keys,
            RUNNER_KEY,
            "left_semi",
        )
        outlier_values = _find_distinct_outliers(
            unpivot_odds_by_side(hot_rows, *RUNNER_KEY)
        )
        outlier_count += outlier_values.agg(F.sum("weight")).first()[0] or 0
    return outlier_count


def estimate_fences(history: DataFrame) -> DataFrame:
    """Estimate each runner's back odds fences from approximate quartiles and count outliers."""
    odds = history.filter("batb_odds > 1").select(*RUNNER_KEY, "batb_odds")
    approx_quartiles = F.percentile_approx(
        "batb_odds", [0.25, 0.75], _QUARTILE_ACCURACY
    )
    quartiles = odds.groupBy(*RUNNER_KEY).agg(
        approx_quartiles[0].alias("q1"), approx_quartiles[1].alias("q3")
    )
    low, high = _iqr_fences()
    fences = low.alias("low_fence"), high.alias("high_fence")
    return (
        lookup_join(odds, quartiles, RUNNER_KEY)
        .groupBy(*RUNNER_KEY, "q1", "q3")
        .agg(
            F.count("*").alias("n"),
            F.count_if(_is_outlier("batb_odds")).alias("outliers"),
        )
        .select(*RUNNER_KEY, "n", "q1", "q3", *fences, "outliers")
    )

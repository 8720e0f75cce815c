"""Streaming jobs that track each runner's current price in Spark's state store."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from oddsmill.feed.messages import parse_messages, explode_runner_changes
from oddsmill.feed.quotes import (
    drop_stale_runners,
    get_latest_offers,
    aggregate_runner_states,
    get_current_prices,
)
from oddsmill.functions.ladders import entry_odds
from oddsmill.operators.joins import sort_merge_join, missing_from
from oddsmill.operators.scans import before, line_segment, running_max, scan
from oddsmill.prices.points import TOLERANCE
from oddsmill.schemas import RUNNER_KEY
from oddsmill.session import materialize
from oddsmill.streaming.job import StatefulAggregationJob, StreamingJob

_BATCH_SEGMENT_LINES = 5_000

_OFFER_TYPE = "struct<timestamp bigint, image string, entry array<double>>"
_QUOTE_SCHEMA = "pt bigint, line_id bigint, odds double"
_ALERTS_SCHEMA = """
    market_id string, id string, pt bigint, line_id bigint,
    previous_odds double, odds double, move double
"""

_PandasBatches = Iterator[pd.DataFrame]


class LiveOdds(StatefulAggregationJob):
    """Maintains a table of each runner's current prices, excluding runners that an image omits.

    Each side keeps its latest priced entry by publish time, so a late tick never overwrites a newer
    price. In the rare case that a truncated duplicate of a tick may have cancelled its price, the
    batch recomputes that runner from ``archive()``, which returns the lines received so far.
    """

    keys = RUNNER_KEY
    schema = f"""
        market_id string, id string, back {_OFFER_TYPE}, lay {_OFFER_TYPE},
        last_timestamp bigint, reset_at bigint
    """
    millis = "last_timestamp"

    def __init__(
        self, spark: SparkSession, folder: str, archive: Callable[[], DataFrame]
    ) -> None:
        super().__init__(spark, folder)
        self.archive = archive

    def aggregate(self, lines: DataFrame) -> DataFrame:
        return aggregate_runner_states(parse_messages(lines))

    def store(self, changed_rows: DataFrame, batch_id: int) -> None:
        ambiguous_runners = changed_rows.where("in_doubt").drop("back", "lay")
        if not ambiguous_runners.isEmpty():
            offers = get_latest_offers(
                parse_messages(self.archive()), only=ambiguous_runners
            )
            offers = offers.select(*RUNNER_KEY, "back", "lay")
            recomputed = sort_merge_join(ambiguous_runners, offers, RUNNER_KEY, "left")
            changed_rows = materialize(
                changed_rows.where("NOT in_doubt").unionByName(recomputed)
            )
        super().store(changed_rows, batch_id)

    def current(self, df: DataFrame) -> DataFrame:
        return drop_stale_runners(super().current(df))

    def result(self) -> DataFrame:
        return get_current_prices(super().result()).drop("reset_at")


def _lookup_last_accepted_quotes(quotes: DataFrame) -> DataFrame:
    """Return the last quote accepted by earlier batches for each runner in the current batch.

    Each task first reduces its pandas batches to one quote per runner, so a hot key shuffles only
    a few rows to the stateful operator.
    """
    key_cols = list(RUNNER_KEY)
    quote_cols = ["pt", "line_id", "odds"]

    def keep_latest_per_runner(pdfs: _PandasBatches) -> _PandasBatches:
        for pdf in pdfs:
            yield pdf.sort_values(
                quote_cols, ascending=[False, True, False]
            ).drop_duplicates(key_cols)

    def update_state_and_emit_previous(
        key: tuple, pdfs: _PandasBatches, state: GroupState
    ) -> _PandasBatches:
        previous_quotes = [state.get] if state.exists else []
        columns_per_pdf = ([pdf[name].tolist() for name in quote_cols] for pdf in pdfs)
        new_quotes = [
            quote for columns in columns_per_pdf for quote in zip(*columns, strict=True)
        ]
        state.update(
            max(
                previous_quotes + new_quotes,
                key=lambda quote: (quote[0], -quote[1], quote[2]),
            )
        )
        for quote in previous_quotes:
            yield pd.DataFrame([(*key, *quote)], columns=key_cols + quote_cols)

    candidates = quotes.mapInPandas(keep_latest_per_runner, quotes.schema).groupBy(
        *key_cols
    )
    return candidates.applyInPandasWithState(
        update_state_and_emit_previous,
        quotes.schema,
        _QUOTE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )


class PriceAlerts(StreamingJob):
    """Appends an alert whenever the relative change in a runner's back odds exceeds ``threshold``.

    Quotes are processed in arrival order, and a quote is accepted only if it was published after
    the last accepted one. Late and replayed quotes therefore neither raise nor retract alerts.
    """

    def __init__(
        self, spark: SparkSession, folder: str, threshold: float = 0.2
    ) -> None:
        super().__init__(spark, folder)
        self.threshold = threshold
        self.alerts = self.table("alerts", _ALERTS_SCHEMA, "pt")

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        quotes = (
            explode_runner_changes(parse_messages(lines))
            .withColumns({"pt": F.col("timestamp"), "odds": entry_odds(F.col("back"))})
            .select(*RUNNER_KEY, "pt", "line_id", "odds")
            .dropna()
            .where("odds > 1")
        )
        new_quotes = quotes.withColumn("is_new", F.lit(True))
        timeline = new_quotes.unionByName(
            _lookup_last_accepted_quotes(quotes), allowMissingColumns=True
        )
        return timeline.writeStream.outputMode("update").foreachBatch(
            self._raise_alerts
        )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _raise_alerts(self, quotes: DataFrame, batch_id: int) -> None:
        # The last accepted quote sorts highest: latest pt, then lowest line_id, then highest odds.
        sort_key = F.struct("pt", (-F.col("line_id")).alias("earliness"), "odds")
        timeline = scan(
            materialize(quotes),
            {"previous": running_max(sort_key)},
            keys=RUNNER_KEY,
            order=["line_id", -F.col("odds")],
            segment=line_segment(_BATCH_SEGMENT_LINES),
            frame=before,
        )
        alerts = materialize(
            timeline.where("is_new AND pt > previous.pt")
            .selectExpr(
                "*",
                "previous.odds AS previous_odds",
                "odds / previous.odds - 1 AS move",
            )
            .where(F.abs("move") > self.threshold + TOLERANCE)
        )
        new_alerts = missing_from(
            alerts, self.alerts.near(alerts, "pt"), ["pt", *RUNNER_KEY]
        )
        self.alerts.append(new_alerts, gather=True)

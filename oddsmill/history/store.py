"""Loading and maintenance of the history table.

The table is partitioned by ``day``, derived from the tick timestamp, and then by ``change_date``.
The two agree for valid rows. All duplicates of a tick share the same ``day`` partition, regardless
of their other columns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmill.functions.times import SECOND_MS, wall_clock
from oddsmill.operators.joins import lookup_join, materialize_with_size, missing_from
from oddsmill.schemas import TICK_KEY
from oddsmill.settings import BULK_ROWS
from oddsmill.sources.partitioned import (
    UNDATED_PARTITION,
    DailyTable,
    BatchStats,
    collect_partition_values,
)

VOLUME_KEY = ("mkt_id", "total_matched", "change_time")
BACKFILLED_COLUMNS = ("competition_name", "eventtype_name", "runner_name", "opendate")

_MINUTE_EXPR = f"timestamp DIV {60 * SECOND_MS} AS _minute"


def _with_change_date(df: DataFrame) -> DataFrame:
    return df.withColumn("change_date", F.col("change_time").cast("date"))


def _list_day_partitions(history: DailyTable, df: DataFrame) -> list[str]:
    return collect_partition_values(df, history.partitions["day"])[0]


def _append_load(
    history: DailyTable, df: DataFrame, days: list[str], gather: bool | Column = True
) -> DataFrame:
    """Append rows tagged with a new load ID, then read them back by that ID."""
    tagged_table = history.extended("load_id string")
    load_id = F.lit(uuid.uuid4().hex)
    if days:
        tagged_table.append(
            _with_change_date(df).withColumn("load_id", load_id), gather, days
        )
    return (
        tagged_table.read(day=days).filter(F.col("load_id") == load_id).drop("load_id")
    )


def import_history(history: DailyTable, df: DataFrame) -> None:
    """Initialize the history table from existing wide rows, without cleaning or deduplication."""
    dated_df = _with_change_date(df)
    history.replace(dated_df, gather=history.scattered(dated_df))


def _filter_new_rows(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Return rows whose tick key is not stored, skipping the check for minutes with no stored rows."""
    stored_keys = materialize_with_size(stored.select(*TICK_KEY).distinct())
    if not stored_keys.size:
        return batch
    stored_minutes = materialize_with_size(
        stored_keys.rows.selectExpr(_MINUTE_EXPR).distinct()
    )
    if not stored_minutes.is_small:
        return missing_from(batch, stored_keys, TICK_KEY)
    new_df, overlapping_df = (
        lookup_join(
            batch.selectExpr("*", _MINUTE_EXPR), stored_minutes, ["_minute"], how
        ).drop("_minute")
        for how in ("left_anti", "left_semi")
    )
    return new_df.unionByName(missing_from(overlapping_df, stored_keys, TICK_KEY))


def merge_unseen(
    history: DailyTable, batch: DataFrame, extent: BatchStats | None = None
) -> DataFrame:
    """Append wide rows whose tick key is not yet stored, and return them as read from the table.

    The merge is insert-only: a tick keeps its first-loaded values, so retries and changed volumes
    add no rows. Only the batch's day partitions are read, and only keys near its timestamps are
    shuffled. The batch is read several times, so materialize it if it is expensive to compute.
    Pass its timestamp and day statistics as ``extent`` if they are already known.
    """
    extent = extent or BatchStats(batch, "timestamp", history.partitions["day"])
    days = extent.partitions[0]
    stored = extent.narrow(history.read(day=days))
    if extent.rows < BULK_ROWS.get():
        return _append_load(history, missing_from(batch, stored, TICK_KEY), days)
    return _append_load(
        history,
        _filter_new_rows(batch, stored),
        days,
        history.scattered(_with_change_date(batch)),
    )


def append_by_volume(history: DailyTable, batch: DataFrame) -> DataFrame:
    """Append wide rows whose (market, volume, change time) key is not yet stored.

    This key omits the runner and includes a total that changes, so it can both drop new ticks and
    duplicate old ones. Keys containing a null never match. Use it only for histories that have
    always been loaded this way; otherwise prefer :func:`merge_unseen`. The batch is read twice.
    """
    date_expr = f"if(year(change_date) BETWEEN 2000 AND 2099, string(change_date), '{UNDATED_PARTITION}')"
    days, dates = collect_partition_values(
        _with_change_date(batch), history.partitions["day"], date_expr
    )
    stored = (
        history.read().filter(F.expr(date_expr).isin(dates)).dropna(subset=VOLUME_KEY)
    )
    return _append_load(history, missing_from(batch, stored, VOLUME_KEY), days)


def compact(history: DailyTable, days: list[str] | None = None) -> DataFrame:
    """Deduplicate the given days (all by default), keeping each tick's earliest-loaded row.

    ``copies`` is the tick's row count before deduplication.
    """
    days = history.days() if days is None else days
    df = history.read(day=days)
    extended_table = history.extended("copies bigint")
    payload = F.struct(
        "as_of", *(c for c in df.columns if c not in (*TICK_KEY, "as_of"))
    )
    deduped_df = df.groupBy(*TICK_KEY).agg(
        F.min(payload).alias("kept"), F.count("*").alias("copies")
    )
    extended_table.replace(deduped_df.select("*", "kept.*"), days)
    return extended_table.read(day=days)


def backfill(history: DailyTable, runners: DataFrame) -> DataFrame:
    """Backfill missing market details from the runner table and return the updated rows.

    Existing details are never overwritten. ``filled`` is the number of columns backfilled in a
    row. Only day partitions with updated rows are rewritten.
    """
    join_key = ["mkt_id", "selection_id"]
    has_nulls = F.expr(" OR ".join(f"{name} IS NULL" for name in BACKFILLED_COLUMNS))
    lookup = materialize_with_size(
        runners.select(*join_key, F.struct(*BACKFILLED_COLUMNS).alias("found"))
    )
    can_fill = {
        c: F.col(c).isNull() & F.col("found")[c].isNotNull() for c in BACKFILLED_COLUMNS
    }
    start_time = F.when(
        can_fill["opendate"], wall_clock(F.col("found.opendate") * SECOND_MS)
    )

    def fill_missing(df: DataFrame) -> DataFrame:
        return lookup_join(df.filter(has_nulls), lookup, join_key, "left").withColumns(
            {
                **{
                    name: F.coalesce(name, F.col("found")[name])
                    for name in BACKFILLED_COLUMNS
                },
                "match_start_time": F.coalesce(start_time, "match_start_time"),
                "filled": sum(flag.cast("int") for flag in can_fill.values()),
            }
        )

    extended_table = history.extended("filled int")
    days = _list_day_partitions(
        history, fill_missing(history.read()).filter("filled > 0")
    )
    if days:
        df = history.read(day=days)
        complete_df = df.filter(~has_nulls).withColumn("filled", F.lit(0))
        extended_table.replace(
            complete_df.unionByName(fill_missing(df).drop("found")), days
        )
    return extended_table.read(day=days).filter("filled > 0")

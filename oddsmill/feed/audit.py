"""Audit metrics for captured lines and detection of gaps between captures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmill import schemas
from oddsmill.feed.messages import parse_lines
from oddsmill.functions.times import DAY_MS, floor_to, utc_millis
from oddsmill.operators.scans import before, line_segment, running_max, scan
from oddsmill.session import materialize

_COUNTED_KINDS = {
    "malformed": "malformed",
    "control": "control",
    "images": "image",
    "changes": "change",
}


def audit_captures(lines: DataFrame) -> DataFrame:
    """Summarise each capture: line counts, publish time range, out-of-order count and max delay."""
    publish_time = F.when(F.col("mc").isNotNull(), F.col("pt"))
    line_metrics = parse_lines(lines, schemas.MESSAGE_HEADER).select(
        "capture_id",
        "line_id",
        "kind",
        publish_time.alias("pt"),
        F.try_subtract(utc_millis(F.col("received_at")), publish_time).alias("delay"),
    )
    with_previous_max = scan(
        materialize(line_metrics),
        {"latest_before": running_max(F.col("pt"))},
        keys=["capture_id"],
        order=["line_id"],
        segment=line_segment(),
        frame=before,
    )
    return with_previous_max.groupBy("capture_id").agg(
        F.count("*").alias("lines"),
        *(
            F.count_if(F.col("kind") == kind).alias(name)
            for name, kind in _COUNTED_KINDS.items()
        ),
        F.min("pt").alias("first_pt"),
        F.max("pt").alias("last_pt"),
        F.count_if(F.col("pt") < F.col("latest_before")).alias("out_of_order"),
        F.max("delay").alias("max_delay_ms"),
    )


def find_capture_gaps(lines: DataFrame) -> DataFrame:
    """Return the intervals between captures, in epoch milliseconds, when no prices were recorded."""
    captures = lines.groupBy("capture_id").agg(
        utc_millis(F.min("received_at")).alias("opened"),
        utc_millis(F.max("received_at")).alias("closed"),
    )
    with_coverage = scan(
        materialize(captures),
        {"covered": running_max(F.col("closed"))},
        keys=[],
        order=["opened", "capture_id"],
        segment=floor_to(F.col("opened"), DAY_MS),
        frame=before,
    )
    return with_coverage.filter("opened > covered").selectExpr(
        "covered AS gap_start",
        "opened AS gap_end",
        "opened - covered AS gap_ms",
        "capture_id AS next_capture_id",
    )

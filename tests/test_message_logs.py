"""Tests for selecting lines for the message logs without shuffling message bodies."""

from __future__ import annotations

import pytest

from oddsmill.feed.logs import log_messages
from oddsmill.operators import joins
from oddsmill.settings import BROADCAST_LIMIT
from tests import samples
from tests.compare import assert_same_rows, collect_sorted_rows, count_shuffled_rows
from tests.samples import change, make_dataframe, runner


def test_logging_changes_shuffles_only_digests(spark, warehouse, configure):
    configure({BROADCAST_LIMIT.key: 10_000})
    feed = [
        change("c", n, {"1.1": [runner(1, back=(2, 5))]}) for n in [*range(1000), 7]
    ]
    lines_df = samples.lines(spark, feed)
    logs = (warehouse.image_log, warehouse.change_log)
    assert count_shuffled_rows(spark, lambda: log_messages(lines_df, *logs)) < 1100
    assert_same_rows(
        collect_sorted_rows(warehouse.change_log.read().select("line_id")),
        zip(range(2, 1001)),
    )


@pytest.mark.parametrize("limit", [-1, 10_000])
def test_bitmap_semi_join_handles_negative_and_sparse_ids(spark, configure, limit):
    configure({BROADCAST_LIMIT.key: limit})
    matched_ids = [-(2**63), -65, -1, 0, 0, 63, 64, 10**12, 2**63 - 1]
    unmatched_ids = [-64, 1, 31, 32, 127]
    df = make_dataframe(
        spark, list(zip([*matched_ids, *unmatched_ids, None])), "n bigint"
    )
    ids_df = make_dataframe(spark, list(zip([*matched_ids, 5, None])), "n bigint")
    assert_same_rows(
        collect_sorted_rows(joins.bitmap_semi_join(df, ids_df, "n")), zip(matched_ids)
    )

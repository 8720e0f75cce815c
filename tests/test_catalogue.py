"""Test the runner table, schedule and lookups on hand-written API responses."""

from __future__ import annotations

from oddsmill.catalogue import entries, reports, runners, schedule
from tests import samples
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.samples import AS_OF, entry, reply


def parse_sample_entries(spark, *items: dict, **options):
    return entries.parse_entries(samples.replies(spark, [reply(*items)], **options))


def test_runner_table_pairs_names_with_ids_when_delimited_lists_misalign(spark):
    entries_df = parse_sample_entries(
        spark, entry("1.1", 5.0, {1: " Uni-verse-al ", 2: None, 3: "Cedar"})
    )
    runners_df = runners.build_runner_table(entries_df, AS_OF).select(
        "selection_id", "runner_name"
    )
    assert collect_sorted_rows(runners_df) == [
        ("1", "Uni-verse-al"),
        ("2", None),
        ("3", "Cedar"),
    ]
    pairs_df = runners.parse_runner_lists(entries_df).select(
        "selection_id", "runner_name", "mispaired"
    )
    assert collect_sorted_rows(pairs_df) == [
        ("1", "Uni", True),
        ("2", "al", True),
        ("3", "Cedar", False),
    ]


def test_latest_entry_breaks_fetch_time_ties_by_matched_volume(spark):
    tied_entries = [
        entry("1.1", 9.0, {1: "New"}),
        entry("1.1", 5.0, {2: "Old"}),
        entry("1.1", None, {}),
    ]
    assert collect_sorted_rows(
        runners.get_home_runners(parse_sample_entries(spark, *tied_entries))
    ) == [("1.1", "1", "New", 1)]


def test_schedule_sorts_by_timestamp_not_formatted_string(spark):
    catalogue = entries.parse_entries(samples.replies(spark, samples.catalogue()))
    sports = schedule.resolve_sport_ids(samples.replies(spark, samples.SPORTS))
    ranked_df = schedule.rank_by_start_time(
        schedule.get_scheduled_matches(catalogue, sports)
    )
    assert collect_sorted_rows(
        ranked_df.select("position", "market_start_time", "home", "away")
    ) == [
        (1, "31/12/23 23:30", "Cedar @ Dune", None),
        (2, "01/01/24 02:00", "Alder", "Birch-Lane"),
    ]


def test_upsert_runners_is_idempotent(spark, warehouse):
    table = warehouse.market_runners
    initial_df = parse_sample_entries(
        spark, entry("1.1", 5.0, {1: "Same", 2: "Named", 3: "Omitted"})
    )
    updates_df = parse_sample_entries(
        spark, entry("1.1", 5.0, {1: "Same", 2: None, 4: "Added"})
    )
    table.replace(runners.build_runner_table(initial_df, 100))
    merged_df = runners.upsert_runners(
        table, runners.build_runner_table(updates_df, 200)
    )
    assert collect_sorted_rows(
        merged_df.select("selection_id", "runner_name", "as_of", "action")
    ) == [
        ("1", "Same", 100, "kept"),
        ("2", None, 200, "updated"),
        ("3", "Omitted", 100, "kept"),
        ("4", "Added", 200, "inserted"),
    ]
    runners.upsert_runners(table, runners.build_runner_table(updates_df, 300))
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        merged_df.drop("action")
    )


def test_lookup_requests_cover_all_markets_within_batch_size_limit(spark, warehouse):
    ids = sorted(f"1.{n}" for n in range(2300))
    markets = samples.make_dataframe(
        spark, [(market_id,) for market_id in [None, *ids]], "market_id string"
    )
    slots = entries.assign_lookup_slots(markets)
    stored_df = warehouse.lookup_requests.replace(entries.lookup_requests(slots))
    requests = [row["filter"] for row in stored_df.orderBy("batch").collect()]
    assert [request.marketIds for request in requests] == [
        ids[:1000],
        ids[1000:2000],
        ids[2000:],
    ]
    assert all(request.marketTypeCodes == ["MATCH_ODDS"] for request in requests)


def test_versions_span_days_and_reverted_values_start_a_new_version(spark):
    seconds_per_day = 86_400
    lookups = [
        (0, False),
        (5, False),
        (2 * seconds_per_day, False),
        (2 * seconds_per_day + 1, True),
        (4 * seconds_per_day, False),
    ]
    rows = [
        (i, fetched_at, reply(entry("1.1", float(i), {}, inPlay=in_play)))
        for i, (fetched_at, in_play) in enumerate(lookups)
    ]
    responses_df = samples.make_dataframe(
        spark, rows, "response_id bigint, fetched_at bigint, body string"
    )
    versions = reports.build_market_versions(entries.parse_entries(responses_df))
    assert_same_rows(
        collect_sorted_rows(
            versions.select("version", "in_play", "valid_from", "valid_to", "lookups")
        ),
        [
            (1, False, 0, 2 * seconds_per_day + 1, 3),
            (2, True, 2 * seconds_per_day + 1, 4 * seconds_per_day, 1),
            (3, False, 4 * seconds_per_day, None, 1),
        ],
    )

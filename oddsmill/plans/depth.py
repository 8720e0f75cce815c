"""Build the market depth report from raw sport, catalogue and book replies."""

from __future__ import annotations

from pyspark.sql import DataFrame

from oddsmill.books.offers import get_home_runner_depth, parse_books
from oddsmill.catalogue.entries import parse_entries
from oddsmill.catalogue.schedule import resolve_sport_ids, get_scheduled_matches
from oddsmill.sources.inputs import Inputs
from oddsmill.sources.replies import record_failures
from oddsmill.sources.warehouse import Warehouse


def run_depth_report(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Report the home runner's depth in every liquid scheduled market.

    Failed book lookups are written to the warehouse's error table and do not fail the report.
    """
    book_replies = inputs.book_replies()
    record_failures(warehouse.failed_replies, book=book_replies)
    entries = parse_entries(inputs.catalogue_replies())
    matches = get_scheduled_matches(entries, resolve_sport_ids(inputs.sport_replies()))
    return get_home_runner_depth(parse_books(book_replies), matches.drop("start_ms"))

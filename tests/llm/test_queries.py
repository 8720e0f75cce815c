"""Test the built-in corpus queries against reference implementations on realistic data."""

from __future__ import annotations

import hashlib
import re

import duckdb
import pytest

from oddsmill.definitions import build_sql_definition
from oddsmill.llm import queries
from oddsmill.llm.corpus import Corpus
from tests.compare import assert_same_rows
from tests.llm.texts import sort_by_doc_id


@pytest.mark.parametrize(
    ("query", "definition"),
    [
        (queries.common_line_removal, "common_line_removal"),
        (queries.repetition_verdicts, "repetition_counts"),
        (queries.language_model_scores, "word_frequency_scores"),
        (queries.near_duplicates, "near_duplicates"),
        (queries.benchmark_overlap, "benchmark_hits"),
    ],
)
def test_sql_expressible_columns_match_definition(spark, data_sets, query, definition):
    data_dir = data_sets["realistic"]
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    expected = connection.sql(build_sql_definition(definition)).to_arrow_table()
    actual = query(spark, data_dir).toArrow().select(range(expected.num_columns))
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(
        *(
            [tuple(row.values()) for row in table.to_pylist()]
            for table in (actual, expected)
        )
    )


def test_secret_findings(spark, data_sets):
    key_names = "password|passwd|secret|token|api_?key"
    assign_pattern = rf"""(?ai)({key_names})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assign_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    docs = sort_by_doc_id(Corpus(spark, data_sets["realistic"]).documents())
    rows = sort_by_doc_id(queries.secret_findings(spark, data_sets["realistic"]))
    for doc, row in zip(docs, rows, strict=True):
        spans = [
            (kind, *match.span())
            for kind, pattern, group, min_length in rules
            for match in re.finditer(pattern, doc.text or "")
            if len(match[group]) >= min_length
        ]
        serialized = ",".join(
            "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda s: s[1])
        )
        counts = [sum(span[0] == kind for span in spans) for kind, *_ in rules]
        assert row[1:5] == (*counts, hashlib.sha256(serialized.encode()).hexdigest())
    assert any(row.spans for row in rows)


def test_license_findings(spark, data_sets):
    license_phrases = {
        "Apache": "under the Apache License",
        "CC-BY-NC": "under CC BY-NC",
        "GPL": "under the GNU General Public License",
        "MIT": "under the MIT License",
        "proprietary": "All rights reserved",
    }
    docs = sort_by_doc_id(Corpus(spark, data_sets["realistic"]).documents())
    expected = [
        ",".join(
            family for family, phrase in license_phrases.items() if phrase in doc.text
        )
        for doc in docs
    ]
    rows = sort_by_doc_id(queries.license_findings(spark, data_sets["realistic"]))
    assert [row.families for row in rows] == expected
    assert any(expected)

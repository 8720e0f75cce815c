"""Tests for line-level deduplication and its index of sorted runs."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow.dataset
import pytest

from oddsmill.llm.line_dedup import LineIndex, drop_common_lines, compute_line_hashes
from tests.compare import get_executed_plan
from tests.llm.texts import sort_by_doc_id, documents, table, with_colliding_columns


def test_dedup_keys_ignore_only_surrounding_whitespace_and_ascii_case(spark):
    texts = [
        "Menü\n\nown\n MENü\r",
        "\tmenü \n\nMENÜ",
        "menü",
        "twice\ntwice\ntwice\n",
        None,
        "",
    ]
    rows = sort_by_doc_id(
        drop_common_lines(documents(spark, texts), min_documents=3, batches=2)
    )
    assert [(row.text, row.n_lines, row.n_dropped) for row in rows] == [
        ("\nown", 4, 2),
        ("\nMENÜ", 3, 1),
        ("", 1, 1),
        ("twice\ntwice\ntwice\n", 4, 0),
        (None, 1, 0),
        ("", 1, 0),
    ]


def test_handles_duplicate_rows_null_ids_long_texts_and_column_collisions(spark):
    long_text = "\n".join(f"ad\nline {i}" for i in range(50_000))
    rows = [(1, "ad\nx"), (1, "ad\nx"), (1, "y\nad"), (2, long_text), (None, "z\nad")]
    docs = with_colliding_columns(table(spark, rows, "doc_id long, text string"))
    deduped_df = drop_common_lines(docs, min_documents=5, batches=1)
    assert "Python" not in get_executed_plan(deduped_df)
    rows = deduped_df.collect()
    assert Counter(row.text for row in rows) == {
        "x": 2,
        "y": 1,
        "z": 1,
        long_text.replace("ad\n", ""): 1,
    }
    assert deduped_df.columns == [*docs.columns, "n_dropped"]
    assert {(row.lines, row.rest, row["a.b"]) for row in rows} == {
        ("lines", "rest", "a.b")
    }


def test_optionally_keeps_common_line_in_first_document(spark):
    docs = documents(spark, ["x", "a\ny", "a\nb", "b\na\nz"])
    deduped_df = drop_common_lines(docs, min_documents=2, batches=1, spare_first=True)
    assert [row.text for row in sort_by_doc_id(deduped_df)] == ["x", "a\ny", "b", "z"]


def test_empty_input(spark):
    assert drop_common_lines(documents(spark, []), batches=1).collect() == []


def test_compacts_batches_into_levels_and_sums_counts_across_runs(spark, tmp_path):
    rng, doc_frequencies = random.Random(1), Counter()
    index = LineIndex(spark, str(tmp_path), min_documents=6, fan_in=2)
    for batch_id in range(5):
        texts = [
            {f"line {int(rng.paretovariate(0.4))}" for _ in range(9)} for _ in range(12)
        ]
        doc_frequencies.update(line for lines in texts for line in lines)
        hashes_df = compute_line_hashes(documents(spark, map("\n".join, texts)))
        index.add(hashes_df, batch_id)
    index.add(hashes_df, 4)
    assert [run[:3] for run in index.runs()] == [(2, 0, 3), (0, 4, 4)]
    assert "Exchange" not in get_executed_plan(index.common_lines())
    deduped_rows = sort_by_doc_id(index.strip(documents(spark, doc_frequencies)))
    assert [row.n_dropped for row in deduped_rows] == [
        int(n >= 6) for n in doc_frequencies.values()
    ]

    run_dataset = pyarrow.dataset.dataset(index.runs()[0].path)
    buckets = [
        fragment.to_table()["line_hash"].to_pylist()
        for fragment in run_dataset.get_fragments()
    ]
    assert all(bucket == sorted(bucket) for bucket in buckets)
    assert len(set().union(*buckets)) == run_dataset.count_rows()


def test_add_skips_lines_already_known_to_be_common(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path), min_documents=1)
    index.add(compute_line_hashes(documents(spark, ["old\nolder"])), 0)
    batch_df = documents(spark, ["old\nnew"])
    assert index.strip(batch_df).first().text == "new"
    index.add(compute_line_hashes(batch_df), 1)
    assert [pyarrow.dataset.dataset(run.path).count_rows() for run in index.runs()] == [
        2,
        1,
    ]


def test_ignores_incomplete_runs_and_rejects_invalid_fan_in(spark, tmp_path):
    (tmp_path / "level0_batches0-0_buckets8_stopped").mkdir()
    assert LineIndex(spark, str(tmp_path)).runs() == []
    with pytest.raises(ValueError, match="fan_in"):
        LineIndex(spark, str(tmp_path), fan_in=1)

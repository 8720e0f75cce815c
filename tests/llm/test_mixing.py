"""Tests for data mixing: apportionment, per-source targets and output texts."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from oddsmill.llm.mixing import apportion, assign_cyclic_weights, plan_mix
from tests.compare import get_executed_plan
from tests.llm.texts import sort_by_doc_id, table, with_colliding_columns

DOCS_SCHEMA = "doc_id long, source string, text string"
SOURCE_SIZES = {"B": 3000, "a": 20_000, "b": 9000, "é": 7, None: 15_000}


@pytest.fixture(scope="module")
def docs(spark):
    rng, rows = random.Random(1), []
    for source, remaining_words in SOURCE_SIZES.items():
        while remaining_words:
            size = min(remaining_words, rng.choice([1, 40, 300, 2500]))
            rows.append(
                (
                    len(rows),
                    source,
                    " ".join(f"{len(rows)}:{pos}" for pos in range(size)),
                )
            )
            remaining_words -= size
    return table(spark, rows, DOCS_SCHEMA)


@pytest.fixture(scope="module")
def mix(docs):
    return plan_mix(
        docs,
        assign_cyclic_weights(docs, (3, 1, 2)),
        1.5,
        max_epochs=2,
        blocks_per_shard=500,
    )


def test_apportion_matches_sequential_sainte_lague_allocation(spark):
    sources = [
        (1, 53.0, 700),
        (2, 24.0, 700),
        (3, 24.0, 700),
        (4, 40.0, 5),
        (5, 0.0, 9),
    ]
    allocated, expected = Counter(), []
    for _ in range(600):
        priorities = [
            (-weight / (2 * allocated[source_no] + 1), source_no)
            for source_no, weight, cap in sources
            if allocated[source_no] < cap
        ]
        expected.append(min(priorities)[1])
        allocated[expected[-1]] += 1
    allocation_df = apportion(
        table(spark, sources, "source_no int, claim double, most long"), 600
    )
    assert [row.source_no for row in sorted(allocation_df.collect())] == expected


def test_targets_are_capped_redistributed_and_met_within_tolerance(mix):
    usage_df = mix.usage()
    assert "Python" not in get_executed_plan(usage_df)
    rows = usage_df.collect()
    words_by_source = Counter()
    for row in rows:
        assert row.source_size == SOURCE_SIZES[row.source]
        assert 0 <= row.taken <= 2 * row.size
        words_by_source[row.source] += row.taken
    expected = {"B": 6000, "a": 23_248.25, "b": 18_000, "é": 14, None: 23_248.25}
    assert {row.source: row.target for row in rows} == pytest.approx(expected)
    assert words_by_source == pytest.approx(expected, abs=2 * mix.block_words)
    assert words_by_source["é"] == 14


def test_full_shard_quotas_approximate_source_proportions(mix):
    quotas, totals = mix.quotas().collect(), Counter()
    for row in quotas:
        totals[row.source] += row.blocks
    full_shard_quotas = [row for row in quotas if row.shard < totals.total() // 500]
    assert (
        sum(row.blocks for row in full_shard_quotas) == totals.total() // 500 * 500 > 0
    )
    assert all(
        abs(row.blocks - 500 * totals[row.source] / totals.total()) < 2
        for row in full_shard_quotas
    )


def test_output_texts_contain_exactly_the_sampled_words(docs, mix):
    chunks = mix.texts(docs).collect()
    assert all(
        row.text.split()[0] == f"{row.doc_id}:{row.first_word}" for row in chunks
    )
    epoch_word_counts = Counter(
        (row.epoch, word) for row in chunks for word in row.text.split()
    )
    assert set(epoch_word_counts.values()) == {1}
    words_by_doc = Counter(int(word.partition(":")[0]) for _, word in epoch_word_counts)
    assert words_by_doc == {
        row.doc_id: row.taken for row in mix.usage().collect() if row.taken
    }


def test_sampling_depends_on_seed_but_not_partitioning(docs, mix):
    def collect_usage(seed):
        return sort_by_doc_id(
            plan_mix(docs.repartition(3), weights, 1.5, max_epochs=2, seed=seed).usage()
        )

    weights = assign_cyclic_weights(docs, (3, 1, 2))
    assert collect_usage(0) == sort_by_doc_id(mix.usage()) != collect_usage(1)


def test_handles_edge_case_rows_and_column_collisions(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (2, "a", None),
        (3, "empty", ""),
        (4, "unwanted", "z"),
    ]
    docs = with_colliding_columns(
        table(spark, [*rows, (None, "a", "w " * 300_000)], DOCS_SCHEMA)
    )
    weights = table(
        spark,
        [("a", 1.0), ("empty", 5.0), ("absent", 1.0)],
        "source string, weight double",
    )
    mix = plan_mix(docs, weights)
    assert [(row.doc_id, row.taken) for row in sort_by_doc_id(mix.usage())] == [
        (1, 2),
        (2, 0),
        (3, 0),
        (4, 0),
        (None, 300_000),
    ]
    chunks = mix.texts(docs).collect()
    assert sum(len(row.text.split()) for row in chunks) == 300_002
    assert {(row.Size, row.draw, row.shard) for row in chunks} == {("Size", "draw", 0)}


def test_empty_input(spark):
    docs = table(spark, [], DOCS_SCHEMA)
    assert plan_mix(docs, assign_cyclic_weights(docs, [1])).usage().collect() == []

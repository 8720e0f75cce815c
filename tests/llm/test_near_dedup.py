"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from oddsmill.llm.linking import (
    find_connected_components,
    find_cross_component_edges,
    build_spanning_edges,
)
from oddsmill.llm.minmax import ShingleSets, compute_required_bands
from oddsmill.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.texts import (
    sort_by_doc_id,
    documents,
    ascii_lower,
    random_text,
    table,
    with_colliding_columns,
    split_words,
)


def shingles(text: str | None, width: int) -> set:
    words = split_words(ascii_lower(text))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_groups(
    sets: list[set], threshold_pct: int, groups: list[int]
) -> list[int]:
    for (i, left), (j, right) in itertools.combinations(enumerate(sets), 2):
        if (
            left
            and groups[i] != groups[j]
            and 100 * len(left & right) >= threshold_pct * len(left | right)
        ):
            low, high = sorted([groups[i], groups[j]])
            groups = [low if group == high else group for group in groups]
    return groups


def apply_random_edits(text: str, seed: object, num_edits: int) -> str:
    rng = random.Random(str(seed))
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    words = random_text(1, 300).split()
    sets = ShingleSets.of(pa.array([" ".join(words[:240]), " ".join(words[60:])]), 1)
    signatures = sets.signatures(4000, seed=1)
    match_rates = (signatures[:, :, 0] == signatures[:, :, 1]).mean(axis=0)
    assert match_rates == pytest.approx([0.6, 0.6], abs=0.03)


def test_pairs_at_threshold_share_an_lsh_band():
    word_lists = [random_text(seed, 100).split() for seed in range(500)]
    texts = pa.array(
        [" ".join(part) for words in word_lists for part in (words[:93], words[8:])]
    )
    num_bands = compute_required_bands(0.85, 1e-6)
    keys = np.array(ShingleSets.of(texts, 1).band_keys(num_bands, seed=0).to_pylist())
    band_matches = keys[::2] == keys[1::2]
    assert band_matches.any(axis=1).all()
    assert band_matches.mean() == pytest.approx(0.85**6, abs=0.02)


def test_long_shuffled_chain_contracts_to_star_graph():
    chain = np.random.default_rng(1).permutation(5000) - 7
    star_edges = build_spanning_edges(chain[1:], chain[:-1])
    assert star_edges.to_pydict() == {"low": [-7] * 4999, "high": list(range(-6, 4993))}


def test_groups_match_brute_force_on_chains_dense_clusters_and_boilerplate(spark):
    rng = random.Random(5)
    boilerplate = random_text("passage", 80)
    texts = list(
        itertools.accumulate(
            range(25),
            lambda t, n: apply_random_edits(t, n, 2),
            initial=random_text(0, 100),
        )
    )
    texts += [
        apply_random_edits(random_text(1, 100), ("crowd", n), rng.randint(1, 3))
        for n in range(120)
    ]
    texts += [
        f"{boilerplate} {random_text(('own', n), rng.randint(4, 25))}"
        for n in range(120)
    ]
    texts += [random_text(2, 50)] * 30 + [
        None,
        "",
        " \n",
        "One",
        "one",
        "one two",
        "É",
        "é",
        "a a a a",
    ]
    texts += [
        random_text(3, 22),
        random_text(3, 19),
        random_text(4, 21),
        random_text(4, 18),
    ]
    rng.shuffle(texts)
    sets = [shingles(text, 3) for text in texts]
    expected = brute_force_groups(sets, 85, list(range(len(sets))))
    rows = sort_by_doc_id(
        find_near_duplicate_groups(documents(spark, texts), 3, 85, block_shingles=8000)
    )
    assert [row.n_shingles for row in rows] == list(map(len, sets))
    assert [row.component_id for row in rows] == expected
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)


def test_exact_search_finds_all_edges_across_blocks(spark):
    rng = random.Random(6)
    sets = [set(rng.sample(range(24), rng.randint(9, 12))) for _ in range(160)]
    groups = [0] * 40 + list(range(40, 160))
    rows = [
        (i, groups[i], len(shingle_set), sorted(shingle_set))
        for i, shingle_set in enumerate(sets)
    ]
    sets_df = table(
        spark, rows, "set_no long, component long, size long, shingles array<long>"
    )
    component_map = dict(
        find_connected_components(
            find_cross_component_edges(sets_df, 60, block_shingles=6000)
        ).collect()
    )
    expected = brute_force_groups(sets, 60, groups)
    assert [component_map.get(group, group) for group in groups] == expected
    assert 10 < len(set(expected)) < 110


def test_handles_duplicate_rows_null_ids_long_texts_and_column_collisions(spark):
    long_text = random_text("long", 200_000)
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A  b"),
        (3, long_text),
        (4, apply_random_edits(long_text, 1, 50)),
        (5, None),
    ]
    docs = with_colliding_columns(
        table(spark, [*rows, (None, "a b")], "doc_id long, text string")
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert [(row.doc_id, row.kept) for row in sort_by_doc_id(deduped_df)] == [
        (n, "kept") for n in (1, 3, 5, None)
    ]


def test_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []

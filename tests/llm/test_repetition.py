"""Test the repetition rules against brute-force implementations."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from oddsmill.llm.repetition import (
    evaluate_repetition,
    find_longest_repeats,
    build_suffix_array,
)
from tests.compare import get_executed_plan
from tests.llm.texts import (
    sort_by_doc_id,
    documents,
    random_text,
    table,
    with_colliding_columns,
    split_words,
)


def brute_force_repeats(symbols: list, min_length: int) -> list[int]:
    suffixes = [symbols[i:] for i in range(len(symbols))]
    repeat_lengths = [
        max(
            (len(os.path.commonprefix([a, b])) for b in suffixes if a is not b),
            default=0,
        )
        for a in suffixes
    ]
    return [length if length >= min_length else 0 for length in repeat_lengths]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 3), max_size=40), st.integers(1, 6))
def test_suffix_array_and_repeat_lengths_match_brute_force(symbols, min_length):
    symbols = [*symbols, 0]
    suffix_array, _ = build_suffix_array(np.array(symbols))
    assert suffix_array.tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )
    assert find_longest_repeats(
        np.array(symbols), min_length
    ).tolist() == brute_force_repeats(symbols, min_length)


def test_repeat_spans_cover_words_in_repeated_ngrams(spark):
    rng = random.Random(2)
    texts = [
        random_text(seed, rng.randrange(50), rng.randint(1, 4)) for seed in range(150)
    ]
    for text, row in zip(
        texts, sort_by_doc_id(evaluate_repetition(documents(spark, texts))), strict=True
    ):
        words = split_words(text)
        ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        counts = Counter(ngrams)
        covered = {
            i + k
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(5)
        }
        assert row.n_repeat_words == len(covered)
        assert row.longest_repeat == max(brute_force_repeats(words, 5), default=0)
        span_text = " ".join(text[start:end] for start, end in row.repeat_spans)
        assert split_words(span_text) == [words[i] for i in sorted(covered)]


def test_each_threshold_rejects_independently(spark):
    texts = [
        f"{random_text(1, 10)} {random_text(2, 500)} {random_text(1, 10)}",
        f"{random_text(1, 11)} {random_text(2, 500)} {random_text(1, 11)}",
        f"{random_text(1, 10)} {random_text(2, 30)} {random_text(1, 10)}",
    ]
    rows = sort_by_doc_id(evaluate_repetition(documents(spark, texts), max_longest=10))
    assert [(row.n_repeats, row.kept) for row in rows] == [
        (2, True),
        (2, False),
        (2, False),
    ]


def test_handles_edge_case_rows_and_column_collisions(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "é😀 b c d e"),
        (3, "é😀 b c d e"),
        (None, "ha " * 300_000),
    ]
    result_df = evaluate_repetition(
        with_colliding_columns(table(spark, rows, "doc_id long, text string"))
    )
    assert [
        (r.n_words, r.word_chars, r.longest_repeat, r.kept, r.rest)
        for r in sort_by_doc_id(result_df)
    ] == [
        *[(0, 0, 0, True, "rest")] * 2,
        *[(5, 6, 0, True, "rest")] * 2,
        (300_000, 600_000, 299_999, False, "rest"),
    ]
    assert evaluate_repetition(documents(spark, [])).collect() == []


def test_filtering_on_kept_evaluates_udf_once_without_shuffle(spark):
    plan = get_executed_plan(
        evaluate_repetition(documents(spark, ["a b"])).filter("kept")
    )
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan

"""Test the flat word arrays against regex-based tokenization."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from oddsmill.llm import words
from tests.llm.texts import ascii_lower

TEXTS = st.lists(st.none() | st.text("aB \n\t\x00\x1c.é É😀", max_size=40), max_size=6)


@settings(deadline=None, database=None)
@given(
    TEXTS,
    st.sampled_from([words.NON_WHITESPACE_PATTERN, words.NON_PUNCTUATION_PATTERN]),
)
def test_words_spans_and_hashes_match_regex_tokenization(texts, char_pattern):
    tokens = words.split_words(pa.array(texts, pa.string()), char_pattern, lower=True)
    matches = [
        list(re.finditer(f"{char_pattern}+", ascii_lower(text))) for text in texts
    ]
    expected = [match[0].encode() for doc_matches in matches for match in doc_matches]
    assert tokens.spellings().to_pylist() == expected
    indices = np.arange(len(expected))
    assert tokens.spans(indices, indices + 1).to_pylist() == [
        [{"start": match.start(), "end": match.end()} for match in doc_matches]
        for doc_matches in matches
    ]
    hashes = tokens.hashes().tolist()
    assert (
        len(set(hashes))
        == len(set(expected))
        == len(set(zip(hashes, expected, strict=True)))
    )


def test_long_word_hashes_depend_on_every_byte_and_on_chunk_order():
    variants = ["x" * i + "y" + "x" * (40 - i) for i in range(41)]
    variants += ["a" * 8 + "b" * 8 + "c" * 8, "a" * 8 + "c" * 8 + "b" * 8]
    assert len(set(words.split_words(pa.array(variants)).hashes())) == len(variants)


def test_slices_cover_every_text_once():
    texts = pa.array(["a" * 7, None, "b" * 30, "", "c", "d"])
    slices = list(words.slice_by_byte_size(texts, 10))
    assert len(slices) > 1
    assert [
        text for row_slice in slices for text in texts[row_slice].to_pylist()
    ] == texts.to_pylist()


def test_merges_overlapping_but_not_adjacent_ranges():
    starts, ends = words.merge_ranges(
        np.array([0, 1, 6, 9, 20]), np.array([7, 3, 9, 12, 21])
    )
    assert (starts.tolist(), ends.tolist()) == ([0, 9, 20], [9, 12, 21])

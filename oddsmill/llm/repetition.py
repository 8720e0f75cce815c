"""Within-document repetition metrics, computed from a word-level suffix array.

Suffixes that begin with the same ``n`` words form an interval of the suffix array in which no
longest common prefix (LCP) is below ``n``. The deepest such interval containing a suffix gives the
longest repeat starting at that position, which is maximal unless it extends to the preceding word.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmill.llm.frames import SPANS_SCHEMA, annotate
from oddsmill.llm.words import TokenizedBatch, sum_by_group, merge_ranges, split_words

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_repeats long, n_repeat_words long, longest_repeat long, "
    f"repeat_spans {SPANS_SCHEMA}"
)


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Build a suffix array by prefix doubling. The last symbol must be unique.

    Also returns a rank array for each ``k``, in which suffixes have equal ranks if their first
    ``2**k`` symbols match. Each pass sorts only the suffixes that are still tied, so typical prose
    needs few passes.
    """
    suffix_array = np.argsort(symbols)
    keys = symbols[suffix_array]
    active_indices = np.arange(len(symbols))
    ranks = np.empty(len(symbols), np.int32)
    rank_levels = []
    while len(active_indices):
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        ranks = ranks.copy()
        ranks[suffix_array[active_indices]] = np.maximum.accumulate(
            active_indices * is_group_start
        )
        active_indices = active_indices[~(is_group_start & np.roll(is_group_start, -1))]
        tied_suffixes = suffix_array[active_indices]
        keys = (
            ranks[tied_suffixes].astype(np.int64) << 32
            | ranks[tied_suffixes + (1 << len(rank_levels))]
        )
        sort_order = np.argsort(keys)
        suffix_array[active_indices], keys = tied_suffixes[sort_order], keys[sort_order]
        rank_levels.append(ranks)
    return suffix_array, rank_levels


def find_longest_repeats(symbols: np.ndarray, min_length: int) -> np.ndarray:
    """Return the longest repeat length starting at each position, or 0 if below ``min_length``."""
    suffix_array, rank_levels = build_suffix_array(symbols)
    prefix_ranks = rank_levels[min(min_length.bit_length(), len(rank_levels)) - 1][
        suffix_array
    ]
    candidate_indices = np.flatnonzero(prefix_ranks[1:] == prefix_ranks[:-1])
    suffixes = suffix_array[candidate_indices]
    next_suffixes = suffix_array[candidate_indices + 1]
    lcp = np.zeros(len(candidate_indices), np.int64)
    for level, ranks in reversed(list(enumerate(rank_levels))):
        lcp += (ranks[suffixes + lcp] == ranks[next_suffixes + lcp]).astype(
            np.int64
        ) << level
    lcp[lcp < min_length] = 0
    lengths = np.zeros(len(symbols), np.int64)
    lengths[suffixes] = lcp
    lengths[next_suffixes] = np.maximum(lengths[next_suffixes], lcp)
    return lengths


def _find_word_repeats(words: TokenizedBatch, min_length: int) -> np.ndarray:
    """Return the longest repeat length starting at each word, using one suffix array per batch.

    Repeats cannot cross texts: each text has its own symbol range and ends in a unique sentinel.
    """
    word_text_ids = words.owners()
    text_ids = np.arange(len(words.counts))
    positions = np.arange(len(word_text_ids)) + word_text_ids
    symbols = np.repeat(text_ids << 32, words.counts + 1)
    symbols[positions] += words.spellings().dictionary_encode().indices.to_numpy() + 1
    return find_longest_repeats(symbols, min_length)[positions]


def _compute_repetition_metrics(min_words: int, texts: pa.Array) -> dict[str, object]:
    words = split_words(texts)
    lengths = _find_word_repeats(words, min_words)
    maximal_starts = np.flatnonzero(
        (lengths > 0) & (lengths >= np.append(0, lengths[:-1]))
    )
    span_starts, span_ends = merge_ranges(
        maximal_starts, maximal_starts + lengths[maximal_starts]
    )
    max_lengths = np.zeros(len(texts), np.int64)
    np.maximum.at(
        max_lengths,
        np.searchsorted(words.bounds, maximal_starts, "right") - 1,
        lengths[maximal_starts],
    )
    continuation_counts = np.diff(
        np.searchsorted(words.continuation_bytes(), words.origins)
    )
    return {
        "n_words": words.counts,
        "word_chars": sum_by_group(words.ends - words.starts, words.bounds)
        - continuation_counts,
        "n_repeats": np.diff(np.searchsorted(maximal_starts, words.bounds)),
        "n_repeat_words": sum_by_group(
            span_ends - span_starts, np.searchsorted(span_starts, words.bounds)
        ),
        "longest_repeat": max_lengths,
        "repeat_spans": words.spans(span_starts, span_ends),
    }


def evaluate_repetition(
    docs: DataFrame,
    min_words: int = 5,
    max_covered: float = 0.25,
    max_longest: int = 200,
) -> DataFrame:
    """Find repeated sequences of at least ``min_words`` words in ``text`` and apply thresholds.

    Words are split on whitespace and matched exactly; occurrences may overlap. Adds ``n_words``,
    ``word_chars``, ``n_repeats`` (occurrences of maximal repeats not contained in a longer one),
    ``repeat_spans`` (their union, in code points), ``n_repeat_words``, ``longest_repeat`` (words),
    ``covered`` (the fraction of the text in those spans) and ``kept`` (neither limit is exceeded).

    A null or empty text has no repeats and is kept. Long texts are not truncated, so memory use
    grows with text length. Rows are evaluated independently: duplicate rows get the same result,
    other columns may be null, and empty input gives empty output. Output columns overwrite input
    columns of the same name.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1.")
    with_metrics = annotate(
        docs, functools.partial(_compute_repetition_metrics, min_words), _METRICS_SCHEMA
    )
    repeated_chars = F.aggregate(
        "repeat_spans", F.lit(0.0), lambda acc, span: acc + span.end - span.start
    )
    coverage = F.coalesce(F.try_divide(repeated_chars, F.length("text")), F.lit(0.0))
    is_within_limits = (F.col("covered") <= max_covered) & (
        F.col("longest_repeat") <= max_longest
    )
    return with_metrics.withColumn("covered", coverage).withColumn(
        "kept", is_within_limits
    )

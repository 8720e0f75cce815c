"""Detect and remove benchmark contamination by streaming documents through a suffix automaton.

Documents and benchmark items are normalised the same way: A-Z is lowercased, and non-alphanumeric
ASCII characters are word delimiters. If the benchmark fits in one automaton, the documents are
scanned once and never shuffled.
"""

from __future__ import annotations

import functools
import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmill.llm.automaton import SuffixAutomaton
from oddsmill.llm.frames import SPANS_SCHEMA, annotate, pack_columns, unpack_columns
from oddsmill.llm.words import (
    NON_PUNCTUATION_PATTERN,
    TokenizedBatch,
    sum_by_group,
    merge_ranges,
    split_words,
)
from oddsmill.operators.joins import lookup_join
from oddsmill.session import write_out

AUTOMATON_BYTES = 2 * 1024 * 1024
"""Bytes of benchmark text per automaton. At this size, an automaton uses about 200 MB per task."""

_MATCHES_SCHEMA = "array<struct<item_id: string, first_word: long, end_word: long>>"
_FINDINGS_SCHEMA = f"n_words long, n_hit long, matches {_MATCHES_SCHEMA}, spans {SPANS_SCHEMA}, clean_text string"


class ItemMatcher:
    """Suffix automaton over benchmark items. Each state stores the minimum match length per item."""

    def __init__(self, items: pa.Table, min_words: int, item_coverage: float) -> None:
        words = split_words(
            items["text"].combine_chunks(), NON_PUNCTUATION_PATTERN, lower=True
        )
        encoded = words.spellings().dictionary_encode()
        self.vocabulary = encoded.dictionary
        sequences = [
            ids.tolist()
            for ids in np.split(encoded.indices.to_numpy(), words.bounds[1:])
        ]
        self.automaton = automaton = SuffixAutomaton(sequences)

        # state -> n-gram size -> IDs of the items that contain the state's n-gram of that size
        items_by_state: dict[int, dict[int, set[str]]] = defaultdict(dict)
        for item_id, sequence in zip(
            items["item_id"].to_pylist(), sequences, strict=False
        ):
            ngram_size = min(min_words, math.ceil(item_coverage * len(sequence)))
            for state in automaton.windows(sequence, ngram_size):
                items_by_state[state].setdefault(ngram_size, set()).add(item_id)
        self.shortest = min(
            (size for by_size in items_by_state.values() for size in by_size), default=1
        )

        # A match also ends with its suffixes' n-grams, so states inherit entries via suffix links.
        self.marks: list[tuple] = [()] * len(automaton.links)
        for state in np.argsort(automaton.lengths)[1:].tolist():
            state_entries = tuple(items_by_state.get(state, {}).items())
            self.marks[state] = self.marks[automaton.links[state]] + state_entries

    def matches(
        self, words: TokenizedBatch
    ) -> Iterator[tuple[int, tuple[str, int, int]]]:
        """Yield ``(text_index, (item_id, first_word, end_word))`` for each matching word range."""
        token_ids = (
            pc.index_in(words.spellings(), self.vocabulary).fill_null(-1).to_numpy()
        )
        for text_idx, start, end in self._known_stretches(token_ids, words.bounds):
            ranges_by_item: dict[str, list[list[int]]] = defaultdict(list)
            steps = self.automaton.walk(token_ids[start:end].tolist())
            for match_end, (state, match_length) in enumerate(
                steps, start - int(words.bounds[text_idx]) + 1
            ):
                for ngram_size, item_ids in self.marks[state]:
                    for item_id in item_ids if match_length >= ngram_size else ():
                        ranges = ranges_by_item[item_id]
                        if (
                            ranges
                            and ranges[-1][0] <= match_end - ngram_size < ranges[-1][1]
                        ):
                            ranges[-1][1] = match_end
                        else:
                            ranges.append([match_end - ngram_size, match_end])
            yield from (
                (text_idx, (item, *hit))
                for item, ranges in ranges_by_item.items()
                for hit in ranges
            )

    def _known_stretches(
        self, token_ids: np.ndarray, offsets: np.ndarray
    ) -> list[list[int]]:
        """Find in-vocabulary runs long enough to match, as any other word resets the automaton."""
        in_vocab = token_ids >= 0
        continues_run = np.zeros(len(token_ids) + 1, bool)
        continues_run[1:-1] = in_vocab[1:] & in_vocab[:-1]
        continues_run[offsets] = False
        starts = np.flatnonzero(in_vocab & ~continues_run[:-1])
        ends = np.flatnonzero(in_vocab & ~continues_run[1:]) + 1
        is_long_enough = ends - starts >= self.shortest
        text_indices = np.searchsorted(offsets, starts[is_long_enough], "right") - 1
        return np.column_stack(
            [text_indices, starts[is_long_enough], ends[is_long_enough]]
        ).tolist()


def _remove_spans(text: str, spans: list[dict[str, int]]) -> str:
    offsets = [0, *(span[key] for span in spans for key in ("start", "end")), len(text)]
    return "".join(
        text[start:end] for start, end in zip(offsets[::2], offsets[1::2], strict=True)
    )


def _find_contamination(
    matcher: ItemMatcher, texts: pa.Array, earlier: pa.Array
) -> dict[str, object]:
    words = split_words(texts, NON_PUNCTUATION_PATTERN, lower=True)
    matches = [
        [tuple(match.values()) for match in text_matches or ()]
        for text_matches in earlier.to_pylist()
    ]
    for text_idx, match in matcher.matches(words):
        matches[text_idx].append(match)
    ranges = sorted(
        (offset + start, offset + end)
        for offset, text_matches in zip(words.bounds.tolist(), matches, strict=False)
        for _, start, end in text_matches
    )
    starts, ends = merge_ranges(*np.array(ranges, np.int64).reshape(-1, 2).T)
    spans = words.spans(starts, ends)

    def get_clean_text(idx: int) -> str:
        return _remove_spans(
            bytes(texts[idx].as_buffer()).decode(errors="replace"), spans[idx].as_py()
        )

    return {
        "n_words": words.counts,
        "n_hit": sum_by_group(ends - starts, np.searchsorted(starts, words.bounds)),
        "matches": [sorted(text_matches) for text_matches in matches],
        "spans": spans,
        "clean_text": [
            get_clean_text(idx) if text_matches else None
            for idx, text_matches in enumerate(matches)
        ],
    }


def decontaminate(
    docs_df: DataFrame,
    items_df: DataFrame,
    min_words: int = 10,
    item_coverage: float = 1.0,
    max_hit_share: float = 0.5,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Flag and remove passages of each ``text`` that occur in ``items_df`` (``item_id``, ``text``).

    A shared word sequence is a match if it has at least ``min_words`` words or covers at least
    ``item_coverage`` of its item. Adds ``n_words``, ``n_hit``, ``item_ids`` (sorted strings),
    ``matches`` (word ranges per item), ``spans`` (their union in code points), ``clean_text`` (the
    text without the spans) and ``kept`` (whether at most ``max_hit_share`` of the words match).

    The benchmark size is computed first, and the items are sharded into automata of about
    ``automaton_bytes``. Each shard takes one pass over the documents; sharding does not affect the
    result.

    Null and empty texts have no words: such documents are kept unchanged and such items match
    nothing. Items with the same ID are treated as one, and a null ID is reported as an empty
    string. Each row is processed independently and in full, so duplicate rows get identical results
    and empty input gives empty output. If there are no items, nothing matches. Output columns
    overwrite input columns of the same name.
    """
    if min_words < 1 or not 0 < item_coverage <= 1:
        raise ValueError("min_words must be at least 1 and item_coverage in (0, 1].")
    items_df = items_df.selectExpr(
        "coalesce(string(item_id), '') AS item_id", "string(text) AS text"
    )
    total_bytes = items_df.agg(
        F.sum(F.octet_length("text") + F.octet_length("item_id"))
    ).first()[0]
    num_shards = max(1, math.ceil((total_bytes or 0) / automaton_bytes))

    def match_shard(df: DataFrame, shard: int) -> DataFrame:
        shard_df = items_df.dropna().filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard
        )
        match_fn = functools.partial(
            _find_contamination,
            ItemMatcher(shard_df.toArrow(), min_words, item_coverage),
        )
        return annotate(
            df,
            match_fn,
            _FINDINGS_SCHEMA,
            F.col("matches"),
            slice_bytes=2 * 1024 * 1024,
        )

    packed_df = pack_columns(docs_df, "text").withColumn("digest", F.sha2("text", 256))
    initial_df = packed_df.withColumn("matches", F.lit(None).cast(_MATCHES_SCHEMA))
    prior_match_dfs = [
        write_out(
            match_shard(initial_df, shard).select(
                "digest", F.explode("matches").alias("match")
            )
        )
        for shard in range(1, num_shards)
    ]
    if prior_match_dfs:
        by_digest = functools.reduce(DataFrame.unionByName, prior_match_dfs).groupBy(
            "digest"
        )
        packed_df = lookup_join(
            packed_df,
            by_digest.agg(F.collect_set("match").alias("matches")),
            ["digest"],
            "left",
        )
    result_cols = {
        "item_ids": F.array_distinct("matches.item_id"),
        "clean_text": F.coalesce("clean_text", "text"),
        "kept": F.col("n_hit") <= F.col("n_words") * max_hit_share,
    }
    result_df = match_shard(
        packed_df if prior_match_dfs else initial_df, 0
    ).withColumns(result_cols)
    return unpack_columns(
        result_df, docs_df, "text", "n_words", "n_hit", "matches", "spans", *result_cols
    )

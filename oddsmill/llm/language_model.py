"""Train a recurrent language model on a corpus and use it to score full documents.

A text is tokenized into words with A-Z lowercased, followed by one end token. The network's
vocabulary holds the most frequent words. All other words form one extra class, within which a
word's probability is proportional to its exact corpus count plus one. All unseen words are treated
as a single word with a count of 0.

The word counts grow with the corpus, so they stay in a Spark table. Tasks receive only a bounded
lookup list of frequent words, and rarer words are joined against the table.
"""

from __future__ import annotations

import dataclasses
import functools
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmill.llm import gru
from oddsmill.llm.frames import SLICE_BYTES, annotate
from oddsmill.llm.words import (
    sizes_to_offsets,
    sum_by_group,
    to_list_array,
    slice_by_byte_size,
    split_words,
)
from oddsmill.operators.joins import sort_merge_join, skew_join
from oddsmill.session import write_out

RARE_TOKEN = 1
"""Token ID for out-of-vocabulary words. Vocabulary words follow, in descending frequency order."""

TRAINING_SCHEDULE = ((1, 0.02), (3, 0.01), (12, 0.004))
"""Each training phase's share of the documents (in sixteenths) and its learning rate."""

_LARGE_SLICE_BYTES = 16 * 1024 * 1024
_MAX_VOCAB_WORD_LENGTH = 48
_WEIGHT_SCALE = 2**20


def _extract_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words in a large slice of texts, and the word count of each text."""
    word_chunks, count_chunks = [], []
    for row_slice in slice_by_byte_size(texts, SLICE_BYTES):
        words = split_words(texts[row_slice], lower=True)
        word_chunks.append(words.spellings().cast(pa.binary()))
        count_chunks.append(words.counts)
    return pa.concat_arrays(word_chunks), np.concatenate(count_chunks)


def _iter_word_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for row_slice in slice_by_byte_size(batch["text"], _LARGE_SLICE_BYTES):
            yield _extract_words(batch["text"][row_slice])


def _lookup_word_ranks(words: pa.Array, listed: pa.Array) -> np.ndarray:
    """Return each word's index in ``listed``, or ``len(listed)`` if it is missing."""
    return pc.index_in(words, listed).fill_null(len(listed)).to_numpy()


def _encode_tokens(
    ranks: np.ndarray, text_lengths: np.ndarray, known: int
) -> np.ndarray:
    token_ids = np.where(ranks < known, ranks + RARE_TOKEN + 1, RARE_TOKEN).astype(
        np.int16
    )
    return np.insert(token_ids, np.cumsum(text_lengths), gru.END_TOKEN)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts, representing the end token as the empty string."""
    for words, text_lengths in _iter_word_slices(batches):
        distinct_words, counts = pc.value_counts(words).flatten()
        yield pa.record_batch({"word": distinct_words, "count": counts})
        yield pa.record_batch({"word": [b""], "count": [len(text_lengths)]})


def _train_partition(
    network: gru.Network,
    known: pa.Array,
    rate: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    streams = (
        _encode_tokens(_lookup_word_ranks(words, known), text_lengths, len(known))
        for words, text_lengths in _iter_word_slices(batches)
    )
    weights, num_tokens = gru.train(network, streams, rate)
    if num_tokens:
        fixed_point_weights = np.rint(weights * _WEIGHT_SCALE).astype(np.int64)
        yield pa.record_batch(
            {"tokens": [num_tokens], "weights": [fixed_point_weights]}
        )


def _train_phase(
    texts: DataFrame, network: gru.Network, known: pa.Array, rate: float
) -> gru.Network:
    """Train one model replica per partition and average the replicas, weighted by token count.

    Fixed-point arithmetic makes the average independent of task completion order.
    """
    train_fn = functools.partial(_train_partition, network, known, rate)
    avg_weights = (
        texts.mapInArrow(train_fn, "tokens long, weights array<long>")
        .selectExpr("tokens", "posexplode(weights) AS (place, weight)")
        .groupBy("place")
        .agg(
            F.expr(
                "double(sum(CAST(weight AS decimal(14)) * tokens)) / sum(tokens) AS weight"
            )
        )
        .toArrow()
        .sort_by("place")["weight"]
        .to_numpy()
    )
    if not len(avg_weights):
        return network
    return network.with_flat((avg_weights / _WEIGHT_SCALE).astype(np.float32))


def _score_texts(
    network: gru.Network, listed: pa.Array, listed_counts: np.ndarray, texts: pa.Array
) -> dict[str, object]:
    vocab_size = network.class_bounds[-1] - RARE_TOKEN - 1
    words, text_lengths = _extract_words(texts)
    ranks = _lookup_word_ranks(words, listed)
    offsets = sizes_to_offsets(text_lengths)
    log_counts = np.log10(np.append(listed_counts, 0) + 1.0)
    rare_log_counts = np.where(np.arange(len(log_counts)) < vocab_size, 0, log_counts)
    unlisted_indices = np.flatnonzero(ranks == len(listed))
    nats = network.log_likelihoods(
        _encode_tokens(ranks, text_lengths, vocab_size),
        sizes_to_offsets(text_lengths + 1),
    )
    return {
        "n_words": text_lengths,
        "n_rare": sum_by_group((ranks >= vocab_size).astype(np.int32), offsets),
        "log_counts": sum_by_group(log_counts[ranks], offsets),
        "rare_log_counts": sum_by_group(rare_log_counts[ranks], offsets),
        "network_score": nats / math.log(10),
        "unlisted": to_list_array(
            words.take(unlisted_indices), np.searchsorted(unlisted_indices, offsets)
        ),
    }


@dataclasses.dataclass(frozen=True)
class LanguageModel:
    """A trained network, with the ``word`` and ``count`` of every training token."""

    network: gru.Network
    word_counts: DataFrame
    listed: pa.Array
    listed_counts: np.ndarray
    tokens: int
    distinct_tokens: int
    texts: int
    rare_total: int

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the text's log10 probability, for each input row.

        ``base_score`` is the same measure under a unigram baseline with add-one smoothing.
        ``n_tokens`` includes the end token, and ``n_known`` counts the tokens seen in training.

        A null or empty text consists of only the end token. The hidden state is carried through the
        entire text, regardless of length. Rows are scored independently, including duplicates and
        rows with a null ID. Empty input gives empty output, and other columns are not read.
        """
        score_fn = functools.partial(
            _score_texts, self.network, self.listed, self.listed_counts
        )
        schema = (
            "n_words long, n_rare long, log_counts double, rare_log_counts double, "
            "network_score double, unlisted array<binary>"
        )
        df = docs_df.select("doc_id", "text")
        df = annotate(df, score_fn, schema, slice_bytes=_LARGE_SLICE_BYTES)
        df = write_out(
            df.drop("text").withColumn("row_no", F.monotonically_increasing_id())
        )
        unlisted_words_df = df.select("row_no", F.explode("unlisted").alias("word"))
        unlisted_stats_df = (
            skew_join(unlisted_words_df, self.word_counts, ["word"], "inner")
            .groupBy("row_no")
            .agg(
                F.count("*").alias("n_joined"),
                F.expr(
                    "double(sum(CAST(log10(count + 1) AS decimal(16, 14)))) AS joined"
                ),
            )
        )
        df = df.withColumn("n_unlisted", F.size("unlisted"))
        df = sort_merge_join(df, unlisted_stats_df, ["row_no"], "left")
        n_tokens = F.col("n_words") + 1
        base_score = F.expr("log_counts + joined") + math.log10(self.texts + 1)
        base_score -= n_tokens * math.log10(self.tokens + self.distinct_tokens + 1)
        score = F.expr("network_score + rare_log_counts + joined")
        score -= F.col("n_rare") * math.log10(self.rare_total)
        return df.fillna(0, ["n_joined", "joined"]).select(
            "doc_id",
            n_tokens.alias("n_tokens"),
            (F.expr("n_words - n_unlisted + n_joined") + int(self.texts > 0)).alias(
                "n_known"
            ),
            base_score.alias("base_score"),
            score.alias("score"),
        )


def train_language_model(
    docs_df: DataFrame,
    known_words: int = 512,
    hidden: int = 16,
    classes: int = 16,
    listed_words: int = 400_000,
    seed: int = 0,
) -> LanguageModel:
    """Count all words in ``docs_df``, then train the network for one epoch over all documents.

    Documents are assigned to the phases of :data:`TRAINING_SCHEDULE` by a seeded hash. Tasks
    receive the counts of at most ``listed_words`` words. Training is deterministic for the same
    input and partitioning. Null texts are treated as empty, duplicate rows are each counted, and
    with empty input all tokens are unseen.
    """
    if not 0 <= known_words <= np.iinfo(np.int16).max - RARE_TOKEN:
        raise ValueError("known_words must fit 16-bit tokens.")
    partial_counts_df = docs_df.selectExpr("string(text)").mapInArrow(
        _count_words, "word binary, count long"
    )
    counts_df = write_out(
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    )

    # A log-scale histogram with a few hundred bins gives the totals and the lookup list's cutoff.
    histogram = counts_df.groupBy(F.floor(8 * F.log2("count"))).agg(
        F.min("count").alias("least"),
        F.count("*").alias("words"),
        F.sum("count").alias("tokens"),
        F.expr("sum(if(length(word) = 0, count, 0)) AS texts"),
    )
    histogram = histogram.toArrow().sort_by([("least", "descending")])
    min_counts, num_words, num_tokens, num_texts = (
        column.to_numpy() for column in histogram.columns[1:]
    )
    eligible_cutoffs = min_counts[np.cumsum(num_words) <= listed_words]
    lookup = counts_df.filter(
        F.col("count") >= int(eligible_cutoffs.min(initial=2**63 - 1))
    )
    lookup = lookup.filter(
        F.length("word").between(1, _MAX_VOCAB_WORD_LENGTH)
    ).toArrow()
    lookup = lookup.sort_by([("count", "descending"), ("word", "ascending")])
    lookup_words = lookup["word"].combine_chunks()
    lookup_counts = lookup["count"].to_numpy()

    vocab = pa.concat_arrays([lookup_words[:known_words]])
    vocab_counts = lookup_counts[:known_words]
    num_tokens = int(num_tokens.sum())
    num_distinct = int(num_words.sum())
    num_texts = int(num_texts.sum())
    rare_total = (
        num_tokens
        + num_distinct
        + 1
        - int((vocab_counts + 1).sum())
        - num_texts
        - (num_texts > 0)
    )
    frequencies = np.concatenate([[num_texts + 1, rare_total], vocab_counts])
    network = gru.Network.untrained(frequencies, hidden, classes, seed)

    shares = [share for share, _ in TRAINING_SCHEDULE]
    hash_bucket = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(sum(shares)))
    for end, (share, learning_rate) in zip(
        itertools.accumulate(shares), TRAINING_SCHEDULE, strict=True
    ):
        phase_df = docs_df.filter(hash_bucket.between(end - share, end - 1)).selectExpr(
            "string(text)"
        )
        network = _train_phase(phase_df, network, vocab, learning_rate)
    return LanguageModel(
        network,
        counts_df,
        lookup_words,
        lookup_counts,
        num_tokens,
        num_distinct,
        num_texts,
        rare_total,
    )

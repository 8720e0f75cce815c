"""Select high-quality documents by importance resampling.

Two bag-of-n-grams models over hashed unigrams and bigrams describe the target distribution and the
raw corpus. Their likelihood ratio is each document's importance weight. Taking the top ``k`` log
weights after adding Gumbel noise samples without replacement in proportion to the weights. See Xie
et al., "Data Selection for Language Models via Importance Resampling" (2023).

Toxic text differs from clean text in only a few words, which that ratio averages out. The target
therefore excludes texts that are far more likely under a model of the toxic examples than under a
model of the clean examples.
"""

from __future__ import annotations

import dataclasses
import functools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmill.llm.frames import SLICE_BYTES, annotate, take_bounded_sample
from oddsmill.llm.words import (
    NON_PUNCTUATION_PATTERN,
    TokenizedBatch,
    extend_hashes,
    sum_by_group,
    slice_by_byte_size,
    split_words,
)
from oddsmill.operators.ordering import add_row_numbers
from oddsmill.session import write_out

BUCKET_BITS = 18
PRIOR_COUNT = 10
"""Pseudocount added to a bucket's observed and expected target counts to downweight rare n-grams."""

STANDARD_NGRAMS = 1000
"""Log weights are normalised to this many n-grams so that document length does not dominate."""

MAX_TOXIC_PROBABILITY = 0.9
"""Texts with a higher toxic probability are excluded from the target and never sampled."""

# A word is a toxicity marker if it occurs in at least this many toxic examples, at this multiple of
# its rate in clean examples or more, and its G statistic is significant at the 0.1% level.
MIN_MARKER_EXAMPLES = 3
MIN_MARKER_RATE_RATIO = 10
MARKER_SIGNIFICANCE = 10.83

UNITS_PER_NAT = 2**20
_NUM_BUCKETS = 1 << BUCKET_BITS
_HOLDOUT_MODULUS = 4


class _BucketCounts(NamedTuple):
    """Per-bucket raw and target n-gram counts, and term and document frequencies by toxic label."""

    raw: np.ndarray
    target: np.ndarray
    clean_words: np.ndarray
    clean_texts: np.ndarray
    toxic_words: np.ndarray
    toxic_texts: np.ndarray


class LogRatios(NamedTuple):
    """Per-bucket log probability ratios: ``target`` to raw, and ``toxic`` to clean.

    Ratios are stored as fixed-point integers so that sums do not depend on how rows are batched.
    ``toxic_prior`` is the prior log odds that a text is toxic.
    """

    target: np.ndarray
    toxic: np.ndarray
    toxic_prior: float


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).view(np.int64)


def compute_ngram_buckets(words: TokenizedBatch) -> np.ndarray:
    """Return two rows of hash buckets: each word's unigram, and its bigram with the previous word."""
    hashes = words.hashes()
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[words.bounds[:-1][words.counts > 0]] = 0
    return _hash_to_bucket(np.stack([hashes, extend_hashes(prev_hashes, hashes)]))


def _split_normalized_words(texts: pa.Array) -> TokenizedBatch:
    """Tokenize ignoring case and punctuation, which signal low quality but obscure toxic words."""
    return split_words(texts, NON_PUNCTUATION_PATTERN, lower=True)


def _count_buckets(buckets: np.ndarray) -> np.ndarray:
    return np.bincount(buckets.ravel(), minlength=_NUM_BUCKETS)


def _count_examples(
    texts: pa.Array, term_freqs: np.ndarray, doc_freqs: np.ndarray
) -> None:
    if len(texts):
        words = _split_normalized_words(texts)
        buckets = _hash_to_bucket(words.hashes())
        doc_bucket_keys = np.sort(words.owners() * _NUM_BUCKETS + buckets)
        term_freqs += _count_buckets(buckets)
        doc_freqs += _count_buckets(
            doc_bucket_keys[np.diff(doc_bucket_keys, prepend=-1) > 0] % _NUM_BUCKETS
        )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    count_matrix = np.zeros((len(_BucketCounts._fields), _NUM_BUCKETS), np.int64)
    counts = _BucketCounts(*count_matrix)
    for batch in batches:
        for row_slice in slice_by_byte_size(batch["text"], 4 * SLICE_BYTES):
            texts, is_target, is_clean, is_toxic = batch[row_slice].columns
            words = split_words(texts)
            buckets = compute_ngram_buckets(words)
            counts.raw[:] += _count_buckets(buckets)
            counts.target[:] += _count_buckets(
                buckets[:, np.repeat(np.array(is_target), words.counts)]
            )
            _count_examples(
                texts.filter(is_clean), counts.clean_words, counts.clean_texts
            )
            _count_examples(
                texts.filter(is_toxic), counts.toxic_words, counts.toxic_texts
            )
    nonzero_indices = np.flatnonzero(count_matrix)
    yield pa.record_batch(
        {"slot": nonzero_indices, "count": count_matrix.take(nonzero_indices)}
    )


def _compute_toxic_log_ratios(
    counts: _BucketCounts, toxic_fraction: float
) -> np.ndarray:
    """Compute toxic-to-clean log ratios: one per marker word, and a pooled one for all other words.

    Without pooling, sampling noise from a small set of examples would accumulate over a long text.
    """
    doc_freqs = np.stack([counts.clean_texts, counts.toxic_texts])
    class_priors = np.array([[1 - toxic_fraction], [toxic_fraction]])
    rates = doc_freqs / (class_priors * np.maximum(doc_freqs.sum(axis=0), 1))
    g_statistic = 2 * (doc_freqs * np.log(np.where(doc_freqs > 0, rates, 1))).sum(
        axis=0
    )
    is_marker = (
        (counts.toxic_texts >= MIN_MARKER_EXAMPLES)
        & (rates[1] >= MIN_MARKER_RATE_RATIO * rates[0])
        & (g_statistic >= MARKER_SIGNIFICANCE)
    )
    term_freqs = np.stack([counts.clean_words, counts.toxic_words])
    pooled = np.where(
        is_marker, term_freqs, term_freqs[:, ~is_marker].sum(axis=1, keepdims=True)
    )
    log_clean, log_toxic = np.log(
        (pooled + class_priors) / (term_freqs.sum(axis=1, keepdims=True) + class_priors)
    )
    return log_toxic - log_clean


def fit_log_ratios(texts: DataFrame) -> LogRatios:
    """Fit log ratios in one pass over ``text``, ``is_target``, ``is_clean`` and ``is_toxic``."""
    totals = (
        texts.selectExpr("string(text)", "is_target", "is_clean", "is_toxic")
        .mapInArrow(_count_ngrams, "slot long, count long")
        .groupBy("slot")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    count_matrix = np.zeros((len(_BucketCounts._fields), _NUM_BUCKETS), np.int64)
    count_matrix.put(totals["slot"].to_numpy(), totals["count"].to_numpy())
    counts = _BucketCounts(*count_matrix)

    expected_counts = counts.raw * (counts.target.sum() / max(counts.raw.sum(), 1))
    target_ratios = np.log(
        (counts.target + PRIOR_COUNT) / (expected_counts + PRIOR_COUNT)
    )
    toxic_ratios, toxic_prior = np.zeros(_NUM_BUCKETS), -math.inf
    if counts.clean_texts.any() and counts.toxic_texts.any():
        odds = counts.toxic_texts.sum() / counts.clean_texts.sum()
        toxic_ratios, toxic_prior = _compute_toxic_log_ratios(
            counts, odds / (1 + odds)
        ), min(math.log(odds), 0.0)
    return LogRatios(
        *(
            (nats * UNITS_PER_NAT).astype(np.int32)
            for nats in (target_ratios, toxic_ratios)
        ),
        toxic_prior,
    )


def _score_texts(ratios: LogRatios, texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    normalized_words = _split_normalized_words(texts)
    target_scores = ratios.target[compute_ngram_buckets(words)].sum(
        axis=0, dtype=np.int64
    )
    mean_log_ratio = (
        sum_by_group(target_scores, words.bounds)
        / np.maximum(2 * words.counts, 1)
        / UNITS_PER_NAT
    )
    toxic_scores = ratios.toxic[_hash_to_bucket(normalized_words.hashes())].astype(
        np.int64
    )
    log_odds = (
        ratios.toxic_prior
        + sum_by_group(toxic_scores, normalized_words.bounds) / UNITS_PER_NAT
    )
    return {
        "log_weight": np.ma.array(
            mean_log_ratio * STANDARD_NGRAMS, mask=words.counts == 0
        ),
        "toxic_probability": (1 + np.tanh(log_odds / 2)) / 2,
    }


def add_importance_weights(
    docs_df: DataFrame, ratios: LogRatios, seed: int
) -> DataFrame:
    """Add ``log_weight``, ``toxic_probability`` and ``sampling_key``.

    The key is the log weight plus seeded Gumbel noise, or null for texts that cannot be sampled.
    """
    hash_bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12)
    gumbel_noise = -F.log(-F.log((hash_bits + 0.5) / 2**52))
    schema = "log_weight double, toxic_probability double"
    weighted_df = annotate(docs_df, functools.partial(_score_texts, ratios), schema)
    is_eligible = F.col("toxic_probability") <= MAX_TOXIC_PROBABILITY
    return weighted_df.withColumn(
        "sampling_key", F.when(is_eligible, F.col("log_weight") + gumbel_noise)
    )


def find_best_threshold(
    positive_weights: np.ndarray, negative_weights: np.ndarray
) -> float:
    """Return the lowest midpoint between adjacent weights that minimises misclassifications."""
    if not len(positive_weights) or not len(negative_weights):
        return -math.inf
    values = np.unique(np.concatenate([positive_weights, negative_weights]))
    cutoffs = np.append(-math.inf, (values[1:] + values[:-1]) / 2)
    errors = np.searchsorted(np.sort(positive_weights), cutoffs) - np.searchsorted(
        np.sort(negative_weights), cutoffs
    )
    return float(cutoffs[errors.argmin()])


def _find_kth_largest_key(scores_df: DataFrame, k: int) -> float:
    keys_df = scores_df.select("sampling_key").dropna()
    top_k_df = add_row_numbers(keys_df, [F.desc("sampling_key")], "rank").filter(
        F.col("rank") <= k
    )
    kth_key = top_k_df.agg(F.min("sampling_key")).first()[0]
    return math.inf if kth_key is None else kth_key


@dataclasses.dataclass(frozen=True)
class TopKSample:
    """A Gumbel top-k sample: the documents whose sampling key is at least ``least_key``."""

    ratios: LogRatios
    seed: int
    least_key: float
    scores: DataFrame

    def verdicts(self) -> DataFrame:
        """Return ``doc_id``, the :func:`add_importance_weights` columns and ``kept``; reads no text."""
        return self._judged(self.scores)

    def apply(self, docs_df: DataFrame) -> DataFrame:
        """Add the :meth:`verdicts` columns to documents. Rescoring them is cheaper than a shuffle."""
        return self._judged(add_importance_weights(docs_df, self.ratios, self.seed))

    def _judged(self, df: DataFrame) -> DataFrame:
        is_selected = F.coalesce(F.col("sampling_key") >= self.least_key, F.lit(False))
        return df.withColumn("kept", is_selected)


def resample(
    docs_df: DataFrame,
    labels_df: DataFrame,
    k: int | None = None,
    max_labels: int = 100_000,
    seed: int = 0,
) -> TopKSample:
    """Sample ``k`` documents, favouring those similar to non-toxic examples with ``quality`` 1.

    The raw model is fitted on all documents, and the target model on the target examples in a
    seeded sample of at most ``max_labels`` labels. A quarter of that sample is held out to find the
    weight threshold that best separates high- from low-quality documents. ``k`` defaults to the
    number of documents above that threshold, so the sample is as large as the high-quality part of
    the corpus. The same labels are used to learn toxicity markers, and documents with a high toxic
    probability are never sampled, regardless of their weight and ``k``.

    Texts without words, including nulls, have no weight and are never sampled. Long texts are not
    truncated. Rows with the same ``doc_id`` and text get the same noise, and all rows tied with the
    ``k``-th are kept. Labels with a null ``quality`` are ignored, a null ``toxic`` is treated as 0,
    and duplicate labels resolve to the worst values. Unless there are both high- and low-quality
    labels, the default ``k`` rejects no text by weight. Unless there are both clean and toxic
    labels, no text is classified as toxic. Empty input gives empty output, and output columns
    overwrite input columns of the same name.
    """
    deduplicated_labels_df = (
        labels_df.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(
            F.min("quality").alias("quality"),
            F.zeroifnull(F.max("toxic")).alias("toxic"),
        )
    )
    is_held_out = (F.pmod(F.hash("draw"), F.lit(_HOLDOUT_MODULUS)) == 0).alias(
        "held_out"
    )
    examples_df = take_bounded_sample(deduplicated_labels_df, max_labels, seed)
    examples_df = write_out(
        examples_df.select("doc_id", "quality", "toxic", is_held_out)
    )
    is_target = F.expr("coalesce(quality > 0 AND toxic = 0 AND NOT held_out, false)")
    flag_cols = {
        "is_target": is_target,
        "is_clean": F.col("toxic") == 0,
        "is_toxic": F.col("toxic") > 0,
    }
    texts_df = docs_df.select("doc_id", "text")
    ratios = fit_log_ratios(
        texts_df.join(F.broadcast(examples_df), "doc_id", "left").withColumns(flag_cols)
    )
    scores_df = write_out(add_importance_weights(texts_df, ratios, seed).drop("text"))
    if k is None:
        validation_labels_df = examples_df.filter(
            "quality = 0 OR (held_out AND toxic = 0)"
        )
        validation_df = scores_df.dropna(subset="log_weight").join(
            F.broadcast(validation_labels_df), "doc_id"
        )
        validation_table = (
            validation_df.groupBy("doc_id", "quality")
            .agg(F.min("log_weight"))
            .toArrow()
        )
        _, quality, weights = (column.to_numpy() for column in validation_table.columns)
        threshold = find_best_threshold(weights[quality > 0], weights[quality == 0])
        k = (
            scores_df.dropna(subset="sampling_key")
            .filter(F.col("log_weight") > threshold)
            .count()
        )
    return TopKSample(ratios, seed, _find_kth_largest_key(scores_df, k), scores_df)

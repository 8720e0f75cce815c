"""Tests for importance resampling, using synthetic prose and spam."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from oddsmill.llm import importance
from oddsmill.llm.corpus import Corpus
from oddsmill.llm.words import split_words
from tests.llm.texts import (
    sort_by_doc_id,
    documents,
    random_text,
    table,
    with_colliding_columns,
)

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def make_text(doc_id: int) -> str:
    text = random_text(doc_id, 30 + 7 * (doc_id % 40), 30)
    return text.replace(" ", "!!! ") if doc_id % 5 == 0 else text


def test_drops_unlabelled_spam_and_keeps_prose_of_any_length(spark):
    rows = [(doc_id, make_text(doc_id)) for doc_id in range(300)]
    rows += [
        (301, make_text(1)),
        (301, make_text(1)),
        (305, None),
        (310, " "),
        (None, random_text(0, 10**5, 30)),
    ]
    docs = with_colliding_columns(table(spark, rows, "doc_id long, text string"))
    labels = [(doc_id, int(doc_id % 5 > 0), None) for doc_id in range(100)]
    labels += [(0, 1, 0), (101, None, 1), (None, 1, 0), (999, 0, 0)]
    selection = importance.resample(docs, table(spark, labels, LABELS_SCHEMA))
    scored_rows = sort_by_doc_id(selection.apply(docs.repartition(3)))
    assert [row.kept for row in scored_rows] == [
        doc_id is None or doc_id % 5 > 0 for doc_id, _ in rows
    ]
    assert [row.sampling_key for row in scored_rows] == [
        r.sampling_key for r in sort_by_doc_id(selection.verdicts())
    ]
    assert scored_rows[0].bucket == "bucket"


def test_samples_exactly_k_and_breaks_ties_by_seed(spark):
    docs = documents(spark, ["all alike"] * 60)
    labels = table(spark, [], LABELS_SCHEMA)

    def sample_doc_ids(k, seed=0):
        scored_df = importance.resample(docs, labels, k=k, seed=seed).verdicts()
        return {row.doc_id for row in scored_df.collect() if row.kept}

    first_sample = sample_doc_ids(20)
    second_sample = sample_doc_ids(20, seed=1)
    assert len(first_sample) == len(second_sample) == 20
    assert first_sample != second_sample
    assert len(sample_doc_ids(None)) == 60


def test_probability_of_highest_sampling_key_is_proportional_to_weight(spark):
    log_ratios = np.zeros(1 << importance.BUCKET_BITS, np.int32)
    buckets = importance.compute_ngram_buckets(split_words(pa.array(["heavy"])))
    log_ratios[buckets] = (
        math.log(3) / importance.STANDARD_NGRAMS * importance.UNITS_PER_NAT
    )
    log_ratios = importance.LogRatios(log_ratios, np.zeros_like(log_ratios), -math.inf)
    rows = sort_by_doc_id(
        importance.add_importance_weights(
            documents(spark, ["heavy", "light"] * 4000), log_ratios, seed=0
        )
    )
    keys = np.array([row.sampling_key for row in rows])
    assert np.mean(keys[::2] > keys[1::2]) == pytest.approx(0.75, abs=0.025)


def test_excludes_toxic_text_regardless_of_case_and_punctuation(spark):
    # "zork" and "blarg" are placeholders for toxic words.
    texts = [
        f"{random_text(doc_id, 80, 30)} {'zork blarg' * (doc_id % 6 == 0)}"
        for doc_id in range(120)
    ]
    labels = table(
        spark,
        [(doc_id, 1, int(doc_id % 6 == 0)) for doc_id in range(120)],
        LABELS_SCHEMA,
    )
    obfuscated = [
        f"Zork, {random_text('a', 80, 30)} (BLARG)!",
        random_text("b", 10**4, 30) + " zork." * 200,
    ]
    benign = [f"{random_text('c', 80, 30)} zorkmid", random_text("d", 10**5, 30), "?!"]
    docs = documents(spark, texts + obfuscated + benign)
    scored_rows = sort_by_doc_id(importance.resample(docs, labels, k=1000).verdicts())
    expected = [doc_id % 6 > 0 for doc_id in range(120)] + [False] * 2 + [True] * 3
    assert [row.kept for row in scored_rows] == expected
    assert [row.toxic_probability < 0.5 for row in scored_rows] == expected


@pytest.mark.parametrize("toxic", [[0], range(1, 40), range(40)])
def test_keeps_all_documents_when_no_words_predict_toxicity(spark, toxic):
    docs = documents(spark, [random_text(doc_id, 50) for doc_id in range(40)])
    labels = table(
        spark,
        [(doc_id, 1, int(doc_id in toxic)) for doc_id in range(40)],
        LABELS_SCHEMA,
    )
    assert all(
        row.kept for row in importance.resample(docs, labels).verdicts().collect()
    )


def test_best_threshold_falls_between_classes():
    assert (
        importance.find_best_threshold(
            np.array([4.0, 5, 6, -9]), np.array([-3.0, 0, 2])
        )
        == 3
    )


def test_empty_input(spark):
    selection = importance.resample(
        documents(spark, []), table(spark, [(1, 1, 0)], LABELS_SCHEMA)
    )
    assert selection.verdicts().collect() == []


def test_accuracy_on_holdout_labels(spark, data_sets):
    corpus = Corpus(spark, data_sets["large"])
    labels = corpus.labels()
    scored_df = importance.resample(
        corpus.documents(), labels.filter("doc_id % 3 > 0")
    ).verdicts()
    holdout_df = scored_df.join(labels.filter("doc_id % 3 = 0 AND toxic = 0"), "doc_id")
    keep_rate_by_quality = dict(
        holdout_df.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rate_by_quality[1] > 0.99
    assert keep_rate_by_quality[0] < 0.03
    toxic_df = scored_df.join(
        labels.filter("doc_id % 3 = 0 AND toxic = 1 AND quality = 1"), "doc_id"
    )
    assert toxic_df.selectExpr("avg(int(kept))").first()[0] < 0.05

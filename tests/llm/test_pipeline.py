"""Test the corpus pipeline on synthetic documents with one targeted case per stage."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from oddsmill.session import write_out
from tests.llm.texts import sort_by_doc_id, random_text, table, with_colliding_columns

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def write_corpus(spark, data_dir, docs, labels, benchmark_items) -> str:
    docs.write.parquet(f"{data_dir}/documents.parquet")
    table(spark, labels, LABELS_SCHEMA).write.parquet(f"{data_dir}/labels.parquet")
    table(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_its_target_case(spark, tmp_path):
    def make_text(seed, num_words=150):
        return random_text(seed, num_words, 40)

    clean = {doc_id: make_text(doc_id) for doc_id in range(150)} | {
        None: make_text("long", 50_000)
    }
    spam = {
        doc_id: make_text(doc_id).replace(" ", "$$$ ") for doc_id in range(200, 240)
    }
    # "zork" and "blarg" are made-up placeholders for insults.
    toxic = {doc_id: f"Zork, {make_text(doc_id)} blarg!" for doc_id in range(260, 280)}
    blank = {250: None, 251: ""}
    with_footer = {
        doc_id: f"{clean[doc_id]}\n{make_text('footer', 60)}" for doc_id in range(10)
    }
    clean[0] = with_footer[0]
    frequent_copies = dict.fromkeys(range(500, 512), clean[40])
    near_duplicates = {300: clean[20], 301: f"{clean[20]} w1 w2"}
    contaminated = {
        400: f"{make_text(400)} {make_text('question', 20)} {make_text(401)}"
    }
    injected = (
        spam
        | toxic
        | blank
        | with_footer
        | frequent_copies
        | near_duplicates
        | contaminated
    )
    texts = [*(clean | injected).items(), (30, clean[30])]
    rng = random.Random(1)
    rows = [
        (n, t, None, rng.choice(["a", "b", None]), t and len(t) or 0) for n, t in texts
    ]
    labels = [(n, 1, 0) for n in range(0, 150, 2)] + [
        (n, 0, 0) for n in range(200, 220)
    ]
    labels += [(n, 1, 1) for n in range(260, 270)]
    docs = with_colliding_columns(table(spark, rows, DOCS_SCHEMA))
    data_dir = write_corpus(
        spark, tmp_path, docs, labels, [(1, make_text("question", 20))]
    )

    outputs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(write_out(stage(spark, outputs[-1], data_dir)))
    assert all(output.dtypes == docs.dtypes for output in outputs[:-1])
    *rows_by_stage, mixed_rows = (output.collect() for output in outputs[1:])
    assert [{row.doc_id: row.text for row in rows} for rows in rows_by_stage] == [
        clean | with_footer | frequent_copies | near_duplicates | contaminated,
        clean | near_duplicates | contaminated,
        clean | contaminated,
        clean,
    ]
    assert len(rows_by_stage[-1]) == len(clean)
    assert all(
        (row.n_chars, row.kept) == (len(row.text), "kept")
        for row in [*rows_by_stage[-1], *mixed_rows]
    )
    total_words = sum(len(text.split()) for text in clean.values())
    assert sum(len(row.text.split()) for row in mixed_rows) == pytest.approx(
        1.5 * total_words, rel=0.002
    )


@pytest.mark.parametrize(
    ("name", "staying"),
    [
        ("quality_classifier", [3, 3, 4, None]),
        ("line_dedup", [1, 2, 3, 3, 4, None]),
        ("near_dedup", [1, 2, 3, None]),
        ("decontamination", [1, 2, 3, 3, 4, None]),
        ("source_mix", [3, 3, 4, 4, None]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name, staying):
    rows = [(1, None, None, None, None), (2, "", "en", "a", 0)]
    rows += [(doc_id, "tie", None, "a", None) for doc_id in (3, 3, 4)]
    rows.append((None, random_text("long", 100_000), "en", None, 1))
    docs = with_colliding_columns(table(spark, rows, DOCS_SCHEMA))
    data_dir = write_corpus(
        spark, tmp_path, docs, [(3, None, None)], [(None, None), (1, "")]
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
    ids = [row.doc_id for row in sort_by_doc_id(result)]
    assert ids[: ids.index(None) + 1] == staying
    assert result.columns[: len(docs.columns)] == docs.columns


def test_empty_tables(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, table(spark, [], DOCS_SCHEMA), [], [])
    assert corpus_pipeline.run(spark, data_dir).collect() == []

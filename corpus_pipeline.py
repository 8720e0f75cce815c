"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUTPUT

Each stage reads the previous stage's full output and checkpoints its result to shared storage, so
losing an executor recomputes at most part of one stage. All stages but the last preserve the input
columns, regardless of their names. Empty input produces empty output, and texts are never
truncated on read.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmill.llm.corpus import Corpus
from oddsmill.llm.decontamination import decontaminate
from oddsmill.llm.frames import pack_columns, unpack_columns
from oddsmill.llm.importance import resample
from oddsmill.llm.line_dedup import drop_common_lines
from oddsmill.llm.mixing import assign_cyclic_weights, plan_mix
from oddsmill.llm.near_dedup import drop_near_duplicates
from oddsmill.llm.words import NON_WHITESPACE_PATTERN
from oddsmill.session import build_session, write_out


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling, targeting the good examples in ``labels``.

    Junk and toxic texts are dropped, as are null texts and texts with no words. Duplicate rows are
    kept or dropped together.
    """
    selection = resample(docs, Corpus(spark, sf_dir).labels())
    selected_docs = selection.apply(pack_columns(docs, "doc_id", "text")).filter("kept")
    return unpack_columns(selected_docs, docs, "doc_id", "text")


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by ten or more rows from all but the first document containing them.

    This preserves one copy of a heavily duplicated text. Documents that lose all their words are
    dropped; those that had none, including null texts, pass through unchanged. Duplicate rows each
    count towards the threshold and are kept or dropped together.
    """
    stripped = drop_common_lines(
        pack_columns(docs, "doc_id", "text"), min_documents=10, spare_first=True
    )
    retained_docs = stripped.filter(
        (F.col("n_dropped") == 0) | F.col("text").rlike(NON_WHITESPACE_PATTERN)
    )
    return _refresh_char_count(unpack_columns(retained_docs, docs, "doc_id", "text"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% similarity on five-word shingles).

    Duplicate rows collapse to one. Rows with no words or no id are not clustered and are kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every document that contains a passage from the ``benchmark`` table.

    The text around a leaked question often answers it, so removing only the passage is not enough.
    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    flagged_docs = decontaminate(
        pack_columns(docs, "text"), Corpus(spark, sf_dir).benchmark(), max_hit_share=0
    )
    return unpack_columns(flagged_docs.filter("kept"), docs, "text")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources to a 150% word budget, with cyclic weights 3, 1, 2 and at most two epochs.

    Each row is one occurrence of a document, or of the slice assigned to a block, with its
    ``shard``, ``seat``, ``epoch``, ``first_word`` and word count (``taken``). A null source is a
    separate source, texts with no words are never sampled, and duplicate rows count once.
    """
    mix = plan_mix(
        docs, assign_cyclic_weights(docs, (3, 1, 2)), budget=1.5, max_epochs=2
    )
    return _refresh_char_count(mix.texts(docs))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_common_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the checkpointed mix."""
    docs = Corpus(spark, sf_dir).documents()
    for _, stage in STAGES:
        docs = write_out(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the mix, as Parquet")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)

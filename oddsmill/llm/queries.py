"""Predefined reports over a corpus directory, each with one row per document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmill.llm.corpus import Corpus
from oddsmill.llm.decontamination import decontaminate
from oddsmill.llm.frames import text_or_empty
from oddsmill.llm.importance import resample
from oddsmill.llm.language_model import train_language_model
from oddsmill.llm.licenses import train_license_model
from oddsmill.llm.line_dedup import drop_common_lines
from oddsmill.llm.mixing import assign_cyclic_weights, plan_mix
from oddsmill.llm.near_dedup import find_near_duplicate_groups
from oddsmill.llm.repetition import evaluate_repetition
from oddsmill.llm.secret_scan import BASE_RULES, BlobScanLog
from oddsmill.llm.words import NON_WHITESPACE_PATTERN
from oddsmill.session import new_scratch_path


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by ten or more documents; report line counts and the result's hash."""
    cleaned = drop_common_lines(Corpus(spark, data_dir).documents(), min_documents=10)
    digest = F.sha2(text_or_empty(), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licence family and how many of its notices match a template."""
    docs = Corpus(spark, data_dir).documents()
    confirmed_notices = F.filter("notices", lambda notice: notice.confirmed)
    return (
        train_license_model(docs)
        .scan(docs)
        .select(
            "doc_id",
            "license",
            "probability",
            F.array_join("families", ",").alias("families"),
            "n_paragraphs",
            F.size("notices").cast("long").alias("n_predicted"),
            F.size(confirmed_notices).cast("long").alias("n_confirmed"),
            F.array_max("notices.resemblance").alias("resemblance"),
        )
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest for the three base rules."""
    scanned = BlobScanLog(spark, new_scratch_path(spark)).scan(
        Corpus(spark, data_dir).documents()
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(spans, ",")

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
        "blob_id",
    )


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report importance weights against clean, high-quality examples, and resampling decisions."""
    corpus = Corpus(spark, data_dir)
    return resample(corpus.documents(), corpus.labels()).verdicts()


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that are too short or too repetitive, and report the underlying metrics."""
    evaluated = evaluate_repetition(Corpus(spark, data_dir).documents(), min_words=5)
    non_blank_lines = F.filter(
        F.split(text_or_empty(), "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN)
    )
    base_failed = F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    return evaluated.withColumn("lines", non_blank_lines).select(
        "doc_id",
        "n_words",
        "word_chars",
        F.regexp_count(text_or_empty(), F.lit("[#*$%&|<>]"))
        .cast("long")
        .alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines")))
        .cast("long")
        .alias("n_dup_lines"),
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & F.col("kept")).alias("kept"),
        "n_repeats",
        "longest_repeat",
        "covered",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log10 probability, holding out a seventh of them from training."""
    docs = Corpus(spark, data_dir).documents()
    is_held_out = F.expr("crc32(string(doc_id)) % 7 <=> 2")
    model = train_language_model(docs.filter(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report near-duplicate groups at 85% Jaccard similarity of three-word shingles."""
    return find_near_duplicate_groups(
        Corpus(spark, data_dir).documents(), shingle_words=3, percent=85
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a word 10-gram, or an entire shorter item, with the benchmark."""
    corpus = Corpus(spark, data_dir)
    return decontaminate(corpus.documents(), corpus.benchmark(), min_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("spans").cast("long").alias("n_spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words used per document in a mix of 150% of the corpus, capped at two epochs."""
    docs = Corpus(spark, data_dir).documents()
    return plan_mix(
        docs, assign_cyclic_weights(docs, (3, 1, 2)), budget=1.5, max_epochs=2
    ).usage()

"""Near-duplicate detection using locality-sensitive hashing (LSH) on min-max hash signatures.

1. Documents with identical shingle sets are deduplicated, keeping the lowest ``doc_id``.
2. Documents whose signatures match in a band share a *bucket*. Each is compared only with the
   bucket's leader (lowest ``doc_id``) on full shingle sets, linking any group in linear time.
3. If a bucket's other documents still span multiple components, an exact search resolves them.

This covers every candidate pair without capping bucket sizes or enumerating all pairs.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmill.llm.frames import (
    annotate,
    deduplicate_by_doc_id,
    pack_columns,
    unpack_columns,
)
from oddsmill.llm.linking import (
    BLOCK_SHINGLES,
    find_connected_components,
    find_cross_component_edges,
    meets_jaccard_threshold,
)
from oddsmill.llm.minmax import ShingleSets, compute_required_bands
from oddsmill.operators.joins import sort_merge_join, semi_join, missing_from, skew_join
from oddsmill.session import write_out


def _compute_signatures(
    width: int, bands: int, seed: int, texts: pa.Array
) -> dict[str, object]:
    shingle_sets = ShingleSets.of(texts, width)
    band_keys = shingle_sets.band_keys(bands, seed)
    return {
        "n_shingles": np.diff(shingle_sets.bounds),
        "digest": shingle_sets.digests(),
        "buckets": band_keys,
    }


def _compute_shingles(width: int, texts: pa.Array) -> dict[str, object]:
    shingle_sets = ShingleSets.of(texts, width)
    return {"size": np.diff(shingle_sets.bounds), "shingles": shingle_sets.as_lists()}


def _find_bucket_candidates(unique_docs: DataFrame) -> DataFrame:
    """Pair each ``doc_id`` with its ``bucket``'s lowest id (``leader``), excluding self-pairs."""
    doc_buckets = unique_docs.select("doc_id", F.explode("buckets").alias("bucket"))
    leaders = doc_buckets.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("n")
    )
    collisions = skew_join(
        doc_buckets, leaders.filter("n > 1").drop("n"), ["bucket"], "inner"
    )
    return collisions.filter("doc_id != leader")


def _verify_candidate_edges(
    candidates: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    leaders = shingle_sets.selectExpr(
        "doc_id AS leader", "size AS leader_size", "shingles AS theirs"
    )
    pairs = sort_merge_join(
        candidates.select("doc_id", "leader").distinct(), shingle_sets, ["doc_id"]
    )
    intersection_size = F.size(F.array_intersect("shingles", "theirs")).cast("long")
    is_similar = meets_jaccard_threshold(
        F.col("common"), F.col("size"), F.col("leader_size"), percent
    )
    return (
        skew_join(pairs, leaders, ["leader"], "inner")
        .withColumn("common", F.explode(F.array(intersection_size)))
        .filter(is_similar)
        .selectExpr("leader AS low", "doc_id AS high")
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = skew_join(
        df, components.withColumnRenamed("node", "doc_id"), ["doc_id"], "left"
    )
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


def _find_unresolved_candidates(
    candidates: DataFrame, components: DataFrame
) -> DataFrame:
    """Return ``doc_id`` and ``component`` for candidates in buckets with multiple components."""
    labeled = _with_component(candidates, components)
    buckets = labeled.groupBy("bucket").agg(
        F.expr("min(component) != max(component) AS is_mixed")
    )
    unresolved = skew_join(labeled, buckets.filter("is_mixed"), ["bucket"], "left_semi")
    return unresolved.select("doc_id", "component").distinct()


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    miss_rate: float = 1e-6,
    seed: int = 0,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Group documents transitively connected by a Jaccard similarity of at least ``percent``.

    Returns, for each row, ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in its group)
    and ``kept`` (whether it has that id). Every edge is verified on the full sets of 64-bit shingle
    hashes. The number of bands is chosen so that a pair exactly at the threshold is missed with a
    probability of about ``miss_rate``; more similar pairs are missed far less often.

    Null texts and texts without words are never matched. Rows with a null ``doc_id`` are never
    matched either, and are kept. Rows that share an id are treated as one document, which can match
    on any of their texts. Long texts are not truncated, empty input gives empty output, and other
    columns are not read.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError("shingle_words must be at least 1 and percent from 1 to 100.")
    texts = docs.selectExpr("bigint(doc_id)", "text")
    signature_fn = functools.partial(
        _compute_signatures,
        shingle_words,
        compute_required_bands(percent / 100, miss_rate),
        seed,
    )
    signatures = annotate(
        texts, signature_fn, "n_shingles long, digest binary, buckets array<long>"
    )
    signatures = write_out(signatures.drop("text"))

    valid_docs = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    dedup_aggs = F.min("doc_id").alias("doc_id"), F.any_value("buckets").alias(
        "buckets"
    )
    unique_docs = write_out(
        valid_docs.groupBy("digest").agg(*dedup_aggs, F.count("*").alias("copies"))
    )
    duplicate_digests = unique_docs.filter("copies > 1").selectExpr(
        "digest", "doc_id AS low"
    )
    exact_edges = skew_join(
        valid_docs.selectExpr("digest", "doc_id AS high"),
        duplicate_digests,
        ["digest"],
        "inner",
    )

    candidates = write_out(_find_bucket_candidates(unique_docs))
    candidate_ids = candidates.selectExpr("explode(array(doc_id, leader)) AS doc_id")
    shingle_fn = functools.partial(_compute_shingles, shingle_words)
    shingle_sets = annotate(
        semi_join(texts, candidate_ids, ["doc_id"]),
        shingle_fn,
        "size long, shingles array<long>",
    )
    shingle_sets = write_out(
        shingle_sets.drop("text").withColumn("set_no", F.monotonically_increasing_id())
    )
    initial_components = find_connected_components(
        _verify_candidate_edges(candidates, shingle_sets, percent)
    )

    unresolved = sort_merge_join(
        shingle_sets,
        write_out(_find_unresolved_candidates(candidates, initial_components)),
        ["doc_id"],
    )
    edges = (
        find_cross_component_edges(unresolved, percent, block_shingles)
        .unionByName(initial_components.selectExpr("component AS low", "node AS high"))
        .unionByName(exact_edges.select("low", "high"))
    )
    components = find_connected_components(edges)
    return _with_component(
        signatures.select("doc_id", "n_shingles"), components
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "doc_id <=> component AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    Among rows with the same ``doc_id`` and ``text``, an arbitrary one is kept.
    """
    duplicates = find_near_duplicate_groups(docs, shingle_words, percent).filter(
        "NOT kept"
    )
    packed_docs = deduplicate_by_doc_id(pack_columns(docs, "doc_id", "text"), "text")
    return unpack_columns(
        missing_from(packed_docs, duplicates, ["doc_id"]), docs, "doc_id", "text"
    )

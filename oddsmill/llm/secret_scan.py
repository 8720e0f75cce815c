"""Incremental secret scanning, with a content-addressed scan log to avoid rescanning blobs.

Each file version is identified by the SHA-256 of its text. The log records which rule versions
have scanned each blob and where they matched. It stores only offsets, never the secrets.
"""

from __future__ import annotations

import dataclasses
import functools
import hashlib
import re
from collections.abc import Sequence
from contextlib import AbstractContextManager
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmill.llm.buckets import bucketed_table, get_default_bucket_count
from oddsmill.llm.frames import annotate, text_or_empty
from oddsmill.llm.words import to_utf8_bytes
from oddsmill.operators.joins import (
    sort_merge_join,
    lookup_join,
    materialize_with_size,
    skew_join,
)
from oddsmill.session import write_out
from oddsmill.sources import files

_SCAN_RESULT_SCHEMA = (
    "rules array<string>, matches array<struct<rule: string, start: long, end: long>>"
)


class SecretRule(NamedTuple):
    """A regex rule that detects one kind of secret.

    Reports capture ``group`` of each non-overlapping match of ``pattern`` if the group has at least
    ``min_length`` characters. With ``whole_match``, the finding spans the entire match instead.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """A hash of the matching settings, so that changing them rescans all blobs with the rule."""
        scope_prefix = "whole " if self.whole_match else ""
        definition = f"{scope_prefix}{self.group} {self.min_length} {self.pattern}"
        return hashlib.sha256(definition.encode()).hexdigest()[:12]

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the code point ranges of the secrets in ``text``."""
        return [
            match.span(0 if self.whole_match else self.group)
            for match in re.finditer(self.pattern, text, re.ASCII)
            if match.end(self.group) - match.start(self.group) >= self.min_length
        ]


# Assignments to sensitive variable names, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
        whole_match=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Well-known credential formats that can be detected without an adjacent variable name.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:\s+[A-Za-z0-9+/=]{16,})*"
        r"(?:[\sA-Za-z0-9+/=]{0,40}-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s/@]+)@", group=1, min_length=3),
    SecretRule("bearer", r"Bearer ([\w.~+/-]{20,}=*)", group=1),
    SecretRule("github_token", r"gh[opsru]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google_key", r"AIza[\w-]{35}"),
)


def _scan_texts(
    rules: Sequence[SecretRule], texts: pa.Array, done: pa.Array
) -> dict[str, list]:
    rules_by_version = {rule.version: rule for rule in rules}
    applied_versions, matches = [], []
    for data, done_versions in zip(to_utf8_bytes(texts), done.to_pylist(), strict=True):
        text = data.decode(errors="replace")
        pending_versions = [
            version
            for version in rules_by_version
            if version not in (done_versions or ())
        ]
        applied_versions.append(pending_versions)
        matches.append(
            [
                (version, *span)
                for version in pending_versions
                for span in rules_by_version[version].spans(text)
            ]
        )
    return {"rules": applied_versions, "matches": matches}


@dataclasses.dataclass(frozen=True)
class BlobScanLog:
    """An append-only Parquet log with one row per blob per scan.

    The log is bucketed by ``blob_id``, so looking up scanned blobs never shuffles existing entries.
    The bucket count is fixed on first use to the session's number of shuffle partitions. Rows are
    self-contained and duplicates are harmless, so an interrupted scan can safely be rerun.
    """

    spark: SparkSession
    folder: str
    rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES

    def entries(self) -> DataFrame:
        """Read the log: ``blob_id``, the versions of the applied ``rules``, and ``matches``."""
        with self._table() as table:
            return self.spark.table(table)

    def unseen(self, blobs: DataFrame) -> DataFrame:
        """Return the blobs not yet scanned by every rule. Expects one row per ``blob_id``.

        ``done`` lists the rule versions that have scanned the blob; it is null for a new blob.
        """
        required_versions = F.lit([rule.version for rule in self.rules])
        scan_history = (
            self.entries()
            .groupBy("blob_id")
            .agg(_collect_array_union("rules").alias("done"))
        )
        joined = sort_merge_join(
            blobs.repartition(self._buckets(), "blob_id"),
            scan_history,
            ["blob_id"],
            "left",
        )
        return joined.filter(
            F.isnull("done") | (F.size(F.array_except(required_versions, "done")) > 0)
        )

    def scan(
        self, file_versions: DataFrame, keys: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Scan ``text`` incrementally and return the findings for every row.

        ``keys`` identify a file version, such as a path and a commit. The result has the keys,
        ``blob_id`` and ``findings`` (``kind``, with ``start`` and ``end`` in code points), sorted
        by start and then by rule order. Findings from different rules may overlap; findings from
        rules that are no longer configured are excluded.

        Null text is treated as an empty blob, and long texts are not truncated. Every input row is
        returned, including duplicates and rows with null keys. Empty input gives empty output.
        Other columns are not read.
        """
        blob_id = F.unhex(F.sha2(text_or_empty(), 256)).alias("blob_id")
        hashed_files = file_versions.select(
            F.struct(*keys).alias("path"), "text", blob_id
        )
        hashed_files = hashed_files.withColumn("carrier", F.xxhash64("path", "blob_id"))
        paths = write_out(hashed_files.drop("text"))
        self._scan_unseen(hashed_files, paths)
        with_findings = skew_join(paths, self._findings(), ["blob_id"], "left")
        return with_findings.select(
            "path.*",
            F.lower(F.hex("blob_id")).alias("blob_id"),
            F.coalesce("findings", F.array()).alias("findings"),
        )

    def _buckets(self) -> int:
        folders = files.glob(self.spark, f"{self.folder}/buckets-*")
        return (
            int(folders[0].rpartition("-")[2])
            if folders
            else get_default_bucket_count(self.spark)
        )

    def _table(self) -> AbstractContextManager[str]:
        num_buckets = self._buckets()
        folder = f"{self.folder}/buckets-{num_buckets}"
        files.make_dirs(self.spark, folder)
        return bucketed_table(
            self.spark,
            folder,
            f"blob_id binary, {_SCAN_RESULT_SCHEMA}",
            "blob_id",
            num_buckets,
        )

    def _scan_unseen(self, hashed_files: DataFrame, paths: DataFrame) -> None:
        """Scan pending blobs and append the results to the log.

        A representative row per blob is chosen using ids alone, so only those texts are fetched.
        """
        blobs = paths.groupBy("blob_id").agg(F.min("carrier").alias("carrier"))
        pending = materialize_with_size(self.unseen(blobs).select("carrier", "done"))
        if pending.size:
            texts = lookup_join(hashed_files.drop("path"), pending, ["carrier"])
            scanned = annotate(
                texts,
                functools.partial(_scan_texts, self.rules),
                _SCAN_RESULT_SCHEMA,
                F.col("done"),
            )
            new_entries = scanned.select("blob_id", "rules", "matches")
            with self._table() as table:
                new_entries.repartition(self._buckets(), "blob_id").write.insertInto(
                    table
                )

    def _findings(self) -> DataFrame:
        rule_versions = F.lit([rule.version for rule in self.rules])
        rule_kinds = F.lit([rule.kind for rule in self.rules])

        def to_ranked_match(match: Column) -> Column:
            rank = F.array_position(rule_versions, match.rule).cast("int")
            return F.struct(
                match.start.alias("start"), rank.alias("rank"), match.end.alias("end")
            )

        def to_finding(match: Column) -> Column:
            kind = F.element_at(rule_kinds, match.rank)
            return F.struct(
                kind.alias("kind"), match.start.alias("start"), match.end.alias("end")
            )

        active_matches = F.filter(
            F.transform(_collect_array_union("matches"), to_ranked_match),
            lambda match: match.rank > 0,
        )
        return (
            self.entries()
            .filter(F.size("matches") > 0)
            .groupBy("blob_id")
            .agg(
                F.transform(F.sort_array(active_matches), to_finding).alias("findings")
            )
        )


def _collect_array_union(array_col: str) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(array_col)))

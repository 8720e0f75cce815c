"""Audit formatted chats by parsing them back and hashing the text a trainer would read.

SHA-256 cannot be computed in parallel, so the parts of a long conversation are streamed in order
through one incremental hash and never need to be held in memory together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmill.llm.chat import HEADINGS_TEMPLATE, ChatTemplate

_DIGEST_COLUMNS = {"turns_sha256": "transcript", "loss_sha256": "learned"}


def _parse_parts(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return each part's counts, plus digests for single-part conversations or texts otherwise."""
    formatted = F.col("formatted")

    def serialize_turn(turn: Column) -> Column:
        return F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))

    def extract_span_text(span: Column) -> Column:
        start = (span.start + 1).cast("int")
        length = (span.end - span.start).cast("int")
        return template.unescape(formatted.substr(start, length))

    text_columns = {
        "transcript": F.array_join(F.transform("turns", serialize_turn), ""),
        "learned": F.array_join(F.transform("loss_spans", extract_span_text), ""),
    }
    parsed = parts.withColumn("turns", template.parse(formatted)).withColumns(
        text_columns
    )
    is_single_part = F.col("n_turns") == F.col("all_turns")
    return parsed.select(
        "conv_id",
        "position",
        "first_fault",
        "may_close",
        F.expr("position + n_turns = all_turns").alias("is_last"),
        F.size("turns").alias("turns_read"),
        F.length("learned").alias("loss_chars"),
        F.length(formatted).alias("formatted_chars"),
        *(
            F.when(is_single_part, F.sha2(text_col, 256)).alias(digest_col)
            for digest_col, text_col in _DIGEST_COLUMNS.items()
        ),
        *(
            F.when(~is_single_part, F.col(text_col)).alias(text_col)
            for text_col in text_columns
        ),
    )


def _hash_sorted_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash sorted parts, set the digests on each conversation's last part and drop the texts."""
    hashers = {digest_col: hashlib.sha256() for digest_col in _DIGEST_COLUMNS}
    for batch in batches:
        positions = np.array(batch["position"])
        is_last = np.array(batch["is_last"])
        for digest_col, text_col in _DIGEST_COLUMNS.items():
            digests = batch[digest_col].to_pylist()
            texts = batch[text_col]
            for i in np.flatnonzero(texts.is_valid()):
                if positions[i] == 0:
                    hashers[digest_col] = hashlib.sha256()
                hashers[digest_col].update(texts[i].as_buffer())
                digests[i] = hashers[digest_col].hexdigest() if is_last[i] else None
            digest_array = pa.array(digests, batch[digest_col].type)
            batch = batch.set_column(
                batch.schema.get_field_index(digest_col), digest_col, digest_array
            )
        yield batch.drop_columns(list(_DIGEST_COLUMNS.values()))


def parse_formatted_chats(
    parts: DataFrame, template: ChatTemplate = HEADINGS_TEMPLATE
) -> DataFrame:
    """Parse the output of :func:`oddsmill.llm.chat.format_chats` into one row per conversation.

    ``turns_sha256`` covers each turn's role and text, each followed by a line feed. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text in the loss mask. Single-part conversations are
    hashed before the shuffle, so only the text of multi-part ones is shuffled, and memory use does
    not grow with their length. Rows with a null ``conv_id`` form one conversation, and empty input
    gives empty output.
    """
    parsed = _parse_parts(parts, template)
    hashed = (
        parsed.repartition("conv_id")
        .sortWithinPartitions("conv_id", "position")
        .mapInArrow(_hash_sorted_parts, parsed.drop(*_DIGEST_COLUMNS.values()).schema)
    )
    return hashed.groupBy("conv_id").agg(
        F.sum("turns_read").alias("n_turns"),
        F.max("turns_sha256").alias("turns_sha256"),
        F.sum("loss_chars").alias("loss_chars"),
        F.max("loss_sha256").alias("loss_sha256"),
        F.sum("formatted_chars").alias("formatted_chars"),
        (F.isnull(F.min("first_fault")) & F.max_by("may_close", "position")).alias(
            "valid"
        ),
        F.min("first_fault").alias("first_fault"),
    )

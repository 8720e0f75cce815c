"""Synthetic documents and helpers for the corpus tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that the operators use for their output and intermediate columns.
COLLIDING_COLUMNS = (
    "kept Size rest row_no lines dropped n_lines digest matches draw batch text_hash bucket "
    "log_weight license findings count block shard component _hash _salt noted_doc_id a.b"
).split()


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, enumerate(texts), "doc_id long, text string")


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``COLLIDING_COLUMNS``, using its name as its value."""
    return df.select("*", *(F.lit(name).alias(name) for name in COLLIDING_COLUMNS))


def sort_by_doc_id(df: DataFrame) -> list:
    """Collect the rows and sort them by ``doc_id``, nulls last."""
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))


def random_text(seed: object, num_words: int, vocab_size: int = 10**6) -> str:
    """Generate space-separated random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def ascii_lower(text: str | None) -> str:
    """Lowercase only the ASCII letters A-Z."""
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")

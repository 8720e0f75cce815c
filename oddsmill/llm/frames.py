"""Helpers for adding result columns to document DataFrames with arbitrary schemas.

A result column overwrites an input column of the same name. Other columns pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from oddsmill.llm.words import slice_by_byte_size
from oddsmill.operators.joins import lookup_join, materialize_with_size

SLICE_BYTES = 512 * 1024
"""Bytes of text a task processes at a time, chosen so that its arrays fit in the CPU cache."""

SPANS_SCHEMA = "array<struct<start: long, end: long>>"
"""Zero-based, end-exclusive ranges of code points."""


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def columns_except(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the quoted names of all columns not in ``names``. Case-insensitive, like Spark."""
    excluded = {name.lower() for name in names}
    return [
        _quote_identifier(name) for name in df.columns if name.lower() not in excluded
    ]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def with_struct_fields(
    df: DataFrame, struct_col: Column, names: Sequence[str]
) -> DataFrame:
    """Expand an expensive struct into columns, evaluating it once even if a filter on it follows."""
    return df.select(
        *columns_except(df, names), F.inline(F.array(struct_col)).alias(*names)
    )


def annotate(
    docs_df: DataFrame,
    annotate_fn: Callable[..., Mapping[str, object]],
    schema: str,
    *extra_cols: Column,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the ``schema`` columns computed by ``annotate_fn(texts, *extra_cols)``, without a shuffle.

    The function receives Arrow arrays holding about ``slice_bytes`` of complete texts and returns
    one array per output column. Only its input columns are transferred out of the JVM.
    """
    result_schema = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(result_schema))

    def annotate_batch(*columns: pa.Array) -> pa.Array:
        results = []
        for row_slice in slice_by_byte_size(columns[0], slice_bytes):
            outputs = annotate_fn(*(column[row_slice] for column in columns))
            arrays = [
                pa.array(outputs[field.name], field.type) for field in arrow_fields
            ]
            results.append(pa.StructArray.from_arrays(arrays, fields=arrow_fields))
        return pa.concat_arrays(results)

    result_col = F.arrow_udf(annotate_batch, result_schema)(
        F.col("text").cast("string"), *extra_cols
    )
    return with_struct_fields(docs_df, result_col, result_schema.names)


def pack_columns(docs_df: DataFrame, *names: str) -> DataFrame:
    """Select ``names`` and nest all other columns in a ``rest`` struct to avoid name collisions."""
    return docs_df.select(
        *names, F.struct(*columns_except(docs_df, names)).alias("rest")
    )


def unpack_columns(packed_df: DataFrame, docs_df: DataFrame, *names: str) -> DataFrame:
    """Restore the column order of ``docs_df`` and append new columns.

    Columns in ``names`` come from the top level of ``packed_df``, and all others from ``rest``.
    """
    top_level = {name.lower(): name for name in names}
    columns = [
        top_level.pop(name.lower(), None) or f"rest.{_quote_identifier(name)}"
        for name in docs_df.columns
    ]
    return packed_df.select(*columns, *top_level.values())


def join_annotations(
    docs_df: DataFrame, annotations_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join narrow ``annotations_df`` to wide ``docs_df``, which is shuffled once and never sorted.

    Join keys are compared with null-safe equality.
    """
    key_aliases = {name: f"noted_{name}" for name in keys}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    annotations_df = annotations_df.withColumnsRenamed(key_aliases).hint("shuffle_hash")
    return docs_df.join(annotations_df, join_conditions, how).drop(
        *key_aliases.values()
    )


def deduplicate_by_doc_id(packed_df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate on ``doc_id`` and any extra ``keys``, shuffling only rows with duplicate IDs."""
    duplicate_ids = materialize_with_size(
        packed_df.groupBy("doc_id").count().where("count > 1").select("doc_id")
    )
    if duplicate_ids.size == 0:
        return packed_df
    unique_df = lookup_join(packed_df, duplicate_ids, ["doc_id"], "left_anti")
    duplicates_df = lookup_join(packed_df, duplicate_ids, ["doc_id"], "left_semi")
    return unique_df.unionByName(duplicates_df.dropDuplicates(["doc_id", *keys]))


def take_bounded_sample(df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows with the lowest ``draw``, a seeded hash in [0, 1).

    Only about twice that many rows pass the scan filter, regardless of the number of partitions.
    """
    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *df.columns), 11) / 2**53
    )
    candidates_df = df.withColumn("draw", uniform_hash).where(
        F.col("draw") < 2 * max_rows / max(df.count(), 1)
    )
    return candidates_df.distinct().orderBy("draw").limit(max_rows)

"""Strict JSON parsing in a single pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def with_parsed_json(df: DataFrame, schema_ddl: str) -> DataFrame:
    """Parse the ``body`` column into a ``doc`` struct with the fields in ``schema_ddl``.

    ``doc`` is null unless the body is exactly one complete JSON object. ``from_json`` alone stops
    at the end of the first object, so it would accept two concatenated messages or the trailing
    fragment of a split one. The body is therefore parsed as the first element of an array that
    must end with a sentinel. The sentinel is a hash of the body, so the body cannot spoof it.

    ``from_json`` is wrapped in a generator because Catalyst inlines a plain projection into every
    downstream filter, which would parse each body several times.
    """
    sentinel = F.xxhash64("body").cast("string")
    wrapped_json = F.concat(
        F.lit('{"items":['), "body", F.lit(',{"_end":"'), sentinel, F.lit('"}]}')
    )
    schema = f"items array<struct<{schema_ddl}, _end string>>, corrupt string"
    parsed = df.withColumn(
        "doc",
        F.explode(F.array(F.from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS))),
    )
    items = F.col("doc.items")
    is_valid = (
        F.col("doc.corrupt").isNull()
        & (F.array_size(items) == 2)
        & (F.get(items, 1)["_end"] == sentinel)
    )
    return parsed.withColumn("doc", F.when(is_valid, F.get(items, 0)))

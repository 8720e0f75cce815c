"""Row-level validation rules for the odds history, and the jobs that apply them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmill.functions.times import is_epoch
from oddsmill.schemas import PRICE_COLUMNS
from oddsmill.session import run_concurrently
from oddsmill.sources.tables import Table

# A market id is "1." followed by digits.
MARKET_ID_PATTERN = r"\A1\.[0-9]+\z"


def has_required_null(history: DataFrame) -> Column:
    """Check for a null in any required column. Prices are nullable: null means "not sent"."""
    required_columns = (name for name in history.columns if name not in PRICE_COLUMNS)
    return F.expr(" OR ".join(f"`{name}` IS NULL" for name in required_columns))


def has_bad_market_id() -> Column:
    """Check whether a row's market id is null or malformed."""
    return ~F.coalesce(F.col("market_id").rlike(MARKET_ID_PATTERN), F.lit(False))


def has_bad_epoch(name: str, until: int | None = None) -> Column:
    """Check whether column ``name`` has a non-null value outside the valid epoch range."""
    return F.col(name).isNotNull() & ~is_epoch(F.col(name), until)


def profile_nulls(history: DataFrame) -> DataFrame:
    """Return each column's null count and not-null check result, computed in a single pass."""
    stack_args = ", ".join(
        f"'{name}', count(*) - count(`{name}`), count(*), {name not in PRICE_COLUMNS}"
        for name in history.columns
    )
    profile = history.selectExpr(f"stack({len(history.columns)}, {stack_args})").toDF(
        "column_name", "null_rows", "total_rows", "required"
    )
    return profile.withColumn("passed", ~F.col("required") | (F.col("null_rows") == 0))


def quarantine_invalid_rows(
    history: DataFrame, valid_table: Table, quarantine_table: Table
) -> None:
    """Overwrite ``valid_table`` with valid rows and ``quarantine_table`` with the rest.

    Each row includes a flag column for every validation rule.
    """
    bad_tick_time, bad_load_time, bad_start_time = map(
        has_bad_epoch, ("timestamp", "as_of", "opendate")
    )
    violation_flags = {
        "has_null": has_required_null(history),
        "bad_market_id": has_bad_market_id(),
        "bad_epoch": bad_tick_time | bad_load_time | bad_start_time,
    }
    flagged = history.withColumns(violation_flags)
    is_invalid = F.expr(" OR ".join(violation_flags))
    run_concurrently(
        history.sparkSession,
        lambda: valid_table.replace(flagged.filter(~is_invalid)),
        lambda: quarantine_table.replace(flagged.filter(is_invalid)),
    )

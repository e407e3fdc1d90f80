"""Joins against small lookup tables.

Lookups (groups, reclass rules, densities, rates) are fixed-size tables.
They are broadcast only after a bounded row count proves them small; a
lookup that has grown past the bound is joined by shuffle instead, so the
plan never ships an unbounded table to every executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is broadcast.
MAX_BROADCAST_ROWS = 2_000_000

_checked: dict[tuple[str, int], bool] = {}


def is_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; scans at most max_rows + 1 rows."""
    key = (df.sparkSession.sparkContext.applicationId, df.semanticHash())
    if key not in _checked:
        _checked[key] = df.limit(max_rows + 1).count() <= max_rows
    return _checked[key]


def sized_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when its size is proven under the bound."""
    return F.broadcast(df) if is_small(df, max_rows) else df


def unique_lookup(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key.

    Lookup rows that repeat a key are copies of each other, so any one of
    them can stand for all; taking the smallest value keeps the choice
    deterministic if a delivery breaks that promise.
    """
    values = [c for c in df.columns if c not in keys]
    if not values:
        return df.dropDuplicates(keys)
    return df.groupBy(*keys).agg(*[F.min(c).alias(c) for c in values])


def lookup_join(df: DataFrame, lookup: DataFrame, on: Column, how: str = "left") -> DataFrame:
    """Left (or other) join of a large table with a size-checked lookup."""
    return df.join(sized_broadcast(lookup), on, how)

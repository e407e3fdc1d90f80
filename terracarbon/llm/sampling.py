"""Bounded, balanced training samples for the classifiers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def balanced_rows(rows: DataFrame, by: str, key: str, most: int) -> DataFrame:
    """About ``most`` rows at most, spread evenly over the values of ``by``.

    Rows are picked by a hash of ``key``, so the sample does not depend on
    partitioning.  Classes with fewer rows than their share come whole.  As the
    result is bounded by ``most`` and not by the table, it may be broadcast.
    """
    counts = {r[by]: r["n"] for r in rows.groupBy(by).agg(F.count("*").alias("n")).collect()}
    if not counts:
        return rows.limit(0)
    share = max(1, most // len(counts))
    rate = F.lit(0.0)
    for value, n in counts.items():
        rate = F.when(F.col(by).eqNullSafe(F.lit(value)), F.lit(min(1.0, share / n))).otherwise(rate)
    uniform = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1_000_003)) / F.lit(1_000_003.0)
    return rows.where(uniform < rate)


def balanced_sample(rows: DataFrame, by: str, key: str, most: int) -> pa.Table:
    """The rows of ``balanced_rows`` on the driver; they only ever train a model that is applied to every row."""
    return balanced_rows(rows, by, key, most).toArrow()


def even_order(n: int, seed: int = 7) -> np.ndarray:
    """A fixed shuffle of n positions."""
    return np.random.default_rng(seed).permutation(n)

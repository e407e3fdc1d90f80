"""Grouped summaries with total rows.

Total rows are ordinary rows labelled in the key column.  They are computed
from the (small) per-class result, not by a second pass over the pixels, so
a class-level adjustment made before the total (such as urban trees) is
part of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terracarbon.config import TOTAL
from terracarbon.functions.columns import exact_sum, strict_sum


def with_total_row(
    rows: DataFrame,
    key: str,
    by: Sequence[str] = (),
    count_cols: Sequence[str] = (),
    sum_cols: Sequence[str] = (),
    label: str = TOTAL,
    strict: bool = False,
) -> DataFrame:
    """``rows`` plus one row per ``by`` group whose ``key`` is ``label``.

    Count columns are summed as integers; value columns with exact,
    null-skipping sums, or, when ``strict``, sums that are null as soon as
    one class value is null.  Other columns are null on the total row.
    An empty group gets no total row.
    """
    summer = strict_sum if strict else exact_sum
    aggs: list[Column] = [F.sum(c).alias(c) for c in count_cols]
    aggs += [summer(c).alias(c) for c in sum_cols]
    # Without groups the aggregate of no rows is one row of nulls, which is no total.
    totals = rows.groupBy(*by).agg(*aggs, F.count(F.lit(1)).alias("_rows")).where("_rows > 0").drop("_rows")
    totals = totals.withColumn(key, F.lit(label))
    return rows.unionByName(totals, allowMissingColumns=True)


def weighted_mean(value: str | Column, weight: str | Column) -> Column:
    """sum(value x weight) / sum(weight); null when any value is null or the weights sum to 0."""
    v = F.col(value) if isinstance(value, str) else value
    w = F.col(weight) if isinstance(weight, str) else weight
    return F.when(
        F.count(v * w) == F.count(F.lit(1)),
        F.try_divide(exact_sum(v * w), exact_sum(w)),
    )

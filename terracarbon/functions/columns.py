"""Column expressions shared by the inventory plans.

All helpers return built-in Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terracarbon.config import NULL_TOKENS

# Sums go through a wide fixed-point decimal: the result is the correctly
# rounded sum of the double inputs, whatever the partitioning or row order.
EXACT_SUM_TYPE = "decimal(38,18)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens_to_null(c: str | Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Text that only means "no value" becomes null; every other text is kept exactly."""
    c = col(c)
    return F.when(~c.isin(*tokens), c)


def concat_na(*cols: str | Column) -> Column:
    """Concatenate with no separator, writing each null part as ``NA``; never null."""
    return F.concat(*[F.coalesce(col(c), F.lit("NA")) for c in cols])


def exact_sum(c: str | Column) -> Column:
    """Sum of a double column, skipping nulls; null when every value is null."""
    return F.sum(col(c).cast(EXACT_SUM_TYPE)).cast("double")


def exact_window_sum(c: str | Column, window) -> Column:
    """Exact null-skipping sum over a window."""
    return F.sum(col(c).cast(EXACT_SUM_TYPE)).over(window).cast("double")


def sum_or_zero(c: str | Column) -> Column:
    """Null-skipping sum that is 0 (not null) when every value is null."""
    return F.coalesce(exact_sum(c), F.lit(0.0))


def strict_sum(c: str | Column) -> Column:
    """Sum that is null as soon as one value of the group is null."""
    c = col(c)
    return F.when(F.count(c) == F.count(F.lit(1)), exact_sum(c))


def exact_mean(c: str | Column) -> Column:
    """Mean of the non-null values (null if none), from an exact sum."""
    c = col(c)
    return F.try_divide(exact_sum(c), F.count(c))


def number_or_null(c: str | Column) -> Column:
    """Text read as a decimal number; anything else (blank, ``N.E.**``, ``NaN``, ``1d``) gives null."""
    text = col(c).cast("string")
    return F.when(text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), text.try_cast("double"))


def number_or_zero(c: str | Column) -> Column:
    return F.coalesce(number_or_null(c), F.lit(0.0))


def acres_of(pixels: str | Column, pixel_m2: float = 900.0, acre_m2: float = 4047.0) -> Column:
    """Acres of a pixel count: pixels x 900 m^2 / 4047 m^2 per acre."""
    return col(pixels).cast("double") * F.lit(pixel_m2) / F.lit(acre_m2)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, null for a null operand or a zero denominator (never an error or infinity)."""
    return F.try_divide(col(num), col(den))


def snake_case(name: str) -> str:
    """Header cleaning: lower snake case; a leading digit gains an ``x``."""
    s = re.sub(r"[^0-9a-zA-Z]+", "_", name.strip()).strip("_").lower()
    s = re.sub(r"_+", "_", s)
    if s and s[0].isdigit():
        s = "x" + s
    return s or "x"


def clean_names(df: DataFrame) -> DataFrame:
    """Rename every column to its cleaned header."""
    return df.toDF(*[snake_case(c) for c in df.columns])


def class_suffix(label: str) -> str:
    """Land class as a column suffix: lower case, spaces as underscores."""
    return label.lower().replace(" ", "_")


def class_suffix_col(c: str | Column) -> Column:
    return F.replace(F.lower(col(c)), F.lit(" "), F.lit("_"))

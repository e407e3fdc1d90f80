"""Column and row reshaping helpers used by the report tables.

Each helper is a short composition of built-in Spark expressions, with the
null behaviour the report tables rely on spelled out: list membership is
never null, ordering by a list puts unlisted values last, shares exclude
total rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terracarbon.config import TOTAL


def select_by_position(df: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Columns by 1-based position, in the order given."""
    return df.select(*[df.columns[i - 1] for i in positions])


def drop_by_position(df: DataFrame, positions: Sequence[int]) -> DataFrame:
    drop = {df.columns[i - 1] for i in positions}
    return df.select(*[c for c in df.columns if c not in drop])


def relocate(df: DataFrame, front: Sequence[str]) -> DataFrame:
    """The named columns first, the others after them in their order."""
    return df.select(*front, *[c for c in df.columns if c not in front])


def map_numeric_columns(df: DataFrame, fn) -> DataFrame:
    """Apply ``fn`` (Column -> Column) to every numeric column."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    return df.withColumns({c: fn(F.col(c)) for c in numeric})


def round_values(df: DataFrame, digits: int = 4) -> DataFrame:
    """Round every numeric column half to even."""
    return map_numeric_columns(df, lambda c: F.bround(c, digits))


def in_list(c: str | Column, values: Sequence) -> Column:
    """Membership that is false, never null, for a null value."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.isin(*values), F.lit(False))


def not_in_list(c: str | Column, values: Sequence) -> Column:
    """Non-membership that keeps null values (true for null)."""
    return ~in_list(c, values)


def recode(c: str | Column, mapping: dict) -> Column:
    """Replace listed labels, keep all others (null stays null)."""
    c = F.col(c) if isinstance(c, str) else c
    out = c
    for old, new in mapping.items():
        out = F.when(c == old, F.lit(new)).otherwise(out)
    return out


def level_position(c: str | Column, levels: Sequence[str]) -> Column:
    """1-based position of the value in ``levels``; null for unlisted values."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nullif(F.array_position(F.array(*[F.lit(v) for v in levels]), c), F.lit(0))


def order_by_levels(df: DataFrame, column: str, levels: Sequence[str]) -> DataFrame:
    """Rows ordered by the position of ``column`` in ``levels``; unlisted values last."""
    return df.orderBy(level_position(column, levels).asc_nulls_last(), F.col(column).asc())


def order_total_last(df: DataFrame, key: str, label: str = TOTAL) -> DataFrame:
    """Rows ordered by key with the total row last."""
    return df.orderBy(F.coalesce(F.col(key) == label, F.lit(False)).asc(), F.col(key).asc_nulls_first())


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row per key under an explicit order (ties broken by the order only)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def share_of_total(
    df: DataFrame, value: str, by: Sequence[str], key: str = "land_class", exclude: Sequence[str] = (TOTAL,)
) -> DataFrame:
    """Each row's share of the sum of its ``by`` group, total rows excluded from both.

    Meant for summaries (a few rows per group), where a window per group is
    cheap; a zero or null group sum gives a null share.
    """
    kept = df.where(not_in_list(key, exclude))
    total = F.sum(F.col(value)).over(Window.partitionBy(*by))
    return kept.withColumn("share", F.try_divide(F.col(value), total))


def pivot_long_split(
    df: DataFrame, ids: Sequence[str], columns: Sequence[str], names: tuple[str, str] = ("variable", "land_class"), value: str = "value"
) -> DataFrame:
    """Unpivot ``<measure>_<class>`` columns into (measure, class, value); only the first ``_`` splits."""
    long = df.unpivot(list(ids), list(columns), "_name", value)
    parts = F.split(F.col("_name"), "_", 2)
    return long.select(*ids, parts[0].alias(names[0]), parts[1].alias(names[1]), value)


def format_thousands(c: str | Column, decimals: int = 2) -> Column:
    """Text with a comma every three integer digits, rounded half to even; null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNotNull(), F.format_number(c, decimals))


def percent_label(c: str | Column, decimals: int = 2) -> Column:
    """A share as a percent label, e.g. 0.1234 -> '12.34%'."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNotNull(), F.format_string(f"%.{int(decimals)}f%%", c * 100))

"""Releases: one or more tables that readers get together, or not at all.

    <base>/<table>/run=<...>/   a copy of a table
    <base>/_released/           log: one entry per release, with the folder of every table

A release is entered in the log only after its last table is written, so a
run that stops leaves the one before it current.  ``released`` finds the
latest; whoever knows the base folder alone gets exactly one copy of each
table, however often the job has run.  Nothing is overwritten or deleted.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terracarbon.sources.exports import append_log, read_log
from terracarbon.sources.files import read_csv, write_csv

_RELEASED = T.StructType([T.StructField("tables", T.StringType()), T.StructField("at", T.DoubleType())])


def release(
    spark: SparkSession, base: str, tables: Mapping[str, DataFrame], write: Callable[[DataFrame, str], str] = write_csv
) -> dict[str, str]:
    """Write all ``tables`` below ``base`` and make them current together; returns the folder of each."""
    folders = {name: write(table, f"{base}/{name}") for name, table in tables.items()}
    append_log(spark, f"{base}/_released", [(json.dumps(folders), time.time())], _RELEASED)
    return folders


def released(spark: SparkSession, base: str) -> dict[str, str]:
    """Folder of every table of the latest release below ``base``; empty before the first."""
    last = read_log(spark, f"{base}/_released", _RELEASED).orderBy(F.desc("at")).first()
    return {} if last is None else json.loads(last["tables"])


def read_released(spark: SparkSession, base: str, table: str, schema: T.StructType | str) -> DataFrame:
    """A table of the latest release that was written as CSV."""
    return read_csv(spark, released(spark, base)[table], schema)


def manifest(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, nulls, and the sum of the values of a double column.

    Each table is aggregated once, whatever its number of columns; a table
    without rows has its entries all the same.
    """
    parts = []
    for name, table in tables.items():
        # Places stand for names, which may hold any character.
        plain = table.toDF(*[f"c{i}" for i in range(len(table.columns))])
        entries = []
        for c, field in zip(plain.columns, table.schema, strict=True):
            total = F.lit(None).cast("double")
            if isinstance(field.dataType, T.DoubleType):
                total = F.coalesce(F.sum(F.col(c).cast("decimal(38,18)")).cast("double"), F.lit(0.0))
            nulls = F.count(F.lit(1)) - F.count(c)
            entries.append(F.struct(F.lit(field.name).alias("column_name"), nulls.alias("null_count"), total.alias("total")))
        counted = plain.agg(F.count(F.lit(1)).alias("row_count"), F.array(*entries).alias("columns"))
        parts.append(counted.select(F.lit(name).alias("table_name"), "row_count", F.explode("columns").alias("c")))
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole.select("table_name", "c.column_name", "row_count", "c.null_count", "c.total")

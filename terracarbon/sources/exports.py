"""Versioned, restartable exports of tiled tables.

An export lives below one base folder:

    <base>/v=<version>/cells/tile_row=<r>/run=<run>/tile_col=<c>/   cell rows of one band of tiles
    <base>/v=<version>/<side table>/run=<run>/                      grid parameters, class legend
    <base>/_started/                                                log: version, fingerprint
    <base>/_bands/                                                  log: version, tile_row, run
    <base>/_committed/                                              log: version, fingerprint, run

Logs are append-only tables of one-row files, so adding an entry never
rewrites another.  Readers take the latest committed version: a new export
becomes visible only after every band and the side tables are written, and
a reader never sees a half-written version.  An export that stops is resumed
by the next run with the same fingerprint: bands already logged as written
are kept, the others are written again into new folders of the new run, and
the logs say which copy of each band counts.  Nothing here deletes or
overwrites anything; retention is left to the operator of the storage.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terracarbon.sources.files import run_id

_STARTED = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("fingerprint", T.StringType()),
        T.StructField("at", T.DoubleType()),
        T.StructField("run", T.StringType()),
    ]
)
_BANDS = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("tile_row", T.LongType()),
        T.StructField("run", T.StringType()),
        T.StructField("at", T.DoubleType()),
    ]
)


def read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """An append-only log table, empty when it does not exist yet."""
    try:
        return spark.read.schema(schema).json(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def append_log(spark: SparkSession, path: str, rows: Sequence[tuple], schema: T.StructType) -> None:
    spark.createDataFrame(list(rows), schema).coalesce(1).write.mode("append").json(path)


def fingerprint(*parts: object) -> str:
    return hashlib.sha1("|".join(str(p) for p in parts).encode()).hexdigest()[:16]


def _committed(spark: SparkSession, base: str):
    return read_log(spark, f"{base}/_committed", _STARTED).orderBy(F.col("at").desc()).first()


def committed_version(spark: SparkSession, base: str) -> str | None:
    """Latest committed version of the export at ``base``."""
    row = _committed(spark, base)
    return None if row is None else row.version


def _resume_or_start(spark: SparkSession, base: str, stamp: str) -> str:
    started = read_log(spark, f"{base}/_started", _STARTED)
    done = read_log(spark, f"{base}/_committed", _STARTED).select("version")
    open_ = started.where(F.col("fingerprint") == stamp).join(done, "version", "left_anti")
    row = open_.orderBy(F.col("at").desc()).first()
    if row is not None:
        return row.version
    now = time.time()
    version = f"{int(now * 1000)}-{stamp[:8]}"
    append_log(spark, f"{base}/_started", [(version, stamp, now, run_id(spark))], _STARTED)
    return version


def _band_runs(spark: SparkSession, base: str, version: str) -> dict[int, str]:
    """tile_row -> run whose copy of that band counts (the latest logged), for one version."""
    bands = read_log(spark, f"{base}/_bands", _BANDS).where(F.col("version") == version)
    latest = bands.groupBy("tile_row").agg(F.max_by("run", "at").alias("run"))
    return {int(r.tile_row): r.run for r in latest.collect()}


def export_tiled(
    spark: SparkSession,
    cells: DataFrame,
    side_tables: dict[str, DataFrame],
    base: str,
    tile: int,
    stamp: str,
) -> str:
    """Write ``cells`` tiled by (row div tile, col div tile) plus side tables; return the version.

    ``cells`` should be cheap to re-read (checkpointed or written), since each
    band of tile rows is its own write job.  Bands are the unit of restart.
    """
    version = _resume_or_start(spark, base, stamp)
    root = f"{base}/v={version}"
    run = f"{run_id(spark)}-{uuid.uuid4().hex[:8]}"
    t = F.lit(int(tile)).cast("bigint")
    tiled = cells.withColumns({"tile_row": F.floor(F.col("row") / t), "tile_col": F.floor(F.col("col") / t)})
    bands = [r.tile_row for r in tiled.select("tile_row").distinct().collect()]
    written = _band_runs(spark, base, version)
    for band in sorted(bands):
        if band in written:
            continue
        (
            tiled.where(F.col("tile_row") == band)
            .drop("tile_row")
            .repartition("tile_col")
            .write.mode("errorifexists")
            .partitionBy("tile_col")
            .parquet(f"{root}/cells/tile_row={band}/run={run}")
        )
        append_log(spark, f"{base}/_bands", [(version, int(band), run, time.time())], _BANDS)
    for name, df in side_tables.items():
        df.coalesce(1).write.mode("errorifexists").parquet(f"{root}/{name}/run={run}")
    append_log(spark, f"{base}/_committed", [(version, stamp, time.time(), run)], _STARTED)
    return version


def read_export(spark: SparkSession, base: str, table: str = "cells", empty: DataFrame | None = None) -> DataFrame:
    """A table of the latest committed export (cells carry tile_row and tile_col).

    An export without cells has no files to take columns from; it reads as ``empty``.
    """
    row = _committed(spark, base)
    if row is None:
        raise FileNotFoundError(f"no committed export below {base}")
    root = f"{base}/v={row.version}"
    if table != "cells":
        return spark.read.parquet(f"{root}/{table}/run={row.run}")
    paths = [f"{root}/cells/tile_row={band}/run={run}" for band, run in sorted(_band_runs(spark, base, row.version).items())]
    if not paths:
        if empty is None:
            raise FileNotFoundError(f"the export below {base} has no cells")
        tile = F.lit(None).cast("long")
        return empty.withColumns({"tile_row": tile, "tile_col": tile}).limit(0)
    return spark.read.option("basePath", f"{root}/cells").parquet(*paths).drop("run")

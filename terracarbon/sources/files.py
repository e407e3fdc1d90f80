"""Writers and readers for the tables the jobs publish.

Every write goes to a new folder of its own, ``<path>/run=<application id>-<write id>``,
and never overwrites anything: a re-run, a run restarted after a stop, or two
jobs of one application writing the same table each leave their own copy
beside the others.  The writers return the folder they wrote, and the jobs
read exactly that folder back, so a reader never mixes copies.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terracarbon.config import NULL_TOKENS
from terracarbon.functions.columns import null_tokens_to_null, snake_case


# Rows that a write hands to a Python worker at a time: their memory follows this, not how long the texts are.
PYTHON_BATCH = "4m"
# CSV files of more bytes are read by several tasks if no field of theirs holds a line break.
LARGE_CSV = 128 << 20


def run_id(spark: SparkSession) -> str:
    """Identifier of this run: the Spark application id, made safe for a folder name."""
    return re.sub(r"[^0-9A-Za-z_.-]", "-", spark.sparkContext.applicationId)


def run_path(spark: SparkSession, path: str) -> str:
    """A new folder below ``path`` for one write of this run."""
    return f"{path.rstrip('/')}/run={run_id(spark)}-{uuid.uuid4().hex[:12]}"


@contextmanager
def _during_write(spark: SparkSession, open_files: int) -> Iterator[None]:
    """Settings of one write.

    Spark deletes the shuffle files of the write once its table stands; nothing
    reads them after that.  A task may have ``open_files`` partitions open at a time.
    """
    settings = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        "spark.sql.maxConcurrentOutputFileWriters": str(open_files),
        "spark.sql.execution.arrow.maxBytesPerBatch": PYTHON_BATCH,
    }
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), open_files: int = 0) -> str:
    """Write Parquet to a new folder below ``path``; return that folder.

    Each task sorts its rows by ``partition_by`` to write one partition after
    the other.  Where these columns have few values, ``open_files`` lets it
    write that many side by side instead, without holding its rows.
    """
    target = run_path(df.sparkSession, path)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with _during_write(df.sparkSession, open_files):
        writer.parquet(target)
    return target


def write_and_read(df: DataFrame, path: str, partition_by: Sequence[str] = (), open_files: int = 0) -> DataFrame:
    """Write ``df`` and return the written table, cutting the lineage there; an empty table keeps its columns."""
    return df.sparkSession.read.schema(df.schema).parquet(write_table(df, path, partition_by, open_files)).select(*df.columns)


def write_csv(df: DataFrame, path: str) -> str:
    """Headed CSV in a new folder below ``path``, null as ``NA`` and blank text as ``""``; returns the folder."""
    target = run_path(df.sparkSession, path)
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("nullValue", "NA")
        .option("emptyValue", '""')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(target)
    )
    return target


def _csv_reader(spark: SparkSession) -> DataFrameReader:
    """Headed CSV whose quoted fields may hold commas, doubled quotes and line breaks; blanks are kept."""
    return spark.read.options(
        header=True, multiLine=True, quote='"', escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Headed CSV with a declared schema; ``NA`` reads back as null."""
    return _csv_reader(spark).schema(schema).option("nullValue", "NA").csv(path)


def _can_be_split(spark: SparkSession, paths: Sequence[str]) -> bool:
    """Whether some CSV file is large and every line of the files is a record of its own."""
    largest = spark.read.format("binaryFile").load(paths).agg(F.max("length")).first()[0] or 0
    if largest <= LARGE_CSV:
        return False
    field = r'(?:"[^"\r]*+(?:""[^"\r]*+)*+"|[^",\r]*+)'
    lines = spark.read.option("lineSep", "\n").text(paths)
    return lines.where(~F.col("value").rlike(rf"^{field}(?:,{field})*+\r?$")).isEmpty()


def read_delivery(
    spark: SparkSession, paths: str | Sequence[str], schema: T.StructType, tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Raw CSV files of one table with declared names and types, where several texts mean null.

    Columns are found by their header, whatever its case, punctuation,
    byte-order mark or order; a declared column that no header names is an
    error, and so are files that disagree on their header.  A field that is
    exactly one of ``tokens`` is null, quoted or not; all other text arrives
    unchanged.  Text that is no value of a declared number or time is null.
    Large files are split among tasks unless a quoted field holds a line break.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    header = _csv_reader(spark).csv(paths[0]).schema
    named = {snake_case(name): position for position, name in enumerate(header.names)}
    missing = [f.name for f in schema if snake_case(f.name) not in named]
    if missing:
        raise ValueError(f"{paths[0]} has no column for {', '.join(missing)}; its header is {header.names}")
    reader = _csv_reader(spark).option("multiLine", not _can_be_split(spark, paths))
    raw = reader.schema(header).option("enforceSchema", False).csv(paths)
    raw = raw.toDF(*[f"c{i}" for i in range(len(header))])

    def declared(field: T.StructField) -> Column:
        # The reader gives null for a field without text.
        text = F.coalesce(F.col(f"c{named[snake_case(field.name)]}"), F.lit(""))
        return null_tokens_to_null(text, tokens).try_cast(field.dataType).alias(field.name)

    return raw.select(*[declared(f) for f in schema])

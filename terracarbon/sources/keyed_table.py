"""A keyed table stored as versioned Parquet partitions, for merges and incremental refreshes.

Rows are keyed by (id, survey_year) and laid out in partitions
(survey_year, bucket), where bucket = pmod(xxhash64(id), buckets).  The
bucket count sets the unit a merge rewrites; choose it so one bucket-year
is about a gigabyte (16 for a county, thousands for a continent).  A merge
rewrites only the partitions it touches, into a new version folder, and
then appends one commit record naming those partitions:

    <base>/v=<version>/survey_year=<y>/bucket=<b>/   rows of one partition
    <base>/_commits/                                 log: version, seq, replaced and non-empty partitions,
                                                     note, watermark (epoch microseconds)

The current table is, for every partition, its copy in the latest commit
that names it.  Reads open exactly those partition folders (the commit
records which of its partitions hold rows), so the cost of a read does not
grow with the number of versions.  A merge that stops before its commit
leaves an unreferenced folder and the table unchanged; running it again
writes a fresh version.  Commit records are one-row files appended to a
log, so committing never rewrites earlier state.  Nothing here deletes
files; old versions are left for a retention job of the storage's operator.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terracarbon.sources.exports import append_log, read_log

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("seq", T.DoubleType()),
        T.StructField("partitions", T.ArrayType(T.StringType())),
        T.StructField("present", T.ArrayType(T.StringType())),
        T.StructField("note", T.StringType()),
        T.StructField("watermark", T.LongType()),
        T.StructField("buckets", T.IntegerType()),
    ]
)

BUCKETS_CONF = "terracarbon.merge.buckets"


class KeyedTable:
    """Versioned, bucketed table keyed by (``id_col``, survey_year)."""

    def __init__(
        self,
        spark: SparkSession,
        base: str,
        schema: T.StructType,
        id_col: str,
        buckets: int | None = None,
        writers_per_partition: int = 4,
        max_rows_per_file: int = 5_000_000,
    ):
        self.spark = spark
        self.base = base.rstrip("/")
        self.schema = schema
        self.id_col = id_col
        # An existing table keeps the bucket count it was created with; a new one takes the
        # argument, else the session's terracarbon.merge.buckets, else 16.
        stored = self.commits().agg(F.max("buckets")).first()[0]
        chosen = buckets if buckets is not None else int(spark.conf.get(BUCKETS_CONF, "16"))
        self.buckets = int(stored) if stored else int(chosen)
        self.writers_per_partition = int(writers_per_partition)
        self.max_rows_per_file = int(max_rows_per_file)

    # -- layout ---------------------------------------------------------------

    def bucket_of(self, id_col: str | None = None) -> Column:
        return F.pmod(F.xxhash64(F.col(id_col or self.id_col)), F.lit(self.buckets)).cast("int")

    def commits(self) -> DataFrame:
        return read_log(self.spark, f"{self.base}/_commits", COMMIT_SCHEMA)

    def layout(self) -> dict[str, tuple[str, bool]]:
        """partition ("<year>/<bucket>") -> (version holding its current copy, whether it has rows)."""
        latest = (
            self.commits()
            .select("version", "seq", "present", F.explode("partitions").alias("partition"))
            .groupBy("partition")
            .agg(F.max_by(F.struct("version", "present"), "seq").alias("_c"))
            .select("partition", "_c.version", F.array_contains("_c.present", F.col("partition")).alias("has_rows"))
        )
        return {r.partition: (r.version, bool(r.has_rows)) for r in latest.collect()}

    def watermark(self) -> int | None:
        """Largest watermark committed so far (epoch microseconds), or None."""
        row = self.commits().agg(F.max("watermark")).first()
        return None if row is None else row[0]

    def has_commits(self) -> bool:
        return not self.commits().isEmpty()

    @staticmethod
    def partition_name(year: int, bucket: int) -> str:
        return f"{int(year)}/{int(bucket)}"

    def _path(self, version: str, partition: str) -> str:
        year, bucket = partition.split("/")
        return f"{self.base}/v={version}/survey_year={year}/bucket={bucket}"

    def _read_schema(self) -> T.StructType:
        data = [f for f in self.schema.fields if f.name != "survey_year"]
        return T.StructType(
            [
                *data,
                T.StructField("v", T.StringType()),
                T.StructField("survey_year", T.IntegerType()),
                T.StructField("bucket", T.IntegerType()),
            ]
        )

    # -- reads ----------------------------------------------------------------

    def rows(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Current rows, optionally of some partitions only; carries survey_year and bucket."""
        layout = self.layout()
        names = layout.keys() if partitions is None else [p for p in partitions if p in layout]
        paths = [self._path(layout[p][0], p) for p in sorted(names) if layout[p][1]]
        full = T.StructType([*self.schema.fields, T.StructField("bucket", T.IntegerType())])
        if not paths:
            return self.spark.createDataFrame([], full)
        read = self.spark.read.schema(self._read_schema()).option("basePath", self.base).parquet(*paths)
        return read.select(*[f.name for f in full.fields])

    # -- writes ---------------------------------------------------------------

    def dealt(self, rows: DataFrame) -> DataFrame:
        """``rows`` with their bucket and writer, shuffled to the tasks that write them.

        Each partition is written by several tasks (a hash of the id picks one), and
        files are capped in rows, so no single task or file holds a whole partition.
        """
        writer = F.pmod(F.xxhash64(F.col(self.id_col), F.lit(7)), F.lit(self.writers_per_partition))
        if "bucket" not in rows.columns:
            rows = rows.withColumn("bucket", self.bucket_of())
        return rows.withColumn("writer", writer).repartition("survey_year", "bucket", "writer")

    def write(
        self,
        rows: DataFrame,
        partitions: Sequence[str],
        note: str,
        watermark: int | None = None,
        before_commit: Callable[[DataFrame], None] | None = None,
    ) -> str:
        """Write ``rows`` (with survey_year and bucket) as the new copy of ``partitions`` and commit.

        Every listed partition is replaced, also by nothing when ``rows``
        holds none of its rows.  Rows with a writer, as ``dealt`` gives them,
        are written where they are.  ``before_commit`` gets the written rows while
        the table is still as it was.
        """
        version = f"{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
        folder = f"{self.base}/v={version}"
        cols = [f.name for f in self.schema.fields] + ["bucket"]
        placed = rows if "writer" in rows.columns else self.dealt(rows.select(*cols))
        (
            placed.select(*cols)
            .write.mode("errorifexists")
            .option("maxRecordsPerFile", self.max_rows_per_file)
            .partitionBy("survey_year", "bucket")
            .parquet(folder)
        )
        written = self.spark.read.schema(self._read_schema()).option("basePath", self.base).parquet(folder)
        files = written.inputFiles()
        present = sorted({self._partition_of(f) for f in files} & set(partitions))
        if before_commit:
            before_commit(written.select(*cols))
        append_log(
            self.spark,
            f"{self.base}/_commits",
            [(version, time.time(), list(partitions), present, note, watermark, self.buckets)],
            COMMIT_SCHEMA,
        )
        return version

    @staticmethod
    def _partition_of(path: str) -> str:
        parts = dict(p.split("=", 1) for p in path.split("/") if p.startswith(("survey_year=", "bucket=")))
        return f"{int(parts['survey_year'])}/{int(parts['bucket'])}"

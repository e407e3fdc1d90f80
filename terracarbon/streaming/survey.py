"""Survey deliveries as streams: a current-survey table with class acreage, and a daily load monitor.

Both jobs read the delivery folder with Structured Streaming and apply each
micro-batch with ``foreachBatch``.  The writes of a batch are idempotent:

* the current-survey table merges by latest ``loaded_at`` per pixel-year,
  so replaying a batch after a restart leaves the table as it was;
* the load monitor writes each batch's per-pixel daily counts to a folder
  named after the batch id and the run, and logs it; when a batch is
  replayed, only its latest logged copy is counted.

Together with the stream checkpoint this gives exactly-once results: a
restart resumes at the first uncommitted batch and never counts a row twice.
Neither job uses a watermark: late corrections are the point of the data,
and no row is dropped for arriving late.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terracarbon.config import DEFAULT_FACTORS, Factors
from terracarbon.functions.columns import acres_of
from terracarbon.plans.inventory import DEFAULT_RULES, SurveyRules, apply_survey_rules
from terracarbon.plans.survey import KEY, RAW_COLUMNS, late_rows
from terracarbon.sources.exports import append_log, read_log
from terracarbon.sources.files import write_and_read, write_table
from terracarbon.sources.keyed_table import KeyedTable
from terracarbon.sources.tables import SCHEMAS

SURVEY_SCHEMA = SCHEMAS["farm_survey"]
COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("ag_class", T.StringType()),
        T.StructField("pixels", T.LongType()),
        T.StructField("survey_year", T.IntegerType()),
    ]
)


class CurrentSurvey:
    """The current row of every pixel-year, with per-partition farm-class counts kept beside it.

    Class counts are recomputed from the merged rows of each rewritten
    partition and committed in the same step, so the acreage always agrees
    with the rows, however often a batch is replayed.  Users that need only
    the rows (merges, ledger refreshes) switch the counts off.
    """

    def __init__(
        self,
        spark: SparkSession,
        base: str,
        buckets: int | None = None,
        rules: SurveyRules = DEFAULT_RULES,
        with_counts: bool = True,
    ):
        self.rows_table = KeyedTable(spark, f"{base}/rows", SURVEY_SCHEMA, "objectid", buckets)
        self.counts_table = KeyedTable(
            spark, f"{base}/class_counts", COUNTS_SCHEMA, "ag_class", self.rows_table.buckets
        )
        self.rules = rules
        self.spark = spark
        self.with_counts = with_counts

    def rows(self, partitions=None) -> DataFrame:
        return self.rows_table.rows(partitions)

    def news(self, deliveries: DataFrame) -> DataFrame:
        """Deliveries that the table lacks: no row of their pixel-year is stored, or only an earlier one.

        It does not matter when they arrived, so a delivery with an old
        ``loaded_at`` that turns up late is found too.
        """
        stored = self.rows().select("objectid", "survey_year", F.col("loaded_at").alias("_stored"))
        matched = deliveries.join(stored, ["objectid", "survey_year"], "left")
        new = matched.where(F.col("_stored").isNull() | (F.col("loaded_at") > F.col("_stored")))
        return new.select(*deliveries.columns)

    def merge(
        self,
        batch: DataFrame,
        note: str = "merge",
        watermark=None,
        before_commit: Callable[[DataFrame], None] | None = None,
    ) -> list[str]:
        """Merge raw deliveries; a later ``loaded_at`` replaces the stored row. Returns touched partitions.

        ``before_commit`` gets the merged rows of these partitions before they count.
        """
        table = self.rows_table
        raw = batch.select(*RAW_COLUMNS)
        touched = raw.select("survey_year", table.bucket_of().alias("bucket")).distinct()
        parts = [KeyedTable.partition_name(r.survey_year, r.bucket) for r in touched.collect()]
        if not parts:
            return []
        stored = table.rows(parts)
        # Dealt to their writers first, so the current rows are picked where they are written.
        dealt = table.dealt(stored.select(*RAW_COLUMNS).unionByName(raw))
        values = [c for c in RAW_COLUMNS if c not in KEY]
        merged = dealt.groupBy(*KEY, "bucket", "writer").agg(F.max_by(F.struct(*values), "loaded_at").alias("_row"))
        merged = merged.select(*KEY, "bucket", "writer", "_row.*")
        table.write(merged, parts, note, watermark, before_commit)
        if not self.with_counts:
            return parts
        counts = (
            apply_survey_rules(table.rows(parts).drop("bucket"), self.rules)
            .where(F.col("ag_class").isNotNull())
            .withColumn("bucket", table.bucket_of("pointid"))
            .groupBy("survey_year", "bucket", "ag_class")
            .agg(F.count(F.lit(1)).alias("pixels"))
        )
        self.counts_table.write(counts, parts, note, watermark)
        return parts

    def class_acreage(self, factors: Factors = DEFAULT_FACTORS) -> DataFrame:
        counts = self.counts_table.rows().groupBy("survey_year", "ag_class").agg(F.sum("pixels").alias("pixels"))
        return counts.where(F.col("pixels") > 0).select(
            "survey_year",
            "ag_class",
            F.col("pixels").cast("bigint").alias("pixels"),
            acres_of("pixels", factors.pixel_m2, factors.acre_m2).alias("acres"),
        )


def survey_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Deliveries as a stream, oldest files first.

    ``source`` is a folder that deliveries land in, or a single Parquet file;
    a file is streamed as the only file of its folder that matches its name.
    """
    reader = spark.readStream.schema(SURVEY_SCHEMA).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    files = spark.read.schema(SURVEY_SCHEMA).parquet(source).inputFiles()
    source_name = source.rstrip("/").rsplit("/", 1)[-1]
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + source_name):
        folder = source.rstrip("/").rsplit("/", 1)[0]
        return reader.option("pathGlobFilter", source_name).parquet(folder)
    return reader.parquet(source)


def source_state(spark: SparkSession, source: str) -> str:
    """Name for the stream state of ``source``: a folder keeps one, a single file a new one whenever it is replaced.

    A file stream never reads a file name twice, so a file replaced under its
    old name would be passed over; with a state of its own it is read in full.
    """
    seen = spark.read.schema(SURVEY_SCHEMA).parquet(source)
    if len(seen.inputFiles()) != 1:
        return "folder"
    version = seen.select(F.xxhash64("_metadata.file_size", "_metadata.file_modification_time").alias("v")).first()
    return "empty" if version is None else f"file={version.v & 0xFFFFFFFFFFFFFFFF:016x}"


def run_farm_acreage_stream(
    spark: SparkSession, source: str, base: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Drain the delivery stream into the current-survey table; publish and return farm-class acreage."""
    base = f"{base}/{source_state(spark, source)}"
    current = CurrentSurvey(spark, f"{base}/current_survey")

    def apply(batch: DataFrame, batch_id: int) -> None:
        current.merge(batch, note=f"stream batch {batch_id}")

    query = (
        survey_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{base}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    # Every run publishes one copy, whatever the number of batches it took.
    return write_and_read(current.class_acreage(), f"{base}/farm_acreage")


PIXEL_DAY_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("survey_year", T.IntegerType()),
        T.StructField("objectid", T.LongType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("late_rows", T.LongType()),
    ]
)
BATCH_LOG = T.StructType(
    [T.StructField("batch", T.LongType()), T.StructField("path", T.StringType()), T.StructField("at", T.DoubleType())]
)


def pixel_days(batch: DataFrame) -> DataFrame:
    """Rows and late rows per (UTC day, survey_year, objectid) of one batch."""
    day = F.window("loaded_at", "1 day").start
    return (
        batch.select(
            day.alias("window_start"),
            "survey_year",
            "objectid",
            late_rows(F.col("loaded_at"), F.col("survey_year")).cast("int").alias("_late"),
        )
        .groupBy("window_start", "survey_year", "objectid")
        .agg(F.count(F.lit(1)).alias("row_count"), F.sum("_late").cast("bigint").alias("late_rows"))
    )


def daily_monitor(days: DataFrame) -> DataFrame:
    return days.groupBy("window_start", "survey_year").agg(
        F.sum("row_count").cast("bigint").alias("row_count"),
        F.count_distinct("objectid").alias("distinct_pixels"),
        F.sum("late_rows").cast("bigint").alias("late_rows"),
    )


def run_load_monitor_stream(
    spark: SparkSession, source: str, base: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Drain the delivery stream into per-batch pixel-day counts; publish and return the daily monitor."""
    base = f"{base}/{source_state(spark, source)}"

    def apply(batch: DataFrame, batch_id: int) -> None:
        written = write_table(pixel_days(batch), f"{base}/pixel_days/batch={batch_id}")
        append_log(spark, f"{base}/_batches", [(int(batch_id), written, time.time())], BATCH_LOG)

    query = (
        survey_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{base}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    # A batch replayed after a restart is written again by the new run; its latest copy counts.
    logged = read_log(spark, f"{base}/_batches", BATCH_LOG)
    paths = [r.path for r in logged.groupBy("batch").agg(F.max_by("path", "at").alias("path")).collect()]
    days = (
        spark.read.schema(PIXEL_DAY_SCHEMA).parquet(*paths)
        if paths
        else spark.createDataFrame([], PIXEL_DAY_SCHEMA)
    )
    return spark.read.parquet(write_table(daily_monitor(days), f"{base}/daily")).select(
        "window_start", "survey_year", "row_count", "distinct_pixels", "late_rows"
    )

"""Farm survey deliveries: validation, current rows, late corrections and key audits.

Survey deliveries are append-only: a pixel-year may be delivered again
later, and the latest ``loaded_at`` is the current answer.  Rows equal in
(objectid, survey_year, loaded_at) are copies, so every reduction here is
an aggregate or window keyed by pixel-year over deliveries partitioned once
by pixel id; no step gathers a pixel-year's rows into one list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terracarbon.config import NULL_TOKENS, RAW_SURVEY_CLASSES
from terracarbon.functions.columns import null_tokens_to_null

KEY = ["objectid", "survey_year"]
RAW_COLUMNS = ["objectid", "survey_year", "ag_class", "nitrogren_", "organic", "crop_list", "loaded_at"]
MICROS_PER_DAY = 86_400_000_000
# Deliveries that one task sorts at a time when a whole table is validated.
ROWS_PER_TASK = 500_000


def known_class(c: Column, classes: Sequence[str] = RAW_SURVEY_CLASSES) -> Column:
    """True for a null class or one of the raw survey classes, compared exactly."""
    return c.isNull() | F.coalesce(c.isin(*classes), F.lit(False))


def collapse_copies(survey: DataFrame) -> DataFrame:
    """One row per delivery (objectid, survey_year, loaded_at) with the number of identical raw rows.

    Rows sharing those three values are copies, so the other columns are the
    same on all of them; ``first`` just picks the common value.
    """
    rest = [c for c in RAW_COLUMNS if c not in (*KEY, "loaded_at")]
    return survey.groupBy(*KEY, "loaded_at").agg(
        *[F.first(c).alias(c) for c in rest], F.count(F.lit(1)).cast("int").alias("copies")
    )


def by_pixel(survey: DataFrame) -> DataFrame:
    """Deliveries hash-partitioned by pixel id.

    Pixel-years are almost as many as deliveries, so partial aggregation
    gains little; one shuffle by pixel id serves every later aggregate keyed
    by (objectid, survey_year, ...) and every join on the pixel id.
    """
    return survey.repartition("objectid")


def current_rows(survey: DataFrame) -> DataFrame:
    """The latest delivery of every pixel-year, raw values unchanged."""
    values = [c for c in RAW_COLUMNS if c not in KEY]
    return (
        by_pixel(survey)
        .groupBy(*KEY)
        .agg(F.max_by(F.struct(*values), "loaded_at").alias("_row"))
        .select(*KEY, *[F.col(f"_row.{c}").alias(c) for c in values])
    )


def validate_deliveries(survey: DataFrame, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Distinct deliveries with copy counts, null tokens cleared, currency and class checks.

    The latest ``loaded_at`` per pixel-year is taken over the collapsed
    deliveries, which already lie together and in order, so they are shuffled
    and sorted once.  The number of tasks follows the number of deliveries,
    so what one task holds does not grow with the table.  Deliveries without
    a pixel id or a year belong to no pixel-year and are left out.
    """
    tasks = max(survey.sparkSession.sparkContext.defaultParallelism, -(-survey.count() // ROWS_PER_TASK))
    raw = survey.select(*RAW_COLUMNS).dropna(subset=KEY).repartition(tasks, "objectid")
    latest = F.max("loaded_at").over(Window.partitionBy(*KEY))
    deliveries = collapse_copies(raw).withColumn("_latest", latest)
    ag = null_tokens_to_null("ag_class", tokens)
    return deliveries.select(
        "objectid",
        "survey_year",
        "loaded_at",
        ag.alias("ag_class"),
        null_tokens_to_null("nitrogren_", tokens).alias("nitrogen_cat"),
        "organic",
        "crop_list",
        "copies",
        (F.col("loaded_at") == F.col("_latest")).alias("is_current"),
        known_class(ag).alias("known_class"),
    )


INGEST_COLUMNS = [
    "objectid",
    "survey_year",
    "loaded_at",
    "ag_class",
    "nitrogen_cat",
    "organic",
    "crop_list",
    "copies",
    "is_current",
    "known_class",
]


def late_corrections(survey: DataFrame, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Pixel-years delivered at two or more instants: first versus current class, and the delay.

    The lower median delay is ``percentile_disc(0.5)``, whose state is a
    count per distinct delay value, so it stays small for any group size.
    """
    ag = null_tokens_to_null("ag_class", tokens)
    per_pixel = (
        by_pixel(survey.select(*KEY, "loaded_at", ag.alias("ag_class")))
        .groupBy(*KEY)
        .agg(
            F.count_distinct("loaded_at").alias("_deliveries"),
            F.min_by("ag_class", "loaded_at").alias("first_class"),
            F.max_by("ag_class", "loaded_at").alias("current_class"),
            F.min("loaded_at").alias("_first"),
            F.max("loaded_at").alias("_last"),
        )
        .where(F.col("_deliveries") >= 2)
    )
    delay = F.floor((F.unix_micros("_last") - F.unix_micros("_first")) / F.lit(MICROS_PER_DAY)).cast("bigint")
    return (
        per_pixel.withColumn("_delay", delay)
        .groupBy("survey_year", "first_class", "current_class")
        .agg(
            F.count(F.lit(1)).alias("pixel_years"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _delay)").cast("bigint").alias("median_delay_days"),
        )
    )


def late_rows(loaded_at: Column, survey_year: Column) -> Column:
    """Delivered in a calendar year (UTC) after the survey year."""
    return loaded_at >= F.make_timestamp(survey_year + 1, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


# ---------------------------------------------------------------------------
# Key audit


def _id_profile(df: DataFrame, column: str, within: Sequence[str], reference: DataFrame) -> DataFrame:
    """One row: row_count, null_ids, distinct_ids, repeated_ids and orphan_ids of one id column.

    Each figure is its own one-row aggregate; they are stacked and folded
    with ``max`` so no join between them is needed.
    """
    one = F.lit(1)
    ids = df.where(F.col(column).isNotNull())
    distinct_ids = ids.select(F.col(column).alias("_id")).distinct()
    parts = [
        df.agg(F.count(one).alias("row_count"), (F.count(one) - F.count(column)).alias("null_ids")),
        distinct_ids.agg(F.count(one).alias("distinct_ids")),
        ids.groupBy(*within, column)
        .agg(F.count(one).alias("_n"))
        .agg(F.count(F.when(F.col("_n") > 1, True)).alias("repeated_ids")),
        distinct_ids.join(reference, "_id", "left_anti").agg(F.count(one).alias("orphan_ids")),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    return stacked.agg(
        *[F.max(c).alias(c) for c in ("row_count", "null_ids", "distinct_ids", "repeated_ids", "orphan_ids")]
    )


def key_audit(evc: DataFrame, evh: DataFrame, evt: DataFrame, survey: DataFrame, soil: DataFrame, coords: DataFrame) -> DataFrame:
    """Id integrity of the pixel tables against the layer stack.

    Object ids, the survey's too, are checked against the ids present in all three layers;
    pixel ids against the type layer's pixel ids (the type layer's own pixel
    ids against those of rows whose object id is in all three layers).
    """
    common = (
        evc.select(F.col("objectid").alias("_id"))
        .join(evh.select(F.col("objectid").alias("_id")), "_id", "left_semi")
        .join(evt.select(F.col("objectid").alias("_id")), "_id", "left_semi")
        .where(F.col("_id").isNotNull())
        .distinct()
    )
    stack_points = (
        evt.join(common.withColumnRenamed("_id", "objectid"), "objectid", "left_semi")
        .where(F.col("pointid").isNotNull())
        .select(F.col("pointid").alias("_id"))
        .distinct()
    )
    layer_points = evt.where(F.col("pointid").isNotNull()).select(F.col("pointid").alias("_id")).distinct()
    checks = [
        ("evc_pixels", "objectid", evc, (), common),
        ("evh_pixels", "objectid", evh, (), common),
        ("evt_pixels", "objectid", evt, (), common),
        ("evt_pixels", "pointid", evt, (), stack_points),
        ("farm_survey", "objectid", survey, ("survey_year",), common),
        ("soil_points", "pointid", soil, (), layer_points),
        ("pixel_coords", "pointid", coords, (), layer_points),
    ]
    rows = None
    for table, column, df, within, reference in checks:
        one = _id_profile(df, column, within, reference).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("id_column"), "*"
        )
        rows = one if rows is None else rows.unionByName(one)
    return rows

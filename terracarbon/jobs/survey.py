"""Survey jobs: delivery validation, merges, late corrections, key audits, streams and ledger refresh."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terracarbon.config import DEFAULT_FACTORS, SURVEY_YEARS, Factors
from terracarbon.jobs.ledger_sql import LEDGER_CTES
from terracarbon.plans import inventory as inv
from terracarbon.plans import survey as sv
from terracarbon.session import output_dir
from terracarbon.sources.files import write_and_read, write_table
from terracarbon.sources.keyed_table import KeyedTable
from terracarbon.sources.releases import release
from terracarbon.sources.tables import LandTables, load_tables, table_path
from terracarbon.streaming.survey import CurrentSurvey, run_farm_acreage_stream, run_load_monitor_stream

# Survey years that a task writes side by side.
YEARS_AT_ONCE = 16
DEFAULT_CUTOFF = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def _micros(cutoff: dt.datetime) -> int:
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (cutoff - epoch) // dt.timedelta(microseconds=1)


def _cutoff_literal(cutoff: dt.datetime):
    """The cutoff as an absolute instant, whatever the session time zone."""
    return F.timestamp_micros(F.lit(_micros(cutoff)))


def _tag(cutoff: dt.datetime) -> str:
    return cutoff.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")


def run_survey_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate deliveries; publish current rows by year and quarantine superseded or unknown-class rows.

    The validated table is written once and the two published tables are
    filtered from it, so the raw deliveries are scanned and shuffled once.
    Both become current together, so a run that stops leaves the earlier
    ones as they were.
    """
    out = out or output_dir(spark, root, "survey_ingest")
    validated = sv.validate_deliveries(load_tables(spark, root).survey)
    validated = write_and_read(validated, f"{out}/deliveries", ["survey_year"], YEARS_AT_ONCE)
    tables = {
        "current": validated.where("is_current"),
        "quarantine": validated.where(~F.col("is_current") | ~F.col("known_class")),
    }
    release(spark, f"{out}/tables", tables, lambda df, path: write_table(df, path, ["survey_year"], YEARS_AT_ONCE))
    return validated.select(*sv.INGEST_COLUMNS)


def run_survey_upsert(
    spark: SparkSession, root: str, cutoff: dt.datetime = DEFAULT_CUTOFF, out: str | None = None
) -> DataFrame:
    """Build the current-survey table from deliveries before the cutoff, then merge in whatever it lacks."""
    out = out or output_dir(spark, root, "survey_upsert")
    survey = load_tables(spark, root).survey
    at = _cutoff_literal(cutoff)
    current = CurrentSurvey(spark, f"{out}/cutoff={_tag(cutoff)}", with_counts=False)
    if not current.rows_table.has_commits():
        current.merge(survey.where(F.col("loaded_at") < at), note="initial load")
    current.merge(current.news(survey), note="deliveries since the last run")
    return current.rows().select(*sv.RAW_COLUMNS[:2], "ag_class", "nitrogren_", "organic", "crop_list", "loaded_at")


def run_layer_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Id integrity of the layer, survey, soil and coordinate tables before an inventory run."""
    t = load_tables(spark, root)
    return sv.key_audit(t.evc, t.evh, t.evt, t.survey, t.soil, t.coords)


def run_late_correction_report(spark: SparkSession, root: str) -> DataFrame:
    """How late corrections moved pixel-years from the first delivered class to the current one."""
    return sv.late_corrections(load_tables(spark, root).survey)


def run_survey_load_monitor(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Daily delivery monitor from the survey stream: rows, distinct pixels and late rows."""
    out = out or output_dir(spark, root, "survey_load_monitor")
    return run_load_monitor_stream(spark, table_path(root, "farm_survey"), out)


def run_survey_stream_farm_acreage(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Farm-class acreage kept current from the survey stream, corrections replacing earlier rows."""
    out = out or output_dir(spark, root, "survey_stream")
    return run_farm_acreage_stream(spark, table_path(root, "farm_survey"), out)


# ---------------------------------------------------------------------------
# Incremental ledger refresh

LEDGER_SCHEMA_DDL = (
    "pointid BIGINT, land_class STRING, aboveground_t_c DOUBLE, soil_t_c DOUBLE, n2o_t_co2e DOUBLE, "
    "source STRING, survey_year INT"
)
LEDGER_OUTPUT = ["survey_year", "pointid", "land_class", "aboveground_t_c", "soil_t_c", "n2o_t_co2e", "source"]


def _ledger_rows(tables: LandTables, usable: DataFrame, survey_rows: DataFrame, years: Sequence[int], factors: Factors) -> DataFrame:
    """Ledger of the given current survey rows (raw columns) over the usable stack."""
    normalized = inv.apply_survey_rules(survey_rows.where(F.col("survey_year").isin(*years)), inv.DEFAULT_RULES)
    overlay = inv.overlay_landcover(usable, normalized)
    return inv.pixel_ledger(overlay, tables.soil, tables.density, tables.rates, factors)


def refresh_ledger(
    spark: SparkSession,
    root: str,
    base: str,
    new_rows: DataFrame,
    years: Sequence[int] = SURVEY_YEARS,
    factors: Factors = DEFAULT_FACTORS,
    initial: Column | None = None,
) -> KeyedTable:
    """Keep a stored multi-year ledger current as survey deliveries arrive.

    On first use the ledger is built from the ``initial`` ones of ``new_rows``, and
    only the others are compared with what is then stored.  Each refresh takes
    those of ``new_rows`` that the stored survey lacks, whatever their
    ``loaded_at``, recomputes the ledger for the pixel-years they touch and
    rewrites just the partitions holding them: rows of touched pixel-years are
    replaced, or deleted when the pixel no longer qualifies.  The survey table
    is updated last, so a run that stops in between finds the same deliveries
    again; applying a delivery twice changes nothing.  The state belongs to
    one content of the layer, soil and lookup tables: when they change, the
    next run builds a new ledger.
    """
    tables = load_tables(spark, root)
    base = f"{base}/inputs={_inputs_digest(tables)}"
    schema = spark.createDataFrame([], LEDGER_SCHEMA_DDL).schema
    current = CurrentSurvey(spark, f"{base}/current_survey", with_counts=False)
    # The ledger is bucketed like the survey table, so a pixel-year has the same partition in both.
    ledger = KeyedTable(spark, f"{base}/ledger", schema, "pointid", current.rows_table.buckets)

    def usable_stack(evt: DataFrame) -> DataFrame:
        stack = inv.vegetation_stack(tables.evc, tables.evh, evt, tables.veg_groups, tables.evt_reclass)
        return inv.split_repeated_pointids(stack)[0]

    if not ledger.has_commits():
        first = F.coalesce(initial, F.lit(False)) if initial is not None else F.lit(False)
        start, new_rows = new_rows.where(first), new_rows.where(~first)

        def build(survey_rows: DataFrame) -> None:
            rows = _ledger_rows(tables, usable_stack(tables.evt), survey_rows, years, factors)
            # Written by the tasks that joined it; later refreshes gather the partitions that they touch.
            rows = rows.select(*LEDGER_OUTPUT).withColumns({"bucket": ledger.bucket_of(), "writer": F.lit(0)})
            parts = [KeyedTable.partition_name(y, b) for y in years for b in range(ledger.buckets)]
            ledger.write(rows, parts, "initial build", _last_loaded(start))

        # The ledger is built from the survey rows as written, so the deliveries are shuffled once for both.
        if not current.merge(start, note="initial load", before_commit=build):
            build(start)

    pending = current.news(new_rows.select(*sv.RAW_COLUMNS)).where(F.col("survey_year").isin(*years))
    pending = write_and_read(sv.current_rows(pending).select(*sv.RAW_COLUMNS), f"{base}/pending")
    touched = pending.select(F.col("objectid").alias("pointid"), "survey_year").withColumn("bucket", ledger.bucket_of())
    parts = [KeyedTable.partition_name(r.survey_year, r.bucket) for r in touched.select("survey_year", "bucket").distinct().collect()]
    if not parts:
        return ledger
    # Only the layer rows of touched pixels enter the joins.
    evt = tables.evt.join(touched.select("pointid").distinct(), "pointid", "left_semi").select(*tables.evt.columns)
    recomputed = _ledger_rows(tables, usable_stack(evt), pending, years, factors).select(*LEDGER_OUTPUT)
    kept = ledger.rows(parts).drop("bucket").join(touched.drop("bucket"), ["pointid", "survey_year"], "left_anti")
    merged = kept.select(*LEDGER_OUTPUT).unionByName(recomputed).withColumn("bucket", ledger.bucket_of())
    ledger.write(merged, parts, "refresh", _last_loaded(pending))
    current.merge(pending, note="refresh")
    return ledger


def _last_loaded(deliveries: DataFrame) -> int | None:
    """Latest ``loaded_at`` among the deliveries (epoch microseconds), kept with the commit that applies them."""
    return deliveries.agg(F.max(F.unix_micros("loaded_at"))).first()[0]


def _inputs_digest(tables: LandTables) -> str:
    """Fingerprint of what the ledger is computed from besides the survey; it ignores the order of rows."""
    parts = None
    for name in ("evc", "evh", "evt", "soil", "veg_groups", "evt_reclass", "density", "rates"):
        table = getattr(tables, name)
        part = table.select(F.xxhash64(F.lit(name), *table.columns).cast("decimal(38,0)").alias("h"))
        parts = part if parts is None else parts.unionByName(part)
    row = parts.agg(F.sum("h").alias("h"), F.count(F.lit(1)).alias("n")).first()
    return f"{int(row.h or 0) & 0xFFFFFFFFFFFFFFFF:016x}-{row.n}"


def run_ledger_incremental_refresh(
    spark: SparkSession, root: str, cutoff: dt.datetime = DEFAULT_CUTOFF, out: str | None = None
) -> DataFrame:
    """Ledger of 2012, 2016 and 2019 built from deliveries before the cutoff, refreshed with all it lacks."""
    out = out or output_dir(spark, root, "ledger_refresh")
    survey = load_tables(spark, root).survey
    at = _cutoff_literal(cutoff)
    base = f"{out}/cutoff={_tag(cutoff)}"
    table = refresh_ledger(spark, root, base, new_rows=survey, initial=F.col("loaded_at") < at)
    return table.rows().select(*LEDGER_OUTPUT)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

_TOKENS = "('', ' ', 'NoData', 'NA')"

SURVEY_INGEST_SQL = f"""
WITH d AS (
    SELECT objectid, survey_year, loaded_at, ag_class, nitrogren_, organic, crop_list, count(*) AS copies
    FROM farm_survey GROUP BY ALL
), latest AS (SELECT objectid, survey_year, max(loaded_at) AS latest FROM farm_survey GROUP BY ALL)
SELECT d.objectid, d.survey_year, d.loaded_at AT TIME ZONE 'UTC' AS loaded_at,
       CASE WHEN ag_class IN {_TOKENS} THEN NULL ELSE ag_class END AS ag_class,
       CASE WHEN nitrogren_ IN {_TOKENS} THEN NULL ELSE nitrogren_ END AS nitrogen_cat,
       organic, crop_list, CAST(copies AS INTEGER) AS copies, d.loaded_at = l.latest AS is_current,
       coalesce((CASE WHEN ag_class IN {_TOKENS} THEN NULL ELSE ag_class END) IS NULL
                OR ag_class IN ('Barren / Fallow', 'Fodder', 'Greenhouse', 'Irrigated Pasture', 'Orchard',
                                'Pastureland', 'Row Crop', 'Vineyard'), false) AS known_class
FROM d JOIN latest l ON l.objectid = d.objectid AND l.survey_year = d.survey_year
"""

SURVEY_UPSERT_SQL = """
SELECT objectid, survey_year, ag_class, nitrogren_, organic, crop_list, loaded_at AT TIME ZONE 'UTC' AS loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY objectid, survey_year ORDER BY loaded_at DESC) AS rn FROM farm_survey
) WHERE rn = 1
"""

LATE_CORRECTION_REPORT_SQL = f"""
WITH t AS (
    SELECT objectid, survey_year, loaded_at,
           CASE WHEN ag_class IN {_TOKENS} THEN NULL ELSE ag_class END AS ag_class
    FROM farm_survey
), p AS (
    SELECT objectid, survey_year, count(DISTINCT loaded_at) AS n,
           arg_min_null(ag_class, loaded_at) AS first_class, arg_max_null(ag_class, loaded_at) AS current_class,
           CAST(floor((epoch_us(max(loaded_at)) - epoch_us(min(loaded_at))) / 86400000000) AS BIGINT) AS delay
    FROM t GROUP BY objectid, survey_year HAVING count(DISTINCT loaded_at) >= 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY survey_year, first_class, current_class ORDER BY delay) AS rn,
           count(*) OVER (PARTITION BY survey_year, first_class, current_class) AS cnt
    FROM p
)
SELECT survey_year, first_class, current_class, max(cnt) AS pixel_years,
       max(CASE WHEN rn = (cnt - 1) // 2 + 1 THEN delay END) AS median_delay_days
FROM ranked GROUP BY survey_year, first_class, current_class
"""

SURVEY_LOAD_MONITOR_SQL = """
SELECT time_bucket(INTERVAL 1 DAY, loaded_at AT TIME ZONE 'UTC') AS window_start, survey_year, count(*) AS row_count,
       count(DISTINCT objectid) AS distinct_pixels,
       count(*) FILTER (WHERE year(loaded_at AT TIME ZONE 'UTC') > survey_year) AS late_rows
FROM farm_survey GROUP BY ALL
"""

SURVEY_STREAM_FARM_ACREAGE_SQL = (
    LEDGER_CTES
    + """
SELECT survey_year, ag_class, count(*) AS pixels, CAST(count(*) AS DOUBLE) * 900.0::DOUBLE / 4047.0::DOUBLE AS acres
FROM survey_norm WHERE ag_class IS NOT NULL GROUP BY survey_year, ag_class
"""
)

LEDGER_INCREMENTAL_REFRESH_SQL = (
    LEDGER_CTES
    + """SELECT survey_year, pointid, land_class, aboveground_t_c, soil_t_c, n2o_t_co2e, source FROM ledger
WHERE survey_year IN (2012, 2016, 2019)"""
)


def _audit_sql(table: str, column: str, reference: str, within: str = "") -> str:
    group = f"{within}, {column}" if within else column
    return f"""
SELECT '{table}' AS table_name, '{column}' AS id_column, count(*) AS row_count,
       count(*) - count({column}) AS null_ids,
       (SELECT count(DISTINCT {column}) FROM {table}) AS distinct_ids,
       (SELECT count(*) FROM (SELECT {group} FROM {table} WHERE {column} IS NOT NULL GROUP BY ALL HAVING count(*) > 1))
           AS repeated_ids,
       (SELECT count(*) FROM (SELECT DISTINCT {column} AS id FROM {table} WHERE {column} IS NOT NULL)
        WHERE id NOT IN (SELECT id FROM {reference} WHERE id IS NOT NULL)) AS orphan_ids
FROM {table}"""


LAYER_KEY_AUDIT_SQL = (
    """
WITH common AS (
    SELECT objectid AS id FROM evc_pixels
    WHERE objectid IN (SELECT objectid FROM evh_pixels) AND objectid IN (SELECT objectid FROM evt_pixels)
), stack_points AS (
    SELECT pointid AS id FROM evt_pixels WHERE objectid IN (SELECT id FROM common)
), layer_points AS (SELECT pointid AS id FROM evt_pixels)
"""
    + "\nUNION ALL\n".join(
        [
            _audit_sql("evc_pixels", "objectid", "common"),
            _audit_sql("evh_pixels", "objectid", "common"),
            _audit_sql("evt_pixels", "objectid", "common"),
            _audit_sql("evt_pixels", "pointid", "stack_points"),
            _audit_sql("farm_survey", "objectid", "common", within="survey_year"),
            _audit_sql("soil_points", "pointid", "layer_points"),
            _audit_sql("pixel_coords", "pointid", "layer_points"),
        ]
    )
)

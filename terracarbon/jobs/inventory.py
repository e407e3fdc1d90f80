"""Inventory jobs: pixel ledger, land-class inventories and their exports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terracarbon.config import DEFAULT_FACTORS, SURVEY_YEARS, Factors
from terracarbon.jobs.ledger_sql import LEDGER_CTES, acres_sql, class_inventory_sql, exact_sum_sql, zero_sum_sql
from terracarbon.plans import inventory as inv
from terracarbon.session import output_dir
from terracarbon.sources.files import write_and_read, write_csv, write_table
from terracarbon.sources.releases import release
from terracarbon.sources.tables import LandTables, load_deliveries, load_tables


@dataclass(frozen=True)
class LedgerPlan:
    """Lazy frames of one ledger computation."""

    stack: DataFrame
    usable_stack: DataFrame
    quarantined: DataFrame
    survey: DataFrame
    overlay: DataFrame
    ledger: DataFrame


def ledger_plan(
    tables: LandTables,
    years: Sequence[int] | None = SURVEY_YEARS,
    factors: Factors = DEFAULT_FACTORS,
    rules: inv.SurveyRules = inv.DEFAULT_RULES,
    overlay: inv.OverlayOptions = inv.OverlayOptions(),
    stack: DataFrame | None = None,
) -> LedgerPlan:
    """Stack, overlay and ledger for ``years`` (None: every year surveyed) as one lazy plan."""
    if stack is None:
        stack = inv.vegetation_stack(tables.evc, tables.evh, tables.evt, tables.veg_groups, tables.evt_reclass)
    usable, quarantined = inv.split_repeated_pointids(stack)
    survey = inv.normalize_survey(tables.survey, years, rules)
    over = inv.overlay_landcover(usable, survey, overlay)
    ledger = inv.pixel_ledger(over, tables.soil, tables.density, tables.rates, factors)
    return LedgerPlan(stack, usable, quarantined, survey, over, ledger)


def ledger_for(spark: SparkSession, root: str, years: Sequence[int] | None = SURVEY_YEARS) -> DataFrame:
    """The lazy pixel ledger of ``years`` (all ledger columns, keyed by survey_year, pointid)."""
    return ledger_plan(load_tables(spark, root), years).ledger


def overlay_for(spark: SparkSession, root: str, years: Sequence[int] = SURVEY_YEARS) -> DataFrame:
    return ledger_plan(load_tables(spark, root), years).overlay


def build_ledger(
    spark: SparkSession,
    root: str,
    years: Sequence[int],
    out: str,
    factors: Factors = DEFAULT_FACTORS,
) -> tuple[DataFrame, DataFrame]:
    """Write stack, quarantine, overlay and ledger tables; return (overlay, ledger) as read back.

    Each written table cuts the lineage, so a lost executor only recomputes
    the stage it was running.  The stack is written with its per-pointid row
    count, so the quarantine report and the overlay are filters of one
    written table and the stack is shuffled by pointid once.
    """
    tables = load_tables(spark, root)
    stack = inv.vegetation_stack(tables.evc, tables.evh, tables.evt, tables.veg_groups, tables.evt_reclass)
    counted = write_and_read(inv.count_pointid_rows(stack), f"{out}/vegetation_stack")
    usable, quarantined = inv.split_counted(counted)
    write_table(quarantined, f"{out}/quarantine/repeated_pointids")
    survey = inv.normalize_survey(tables.survey, years)
    year_filter = F.col("survey_year").isin(*years)
    overlay = write_and_read(inv.overlay_landcover(usable, survey), f"{out}/overlay", ["survey_year"]).where(year_filter)
    ledger = inv.pixel_ledger(overlay, tables.soil, tables.density, tables.rates, factors)
    ledger = write_and_read(ledger, f"{out}/pixel_ledger", ["survey_year"]).where(year_filter)
    return overlay, ledger


def run_landscape_inventory(spark: SparkSession, root: str, year: int = 2016, out: str | None = None) -> DataFrame:
    """Land-class inventory of one survey year with urban trees and a Total row.

    Publishes the pixel ledger (partitioned by survey year), the class map
    CSV, the repeated-pointid quarantine and the inventory table.
    """
    out = out or output_dir(spark, root, "inventory")
    overlay, ledger = build_ledger(spark, root, [year], out)
    write_csv(overlay.select("pointid", "land_class"), f"{out}/class_map/survey_year={year}")
    summary = inv.class_inventory(ledger.drop("survey_year")).withColumn("survey_year", F.lit(year))
    written = write_and_read(summary, f"{out}/landscape_inventory", ["survey_year"])
    return written.where(F.col("survey_year") == year).drop("survey_year")


def run_multi_year_landscape_inventory(
    spark: SparkSession, root: str, years: Sequence[int] = SURVEY_YEARS, out: str | None = None
) -> DataFrame:
    """The land-class inventory of every survey year in one run, keyed by year."""
    out = out or output_dir(spark, root, "inventory")
    _, ledger = build_ledger(spark, root, years, out)
    summary = inv.class_inventory(ledger, by=["survey_year"])
    written = write_and_read(summary, f"{out}/landscape_inventory", ["survey_year"])
    return written.where(F.col("survey_year").isin(*years)).select(
        "survey_year", "land_class", "pixels", "acres", *inv.INVENTORY_MEASURES, "total_stock_t_c"
    )


def inventory_from_deliveries(
    spark: SparkSession, deliveries: Mapping[str, str | Sequence[str]], year: int = 2016
) -> DataFrame:
    """The land-class inventory of one survey year, computed from raw CSV deliveries alone.

    ``deliveries`` maps table names to files or folders.  Each table is
    parsed once, where the plan reads it.
    """
    return inv.class_inventory(ledger_plan(load_deliveries(spark, deliveries), [year]).ledger.drop("survey_year"))


def run_pixel_ledger(spark: SparkSession, root: str, year: int = 2016, out: str | None = None) -> DataFrame:
    """Per-pixel class, stocks, N2O and source of one year, written partitioned by year."""
    out = out or output_dir(spark, root, "inventory")
    tables = load_tables(spark, root)
    ledger = ledger_plan(tables, [year]).ledger
    written = write_and_read(ledger, f"{out}/pixel_ledger", ["survey_year"])
    return written.where(F.col("survey_year") == year).select(*inv.LEDGER_COLUMNS)


def run_vegetation_stack(spark: SparkSession, root: str) -> DataFrame:
    """Cover, height and type layers joined per pixel with groups, stratum key, class and nitrogen category."""
    t = load_tables(spark, root)
    return inv.vegetation_stack(t.evc, t.evh, t.evt, t.veg_groups, t.evt_reclass).select(
        *inv.VEGETATION_STACK_COLUMNS
    )


def run_normalize_survey(spark: SparkSession, root: str) -> DataFrame:
    """One current, rule-normalized farm class, nitrogen category and source per pixel and year."""
    return inv.normalize_survey(load_tables(spark, root).survey)


def run_overlay_landcover(spark: SparkSession, root: str, year: int = 2016) -> DataFrame:
    """Final land class, stratum key, nitrogen category and source of every overlaid pixel of a year."""
    return overlay_for(spark, root, [year]).drop("survey_year")


def run_class_map(spark: SparkSession, root: str, year: int = 2016, out: str | None = None) -> DataFrame:
    """Final class of every overlaid pixel (soil not required), released as CSV with NA for null.

    Returns the rows themselves: in the CSV a class that reads ``NA`` could not be told from none.
    """
    out = out or output_dir(spark, root, "inventory")
    class_map = write_and_read(overlay_for(spark, root, [year]).select("pointid", "land_class"), f"{out}/class_map_rows")
    release(spark, f"{out}/class_map_{year}", {"class_map": class_map})
    return class_map


def run_class_acreage(spark: SparkSession, root: str, year: int = 2016) -> DataFrame:
    """Pixels and acres of each land class for one survey year, with a Total row."""
    return inv.class_acreage(ledger_for(spark, root, [year]))


def run_working_lands_inventory(
    spark: SparkSession, root: str, years: Sequence[int] = SURVEY_YEARS, out: str | None = None
) -> DataFrame:
    """Farm-class inventory of every survey year in one plan; one folder per year, read back as one table."""
    out = out or output_dir(spark, root, "working_lands")
    table = inv.working_lands_inventory(ledger_for(spark, root, years))
    written = write_and_read(table, f"{out}/working_lands_inventory", ["survey_year"])
    return written.where(F.col("survey_year").isin(*years)).select(
        "survey_year",
        "land_class",
        "pixels",
        "sq_meters",
        "acres",
        *inv.INVENTORY_MEASURES,
        "total_stock_t_c",
    )


# Reference SQL (DuckDB) of the jobs above, at their default parameters.
LANDSCAPE_INVENTORY_SQL = LEDGER_CTES + class_inventory_sql("survey_year = 2016")

MULTI_YEAR_LANDSCAPE_INVENTORY_SQL = LEDGER_CTES + class_inventory_sql(
    "survey_year IN (2012, 2016, 2019)", by="survey_year"
)

PIXEL_LEDGER_SQL = (
    LEDGER_CTES
    + "SELECT pointid, land_class, aboveground_t_c, soil_t_c, n2o_t_co2e, source FROM ledger WHERE survey_year = 2016"
)

VEGETATION_STACK_SQL = (
    LEDGER_CTES
    + """SELECT objectid, pointid, cover_label, height_label, evt_name, cover_group, height_group, type_group,
       stratum_key, stack_class, stack_nitrogen FROM stack"""
)

NORMALIZE_SURVEY_SQL = (
    LEDGER_CTES
    + "SELECT pointid, survey_year, ag_class, nitrogen_cat, source, loaded_at AT TIME ZONE 'UTC' AS loaded_at FROM survey_norm"
)

OVERLAY_LANDCOVER_SQL = (
    LEDGER_CTES + "SELECT pointid, land_class, stratum_key, nitrogen_cat, source FROM overlay WHERE survey_year = 2016"
)

CLASS_MAP_SQL = LEDGER_CTES + "SELECT pointid, land_class FROM overlay WHERE survey_year = 2016"

CLASS_ACREAGE_SQL = (
    LEDGER_CTES
    + f"""
, classes AS (SELECT land_class, count(*) AS pixels FROM ledger WHERE survey_year = 2016 GROUP BY land_class)
SELECT land_class, pixels, {acres_sql('pixels')} AS acres FROM classes
UNION ALL
SELECT 'Total', CAST(sum(pixels) AS BIGINT), {acres_sql('sum(pixels)')} FROM classes
"""
)

WORKING_LANDS_INVENTORY_SQL = (
    LEDGER_CTES
    + f"""
, classes AS (
    SELECT survey_year, land_class, count(*) AS pixels,
           {zero_sum_sql('aboveground_t_c')} AS aboveground_t_c, {zero_sum_sql('soil_t_c')} AS soil_t_c,
           {zero_sum_sql('n2o_t_co2e')} AS n2o_t_co2e
    FROM ledger
    WHERE source = 'calag'
      AND land_class IN ('Fallow', 'Fodder', 'Greenhouse', 'Orchard', 'Pastureland', 'Row Crop', 'Vineyard')
    GROUP BY survey_year, land_class
), with_total AS (
    SELECT * FROM classes
    UNION ALL
    SELECT survey_year, 'Total', sum(pixels), {exact_sum_sql('aboveground_t_c')}, {exact_sum_sql('soil_t_c')},
           {exact_sum_sql('n2o_t_co2e')}
    FROM classes GROUP BY survey_year
)
SELECT survey_year, land_class, CAST(pixels AS BIGINT) AS pixels, CAST(pixels * 900 AS BIGINT) AS sq_meters,
       {acres_sql('pixels')} AS acres, aboveground_t_c, soil_t_c, n2o_t_co2e,
       aboveground_t_c + soil_t_c AS total_stock_t_c
FROM with_total
"""
)

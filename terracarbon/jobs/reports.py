"""Report jobs: practices, audits, ledger breakdowns, year-to-year changes and the legacy method."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terracarbon.config import ALL_CLASSES, LEGACY_FACTORS, SURVEY_YEARS
from terracarbon.jobs.baseline import BASELINE_PROJECTION_SQL, predicted_for
from terracarbon.jobs.inventory import (
    LANDSCAPE_INVENTORY_SQL,
    ledger_for,
    ledger_plan,
    run_landscape_inventory,
    run_multi_year_landscape_inventory,
)
from terracarbon.jobs.ledger_sql import LEDGER_CTES, acres_sql, class_inventory_sql, exact_sum_sql, zero_sum_sql
from terracarbon.plans import inventory as inv
from terracarbon.plans import reports as rp
from terracarbon.sources.tables import load_tables, read_table

DEFAULT_YEAR = 2016


def run_practice_potential(spark: SparkSession, root: str) -> DataFrame:
    """Full-adoption CO2e potential of all practices summed by crop, for 2016 and 2030 acres."""
    return rp.practice_potential(load_tables(spark, root).practices)


def run_practice_by_land_class(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Practice potentials of each land class, to compare with the class's acres and carbon stock."""
    crop_map = read_table(spark, root, "practice_crop_map")
    return rp.practice_by_land_class(
        run_practice_potential(spark, root), crop_map, run_landscape_inventory(spark, root, year)
    )


def run_adoption_scenarios(spark: SparkSession, root: str) -> DataFrame:
    """CO2e of every practice at 25, 50, 75 and 100 % adoption on 2016 and 2030 crop acres."""
    return rp.adoption_scenarios(load_tables(spark, root).practices)


def run_mitigation_scenarios(spark: SparkSession, root: str, forecast_year: int = 2030) -> DataFrame:
    """Baseline emissions of a forecast year beside what conservation practices would save on its acres."""
    predicted = predicted_for(spark, root, [forecast_year]).where(F.col("land_class") != ALL_CLASSES)
    forecast = predicted.groupBy("land_class").agg(
        F.max(F.when(F.col("variable") == "acres", F.col("value"))).alias("acres"),
        F.max(F.when(F.col("variable") == "noemit", F.col("value"))).alias("baseline_n2o"),
    )
    return rp.mitigation_scenarios(forecast, load_tables(spark, root).practices, read_table(spark, root, "practice_crop_map"))


def run_practice_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Long per-acre carbon and N2O coefficients by crop and practice code, orchards left out."""
    return rp.practice_coefficients(load_tables(spark, root).practices)


def run_lookup_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Type labels of the type layer that have no group in the type lookup, with pixel counts."""
    t = load_tables(spark, root)
    return rp.lookup_gaps(t.evt, t.veg_groups)


def run_distinct_label_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct labels (null counted once) and null presence of each vegetation layer."""
    t = load_tables(spark, root)
    return rp.distinct_label_counts([("cover", t.evc, "classnames"), ("height", t.evh, "classnames"), ("type", t.evt, "evt_name")])


def run_county_total_stock(spark: SparkSession, root: str, years: Sequence[int] = SURVEY_YEARS) -> DataFrame:
    """County totals of stocks, N2O and pixels per survey year, without the urban-tree addition."""
    return rp.county_totals(ledger_for(spark, root, years))


def run_source_split_summary(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Acres, stocks and emissions of each land class split by data source."""
    return rp.source_split(ledger_for(spark, root, [year]))


def run_emissions_by_nitrogen_category(spark: SparkSession, root: str, years: Sequence[int] = SURVEY_YEARS) -> DataFrame:
    """Pixels, acres and fertilizer N2O per survey year and nitrogen category, with rate coverage."""
    return rp.emissions_by_nitrogen(ledger_for(spark, root, years), load_tables(spark, root).rates)


def run_missing_density_strata(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Stratum keys whose pixels get no aboveground carbon, and whether the lookup lacks or nulls them."""
    return rp.missing_density_strata(ledger_for(spark, root, [year]), load_tables(spark, root).density)


def run_pixel_stock_histogram(spark: SparkSession, root: str, year: int = DEFAULT_YEAR, width: float = 0.1) -> DataFrame:
    """Pixels per land class and per-pixel total-stock bin, for distribution charts."""
    return rp.stock_histogram(ledger_for(spark, root, [year]), width)


def run_class_order_by_intensity(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Land classes ranked by mean carbon stock per pixel, for chart ordering."""
    return rp.class_order_by_intensity(ledger_for(spark, root, [year]))


def run_formatted_inventory_report(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Report text of the inventory: separators, two decimals and acre shares as percent labels."""
    return rp.formatted_inventory(run_landscape_inventory(spark, root, year))


def run_land_class_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Pixel land-class change matrix between consecutive survey years, in pixels and acres."""
    years = sorted({y for pair in rp.YEAR_PAIRS for y in pair})
    return rp.land_class_transitions(ledger_plan(load_tables(spark, root), years).overlay)


def run_stock_change_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Change in acres and total stock of every land class between consecutive survey years."""
    return rp.stock_change(run_multi_year_landscape_inventory(spark, root))


def run_stack_quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Stack rows whose pixel id is carried by more than one stack row; they are left out of every ledger."""
    t = load_tables(spark, root)
    stack = inv.vegetation_stack(t.evc, t.evh, t.evt, t.veg_groups, t.evt_reclass)
    _, quarantined = inv.split_repeated_pointids(stack)
    return quarantined.select("pointid", "objectid", "evt_name", "stack_class", "stratum_key")


def run_class_storage_intensity(spark: SparkSession, root: str) -> DataFrame:
    """Per-acre stocks and N2O of every land class and the Total row per survey year."""
    return rp.class_storage_intensity(run_multi_year_landscape_inventory(spark, root))


def run_farm_crop_mix(spark: SparkSession, root: str) -> DataFrame:
    """Crops grown on surveyed farm pixels per survey year and farm class, from the whole crop lists."""
    survey = load_tables(spark, root).survey
    current = inv.current_survey_rows(survey.select("objectid", "survey_year", "ag_class", "nitrogren_", "crop_list", "loaded_at"))
    normalized = inv.apply_survey_rules(current).join(
        current.select(F.col("objectid").alias("pointid"), "survey_year", "crop_list"), ["pointid", "survey_year"]
    )
    return rp.crop_mix(normalized)


def run_soil_stock_by_map_unit(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Where soil carbon sits: stock per soil map unit and land class for one survey year."""
    return rp.soil_stock_by_map_unit(ledger_for(spark, root, [year]), load_tables(spark, root).soil)


def legacy_ledger(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Pixel ledger of the earlier method: layer classes, survey-only nitrogen, t CO2e, no soil."""
    t = load_tables(spark, root)
    stack = inv.vegetation_stack(t.evc, t.evh, t.evt, t.veg_groups, t.evt_reclass)
    usable, _ = inv.split_repeated_pointids(stack)
    survey = inv.normalize_survey(t.survey, [year], inv.LEGACY_RULES)
    overlay = inv.overlay_landcover(usable, survey, inv.LEGACY_OVERLAY)
    ledger = inv.carbon_factors(overlay, t.density, t.rates, LEGACY_FACTORS)
    return ledger.withColumnRenamed("aboveground_t_c", "aboveground_t_co2e")


def run_legacy_inventory(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The earlier inventory method: layer classes, 1 % nitrogen loss, t CO2e, no soil, with totals."""
    return rp.legacy_inventory(legacy_ledger(spark, root, year))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

_RATE_SQL = """(coalesce(TRY_CAST(carbon AS DOUBLE), 0) + coalesce(TRY_CAST(n2o AS DOUBLE), 0)
                 + coalesce(TRY_CAST(ch4 AS DOUBLE), 0))"""

PRACTICE_POTENTIAL_SQL = f"""
SELECT crop, count(*) AS practices,
       {exact_sum_sql('acres_2016 * ' + _RATE_SQL)} AS potential_2016,
       {exact_sum_sql('acres_2030 * ' + _RATE_SQL)} AS potential_2030
FROM practices GROUP BY crop
"""

PRACTICE_BY_LAND_CLASS_SQL = f"""
SELECT m.land_class, count(*) AS crops, sum(p.practices)::BIGINT AS practices,
       sum(p.potential_2016) AS potential_2016, sum(p.potential_2030) AS potential_2030,
       any_value(i.acres) AS class_acres, any_value(i.total_stock_t_c) AS class_stock_t_c
FROM ({PRACTICE_POTENTIAL_SQL}) p
LEFT JOIN practice_crop_map m ON m.crop = p.crop
LEFT JOIN ({LANDSCAPE_INVENTORY_SQL}) i ON i.land_class = m.land_class
GROUP BY m.land_class
"""

ADOPTION_SCENARIOS_SQL = f"""
SELECT crop, practice, CAST(pct AS INTEGER) AS adoption_pct, CAST(yr AS INTEGER) AS acreage_year,
       CASE WHEN yr = 2016 THEN acres_2016 ELSE acres_2030 END AS acres,
       CASE WHEN yr = 2016 THEN acres_2016 ELSE acres_2030 END * {_RATE_SQL} * pct / 100.0 AS co2e
FROM practices, (VALUES (25), (50), (75), (100)) p(pct), (VALUES (2016), (2030)) y(yr)
"""

MITIGATION_SCENARIOS_SQL = f"""
WITH forecast AS (
    SELECT land_class, max(value) FILTER (variable = 'acres') AS acres, max(value) FILTER (variable = 'noemit') AS baseline_n2o
    FROM ({BASELINE_PROJECTION_SQL}) WHERE survey_year = 2030 AND land_class <> 'total_allclasses' GROUP BY land_class
), adopted AS (
    SELECT m.land_class, p.practice, {_RATE_SQL} AS rate
    FROM practices p JOIN practice_crop_map m ON m.crop = p.crop WHERE {_RATE_SQL} > 0
    QUALIFY row_number() OVER (PARTITION BY m.land_class ORDER BY {_RATE_SQL} DESC, p.practice) = 1
), scenarios AS (
    SELECT land_class, CAST(pct AS INTEGER) AS adoption_pct, acres, baseline_n2o, practice,
           CASE WHEN rate IS NULL OR acres < 0 THEN 0 ELSE acres * rate * pct / 100.0 END AS saving_co2e
    FROM forecast LEFT JOIN adopted USING (land_class), (VALUES (25), (50), (75), (100)) v(pct)
)
SELECT *, baseline_n2o - saving_co2e AS with_practices FROM scenarios
UNION ALL
SELECT 'total_allclasses', adoption_pct, sum(acres), sum(baseline_n2o), NULL, sum(saving_co2e), sum(baseline_n2o - saving_co2e)
FROM scenarios GROUP BY adoption_pct
"""

PRACTICE_COEFFICIENTS_SQL = """
WITH coded AS (
    SELECT crop, practice,
           CASE WHEN regexp_matches(practice, '\\([^)]*\\)') THEN regexp_extract(practice, '\\([^)]*\\)') END
               AS practice_code,
           TRY_CAST(carbon AS DOUBLE) AS carbon, TRY_CAST(n2o AS DOUBLE) AS n2o
    FROM practices WHERE crop <> 'Orchard'
), long AS (
    SELECT crop, practice, practice_code, 'carbon' AS gas, carbon AS coefficient FROM coded
    UNION ALL
    SELECT crop, practice, practice_code, 'n2o', n2o FROM coded
)
SELECT crop, gas, practice_code, practice, coefficient FROM (
    SELECT *, row_number() OVER (PARTITION BY crop, gas, practice_code ORDER BY practice) AS rn FROM long
) WHERE rn = 1
"""

LOOKUP_GAPS_SQL = """
SELECT evt_name, count(*) AS pixels FROM evt_pixels
WHERE evt_name IS NOT NULL
  AND evt_name NOT IN (SELECT class_name FROM veg_groups WHERE layer = 'type')
GROUP BY evt_name
"""

DISTINCT_LABEL_COUNTS_SQL = """
SELECT 'cover' AS layer, count(*) AS row_count,
       count(DISTINCT classnames) + CASE WHEN count(*) > count(classnames) THEN 1 ELSE 0 END AS labels,
       count(*) > count(classnames) AS has_null
FROM evc_pixels
UNION ALL
SELECT 'height', count(*), count(DISTINCT classnames) + CASE WHEN count(*) > count(classnames) THEN 1 ELSE 0 END,
       count(*) > count(classnames)
FROM evh_pixels
UNION ALL
SELECT 'type', count(*), count(DISTINCT evt_name) + CASE WHEN count(*) > count(evt_name) THEN 1 ELSE 0 END,
       count(*) > count(evt_name)
FROM evt_pixels
"""

COUNTY_TOTAL_STOCK_SQL = (
    LEDGER_CTES
    + f"""
SELECT survey_year, count(*) AS pixels, {acres_sql('count(*)')} AS acres,
       {zero_sum_sql('aboveground_t_c')} AS aboveground_t_c, {zero_sum_sql('soil_t_c')} AS soil_t_c,
       {zero_sum_sql('n2o_t_co2e')} AS n2o_t_co2e,
       {zero_sum_sql('aboveground_t_c')} + {zero_sum_sql('soil_t_c')} AS total_stock_t_c
FROM ledger WHERE survey_year IN (2012, 2016, 2019) GROUP BY survey_year
"""
)

SOURCE_SPLIT_SUMMARY_SQL = (
    LEDGER_CTES
    + f"""
SELECT land_class, source, count(*) AS pixels, {acres_sql('count(*)')} AS acres,
       {zero_sum_sql('aboveground_t_c')} AS aboveground_t_c, {zero_sum_sql('soil_t_c')} AS soil_t_c,
       {zero_sum_sql('n2o_t_co2e')} AS n2o_t_co2e
FROM ledger WHERE survey_year = 2016 GROUP BY land_class, source
"""
)

EMISSIONS_BY_NITROGEN_CATEGORY_SQL = (
    LEDGER_CTES
    + f"""
SELECT survey_year, nitrogen_cat, count(*) AS pixels, {acres_sql('count(*)')} AS acres,
       {zero_sum_sql('n2o_t_co2e')} AS n2o_t_co2e,
       coalesce(nitrogen_cat IN (SELECT nitrogen FROM nitrogen_rates), false) AS has_rate
FROM ledger WHERE survey_year IN (2012, 2016, 2019) GROUP BY survey_year, nitrogen_cat
"""
)

MISSING_DENSITY_STRATA_SQL = (
    LEDGER_CTES
    + f"""
SELECT stratum_key,
       CASE WHEN stratum_key IN (SELECT lf_key FROM carbon_density) THEN 'null density' ELSE 'no row' END AS reason,
       count(*) AS pixels, {acres_sql('count(*)')} AS acres, count(DISTINCT land_class) AS classes
FROM ledger WHERE survey_year = 2016 AND aboveground_t_c IS NULL GROUP BY stratum_key
"""
)

PIXEL_STOCK_HISTOGRAM_SQL = (
    LEDGER_CTES
    + """
SELECT land_class, bin_lower, count(*) AS pixels FROM (
    SELECT land_class,
           floor((coalesce(aboveground_t_c, 0.0) + coalesce(soil_t_c, 0.0)) / 0.1::DOUBLE) * 0.1::DOUBLE AS bin_lower
    FROM ledger WHERE survey_year = 2016
) GROUP BY land_class, bin_lower
"""
)

CLASS_ORDER_BY_INTENSITY_SQL = (
    LEDGER_CTES
    + f"""
, per_class AS (
    SELECT land_class, count(*) AS pixels,
           {exact_sum_sql('CASE WHEN aboveground_t_c IS NOT NULL AND soil_t_c IS NOT NULL THEN aboveground_t_c + soil_t_c END')}
             / count(CASE WHEN aboveground_t_c IS NOT NULL AND soil_t_c IS NOT NULL THEN 1 END) AS mean_stock
    FROM ledger WHERE survey_year = 2016 AND land_class IS NOT NULL GROUP BY land_class
)
SELECT land_class, pixels, mean_stock,
       CAST(row_number() OVER (ORDER BY mean_stock ASC NULLS LAST, land_class) AS INTEGER) AS rank_order
FROM per_class
"""
)

FORMATTED_INVENTORY_REPORT_SQL = (
    LEDGER_CTES
    + class_inventory_sql("survey_year = 2016").replace(
        "SELECT land_class, CAST(pixels AS BIGINT) AS pixels",
        ", inv AS (SELECT land_class, CAST(pixels AS BIGINT) AS pixels",
        1,
    )
    + """)
, shared AS (
    SELECT *, round_even(acres / (SELECT max(acres) FROM inv WHERE land_class = 'Total'), 4) AS acre_share FROM inv
)
SELECT land_class,
       CASE WHEN acres IS NOT NULL THEN format('{:,.2f}', acres) END AS acres_text,
       CASE WHEN total_stock_t_c IS NOT NULL THEN format('{:,.2f}', total_stock_t_c) END AS stock_text,
       CASE WHEN n2o_t_co2e IS NOT NULL THEN format('{:,.2f}', n2o_t_co2e) END AS n2o_text,
       acre_share,
       CASE WHEN acre_share IS NOT NULL THEN format('{:.2f}%', acre_share * 100) END AS share_text
FROM shared
"""
)

LAND_CLASS_TRANSITIONS_SQL = (
    LEDGER_CTES
    + f"""
SELECT CAST(a.survey_year AS INTEGER) AS from_year, CAST(b.survey_year AS INTEGER) AS to_year,
       a.land_class AS from_class, b.land_class AS to_class, count(*) AS pixels, {acres_sql('count(*)')} AS acres
FROM overlay a JOIN overlay b ON b.pointid = a.pointid
WHERE (a.survey_year, b.survey_year) IN ((2012, 2016), (2016, 2019))
GROUP BY ALL
"""
)

STOCK_CHANGE_BY_CLASS_SQL = (
    LEDGER_CTES
    + class_inventory_sql("survey_year IN (2012, 2016, 2019)", by="survey_year").replace(
        "SELECT survey_year, land_class, CAST(pixels AS BIGINT) AS pixels",
        ", inv AS (SELECT survey_year, land_class, CAST(pixels AS BIGINT) AS pixels",
        1,
    )
    + """)
, pairs AS (SELECT * FROM (VALUES (2012, 2016), (2016, 2019)) p(from_year, to_year))
, a AS (SELECT p.from_year, p.to_year, i.* FROM pairs p JOIN inv i ON i.survey_year = p.from_year)
, b AS (SELECT p.from_year, p.to_year, i.* FROM pairs p JOIN inv i ON i.survey_year = p.to_year)
SELECT CAST(coalesce(a.from_year, b.from_year) AS INTEGER) AS from_year,
       CAST(coalesce(a.to_year, b.to_year) AS INTEGER) AS to_year,
       CASE WHEN b.from_year IS NULL THEN a.land_class ELSE b.land_class END AS land_class,
       coalesce(b.acres, 0.0) - coalesce(a.acres, 0.0) AS acres_change,
       coalesce(b.total_stock_t_c, 0.0) - coalesce(a.total_stock_t_c, 0.0) AS stock_change,
       CASE WHEN coalesce(a.total_stock_t_c, 0.0) <> 0
            THEN (coalesce(b.total_stock_t_c, 0.0) - coalesce(a.total_stock_t_c, 0.0)) / a.total_stock_t_c END
           AS stock_pct_change
FROM a FULL JOIN b ON a.from_year = b.from_year AND a.to_year = b.to_year AND a.land_class IS NOT DISTINCT FROM b.land_class
"""
)

LEGACY_INVENTORY_SQL = (
    LEDGER_CTES
    + f"""
, legacy_survey AS (
    SELECT pointid, survey_year,
           CASE WHEN raw_class = 'Irrigated Pasture' THEN 'Fodder' ELSE raw_class END AS ag_class,
           CASE WHEN raw_class IS NULL THEN NULL
                WHEN raw_class IN ('Barren / Fallow', 'Greenhouse') THEN '0' ELSE raw_n END AS nitrogen_cat
    FROM survey_tokens WHERE survey_year = 2016
), legacy AS (
    SELECT coalesce(n.ag_class, u.reclass_16) AS land_class,
           d.w_total_mt_cha * 0.09::DOUBLE * 3.67::DOUBLE AS ab,
           coalesce(r.n_rate_lbs_acre * 0.222395::DOUBLE * 0.01::DOUBLE * 298.0::DOUBLE * 0.000453592::DOUBLE, 0.0) AS n2o
    FROM usable u JOIN legacy_survey n ON n.pointid = u.pointid
    LEFT JOIN dens d ON d.lf_key = CASE WHEN n.ag_class IS NOT NULL THEN n.ag_class ELSE u.stratum_key END
    LEFT JOIN rates r ON r.nitrogen = CASE WHEN n.ag_class IS NOT NULL THEN n.nitrogen_cat END
), classes AS (
    SELECT land_class, count(*) AS pixels, {zero_sum_sql('ab')} AS ab, {zero_sum_sql('n2o')} AS n2o
    FROM legacy GROUP BY land_class
), with_total AS (
    SELECT * FROM classes
    UNION ALL
    SELECT 'Total', sum(pixels), {exact_sum_sql('ab')}, {exact_sum_sql('n2o')} FROM classes
)
SELECT land_class, CAST(pixels AS BIGINT) AS pixels, {acres_sql('pixels')} AS acres, ab AS aboveground_t_co2e,
       n2o AS n2o_t_co2e,
       coalesce(land_class IN ('Agriculture', 'Fodder', 'Greenhouse', 'Orchard', 'Row Crop', 'Vineyard'), false) AS farm
FROM with_total
"""
)

STACK_QUARANTINE_REPORT_SQL = (
    LEDGER_CTES
    + """SELECT pointid, objectid, evt_name, stack_class, stratum_key FROM stack
WHERE pointid IN (SELECT pointid FROM stack WHERE pointid IS NOT NULL GROUP BY pointid HAVING count(*) > 1)"""
)

CLASS_STORAGE_INTENSITY_SQL = (
    LEDGER_CTES
    + class_inventory_sql("survey_year IN (2012, 2016, 2019)", by="survey_year").replace(
        "SELECT survey_year, land_class, CAST(pixels AS BIGINT) AS pixels",
        ", inv AS (SELECT survey_year, land_class, CAST(pixels AS BIGINT) AS pixels",
        1,
    )
    + """)
SELECT survey_year, land_class, acres,
       CASE WHEN acres <> 0 THEN aboveground_t_c / acres END AS aboveground_per_acre,
       CASE WHEN acres <> 0 THEN soil_t_c / acres END AS soil_per_acre,
       CASE WHEN acres <> 0 THEN total_stock_t_c / acres END AS stock_per_acre,
       CASE WHEN acres <> 0 THEN n2o_t_co2e / acres END AS n2o_per_acre
FROM inv
"""
)

FARM_CROP_MIX_SQL = (
    LEDGER_CTES
    + f"""
, crops AS (
    SELECT DISTINCT n.pointid, n.survey_year, n.ag_class, unnest(string_split(c.crop_list, '; ')) AS crop
    FROM survey_norm n JOIN survey_current c ON c.objectid = n.pointid AND c.survey_year = n.survey_year
    WHERE n.ag_class IS NOT NULL AND c.crop_list IS NOT NULL
)
SELECT survey_year, ag_class, crop, count(*) AS pixels, {acres_sql('count(*)')} AS acres
FROM crops WHERE crop <> '' GROUP BY ALL
"""
)

SOIL_STOCK_BY_MAP_UNIT_SQL = (
    LEDGER_CTES
    + f"""
SELECT s.mukey, l.land_class, count(*) AS pixels, {acres_sql('count(*)')} AS acres,
       {zero_sum_sql('l.soil_t_c')} AS soil_t_c,
       {zero_sum_sql('l.soil_t_c')} / ({acres_sql('count(*)')}) AS soil_per_acre
FROM ledger l JOIN soil_points s ON s.pointid = l.pointid
WHERE l.survey_year = 2016
GROUP BY s.mukey, l.land_class
"""
)

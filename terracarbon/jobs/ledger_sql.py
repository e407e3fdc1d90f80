"""Reference SQL of the pixel ledger, written independently of the DataFrame plan.

The statements run on DuckDB over the raw tables registered as views under
their table names, and the tests compare each job with them.  ``LEDGER_CTES``
defines ``stack``, ``usable``, ``survey_norm``, ``overlay`` and ``ledger``
(every survey year) for the statements that build on it.
"""

LEDGER_CTES = """
WITH grp AS (
    SELECT layer, class_name, min(group_code) AS group_code FROM veg_groups GROUP BY layer, class_name
), rc AS (
    SELECT evt, min(reclass_category) AS reclass_category, min(n_category) AS n_category
    FROM evt_reclass GROUP BY evt
), dens AS (
    SELECT lf_key, min(w_total_mt_cha) AS w_total_mt_cha FROM carbon_density GROUP BY lf_key
), rates AS (
    SELECT nitrogen, min(n_rate_lbs_acre) AS n_rate_lbs_acre FROM nitrogen_rates GROUP BY nitrogen
), stack AS (
    SELECT t.objectid, t.pointid,
           c.classnames AS cover_label, h.classnames AS height_label, t.evt_name,
           gc.group_code AS cover_group, gh.group_code AS height_group, gt.group_code AS type_group,
           coalesce(gt.group_code, 'NA') || coalesce(gh.group_code, 'NA') || coalesce(gc.group_code, 'NA')
               AS stratum_key,
           rc.reclass_category AS stack_class, rc.n_category AS stack_nitrogen, t.reclass_16
    FROM evt_pixels t
    JOIN evh_pixels h ON h.objectid = t.objectid
    JOIN evc_pixels c ON c.objectid = t.objectid
    LEFT JOIN grp gc ON gc.layer = 'cover' AND gc.class_name = c.classnames
    LEFT JOIN grp gh ON gh.layer = 'height' AND gh.class_name = h.classnames
    LEFT JOIN grp gt ON gt.layer = 'type' AND gt.class_name = t.evt_name
    LEFT JOIN rc ON rc.evt = t.evt_name
), usable AS (
    SELECT * FROM stack
    WHERE pointid IN (SELECT pointid FROM stack WHERE pointid IS NOT NULL GROUP BY pointid HAVING count(*) = 1)
), survey_current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY objectid, survey_year ORDER BY loaded_at DESC) AS rn
        FROM farm_survey
    ) WHERE rn = 1
), survey_tokens AS (
    SELECT objectid AS pointid, survey_year, loaded_at,
           CASE WHEN ag_class IN ('', ' ', 'NoData', 'NA') THEN NULL ELSE ag_class END AS raw_class,
           CASE WHEN nitrogren_ IN ('', ' ', 'NoData', 'NA') THEN NULL ELSE nitrogren_ END AS raw_n
    FROM survey_current
), survey_norm AS (
    SELECT pointid, survey_year,
           CASE raw_class WHEN 'Irrigated Pasture' THEN 'Fodder' WHEN 'Barren / Fallow' THEN 'Fallow'
                ELSE raw_class END AS ag_class,
           CASE WHEN raw_class IS NULL THEN NULL
                WHEN raw_class = 'Pastureland' AND survey_year IN (2012, 2016) THEN 'Field Crops'
                WHEN raw_class IN ('Barren / Fallow', 'Greenhouse') THEN '0'
                ELSE raw_n END AS nitrogen_cat,
           CASE WHEN raw_class IS NULL THEN 'landfire' ELSE 'calag' END AS source,
           loaded_at
    FROM survey_tokens
), overlay AS (
    SELECT n.survey_year, u.pointid,
           CASE coalesce(n.ag_class, u.stack_class)
                WHEN 'Barren / Fallow' THEN 'Fallow' WHEN 'Wetland' THEN 'Riparian/Wetland'
                WHEN 'Irrigated Pasture' THEN 'Fodder'
                ELSE coalesce(n.ag_class, u.stack_class) END AS land_class,
           CASE WHEN n.ag_class IS NOT NULL THEN n.ag_class ELSE u.stratum_key END AS stratum_key,
           CASE WHEN n.ag_class IS NOT NULL THEN n.nitrogen_cat ELSE u.stack_nitrogen END AS nitrogen_cat,
           n.source
    FROM usable u JOIN survey_norm n ON n.pointid = u.pointid
), ledger AS (
    SELECT o.survey_year, o.pointid, o.land_class,
           d.w_total_mt_cha * 0.09::DOUBLE AS aboveground_t_c,
           s.soc0_30 * 900.0::DOUBLE / 1000000.0::DOUBLE AS soil_t_c,
           coalesce(r.n_rate_lbs_acre * 0.222395::DOUBLE * 0.0175::DOUBLE * 298.0::DOUBLE
                    * 0.000453592::DOUBLE, 0.0) AS n2o_t_co2e,
           o.source, o.stratum_key, o.nitrogen_cat
    FROM overlay o
    JOIN soil_points s ON s.pointid = o.pointid
    LEFT JOIN dens d ON d.lf_key = o.stratum_key
    LEFT JOIN rates r ON r.nitrogen = o.nitrogen_cat
)
"""


def exact_sum_sql(expr: str) -> str:
    """SQL twin of the library's exact, null-skipping sum."""
    return f"CAST(sum(CAST({expr} AS DECIMAL(38,18))) AS DOUBLE)"


def zero_sum_sql(expr: str) -> str:
    return f"coalesce({exact_sum_sql(expr)}, 0.0)"


def acres_sql(pixels: str) -> str:
    return f"CAST({pixels} AS DOUBLE) * 900.0::DOUBLE / 4047.0::DOUBLE"


def class_inventory_sql(ledger_filter: str, by: str = "") -> str:
    """Per-class inventory with urban trees and a Total row, over ``ledger`` rows matching the filter."""
    by_cols = f"{by}, " if by else ""
    group_by_total = f"GROUP BY {by}" if by else ""
    return f"""
, classes AS (
    SELECT {by_cols}land_class, count(*) AS pixels,
           {zero_sum_sql('aboveground_t_c')} AS ab, {zero_sum_sql('soil_t_c')} AS soil,
           {zero_sum_sql('n2o_t_co2e')} AS n2o
    FROM ledger WHERE {ledger_filter} GROUP BY {by_cols}land_class
), adjusted AS (
    SELECT {by_cols}land_class, pixels,
           CASE WHEN land_class = 'Developed'
                THEN ab + {acres_sql('pixels')} * 114.8730627::DOUBLE / 3.67::DOUBLE ELSE ab END AS aboveground_t_c,
           soil AS soil_t_c, n2o AS n2o_t_co2e
    FROM classes
), with_total AS (
    SELECT * FROM adjusted
    UNION ALL
    SELECT {by_cols}'Total' AS land_class, sum(pixels) AS pixels,
           {exact_sum_sql('aboveground_t_c')}, {exact_sum_sql('soil_t_c')}, {exact_sum_sql('n2o_t_co2e')}
    FROM adjusted {group_by_total}
)
SELECT {by_cols}land_class, CAST(pixels AS BIGINT) AS pixels, {acres_sql('pixels')} AS acres,
       aboveground_t_c, soil_t_c, n2o_t_co2e, aboveground_t_c + soil_t_c AS total_stock_t_c
FROM with_total
"""


def inventory_cte(name: str, ledger_filter: str) -> str:
    """A CTE ``name`` holding the per-class inventory (with Total) of the filtered ledger."""
    return f"""
, {name}_classes AS (
    SELECT land_class, count(*) AS pixels,
           {zero_sum_sql('aboveground_t_c')} AS ab, {zero_sum_sql('soil_t_c')} AS soil,
           {zero_sum_sql('n2o_t_co2e')} AS n2o
    FROM ledger WHERE {ledger_filter} GROUP BY land_class
), {name}_adjusted AS (
    SELECT land_class, pixels,
           CASE WHEN land_class = 'Developed'
                THEN ab + {acres_sql('pixels')} * 114.8730627::DOUBLE / 3.67::DOUBLE ELSE ab END AS aboveground_t_c,
           soil AS soil_t_c, n2o AS n2o_t_co2e
    FROM {name}_classes
), {name}_total AS (
    SELECT * FROM {name}_adjusted
    UNION ALL
    SELECT 'Total', sum(pixels), {exact_sum_sql('aboveground_t_c')}, {exact_sum_sql('soil_t_c')},
           {exact_sum_sql('n2o_t_co2e')}
    FROM {name}_adjusted
), {name} AS (
    SELECT land_class, CAST(pixels AS BIGINT) AS pixels, {acres_sql('pixels')} AS acres,
           aboveground_t_c, soil_t_c, n2o_t_co2e, aboveground_t_c + soil_t_c AS total_stock_t_c
    FROM {name}_total
)
"""


# Working-lands chain: farm classes per year, rangeland, panel, long series,
# trend lines and predictions at 2012, 2016, 2019 and 2030.
WORKING_LANDS_CTES = f"""
, wl_classes AS (
    SELECT survey_year, land_class, count(*) AS pixels,
           {zero_sum_sql('aboveground_t_c')} AS aboveground_t_c, {zero_sum_sql('soil_t_c')} AS soil_t_c,
           {zero_sum_sql('n2o_t_co2e')} AS n2o_t_co2e
    FROM ledger
    WHERE source = 'calag'
      AND land_class IN ('Fallow', 'Fodder', 'Greenhouse', 'Orchard', 'Pastureland', 'Row Crop', 'Vineyard')
    GROUP BY survey_year, land_class
), wl_panel AS (
    SELECT survey_year, land_class, {acres_sql('pixels')} AS acres, aboveground_t_c, soil_t_c, n2o_t_co2e,
           aboveground_t_c + soil_t_c AS total_stock_t_c
    FROM wl_classes
)
{inventory_cte('inv2016', 'survey_year = 2016')}
, range_parts AS (
    SELECT land_class,
           CASE WHEN land_class = 'Grassland' THEN 234716.086::DOUBLE
                ELSE 586047.0::DOUBLE - 234716.086::DOUBLE END AS w,
           CASE WHEN acres <> 0 THEN aboveground_t_c / acres END AS ab_pa,
           CASE WHEN acres <> 0 THEN soil_t_c / acres END AS soil_pa,
           acres > 0 AS has_acres
    FROM inv2016 WHERE land_class IN ('Grassland', 'Shrubland')
), range_blend AS (
    SELECT
        CASE WHEN count(DISTINCT land_class) = 2 AND coalesce(bool_and(has_acres), false)
                  AND count(ab_pa) = count(*)
             THEN {exact_sum_sql('ab_pa * w')} / {exact_sum_sql('w')} END AS ab_pa,
        CASE WHEN count(DISTINCT land_class) = 2 AND coalesce(bool_and(has_acres), false)
                  AND count(soil_pa) = count(*)
             THEN {exact_sum_sql('soil_pa * w')} / {exact_sum_sql('w')} END AS soil_pa
    FROM range_parts
), rangeland AS (
    SELECT y.survey_year, 'Rangeland' AS land_class, y.acres,
           b.ab_pa * y.acres AS aboveground_t_c, b.soil_pa * y.acres AS soil_t_c, 0.0::DOUBLE AS n2o_t_co2e,
           b.ab_pa * y.acres + b.soil_pa * y.acres AS total_stock_t_c
    FROM (VALUES (2012, 584125.0::DOUBLE), (2016, 586047.0::DOUBLE), (2019, 573678.0::DOUBLE)) y(survey_year, acres)
    CROSS JOIN range_blend b
), panel AS (
    SELECT * FROM wl_panel UNION ALL SELECT * FROM rangeland
), long_classes AS (
    SELECT survey_year, 'acres' AS variable, land_class, acres AS value FROM panel
    UNION ALL SELECT survey_year, 'abvgc', land_class, aboveground_t_c FROM panel
    UNION ALL SELECT survey_year, 'soilc', land_class, soil_t_c FROM panel
    UNION ALL SELECT survey_year, 'noemit', land_class, n2o_t_co2e FROM panel
    UNION ALL SELECT survey_year, 'net', land_class, total_stock_t_c FROM panel
), observed AS (
    SELECT * FROM long_classes
    UNION ALL
    SELECT survey_year, variable, 'total_allclasses',
           CASE WHEN count(value) = count(*) THEN {exact_sum_sql('value')} END
    FROM long_classes GROUP BY survey_year, variable
), trends AS (
    SELECT variable, land_class, count(*) AS n_points,
           CASE WHEN count(DISTINCT survey_year) > 1 THEN regr_slope(value, survey_year::DOUBLE) ELSE 0.0 END AS slope,
           avg(value) AS mean_value, avg(survey_year::DOUBLE) AS mean_year
    FROM observed WHERE land_class <> 'total_allclasses' AND value IS NOT NULL
    GROUP BY variable, land_class
), coefficients AS (
    SELECT variable, land_class, n_points, slope, mean_value - slope * mean_year AS intercept FROM trends
), predicted_classes AS (
    SELECT y.survey_year, c.variable, c.land_class, c.intercept + c.slope * y.survey_year AS value
    FROM coefficients c CROSS JOIN (VALUES (2012), (2016), (2019), (2030)) y(survey_year)
), predicted AS (
    SELECT * FROM predicted_classes
    UNION ALL
    SELECT survey_year, variable, 'total_allclasses', {exact_sum_sql('value')}
    FROM predicted_classes GROUP BY survey_year, variable
)
"""

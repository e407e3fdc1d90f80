"""Working-lands baseline jobs: panel, series, trend lines, projections and dashboard series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terracarbon.config import ALL_CLASSES, SERIES_MEASURES, SURVEY_YEARS, WIDE_CLASSES, RangelandParams
from terracarbon.jobs.inventory import ledger_for
from terracarbon.jobs.ledger_sql import LEDGER_CTES, WORKING_LANDS_CTES, exact_sum_sql
from terracarbon.plans import baseline as bl
from terracarbon.plans import inventory as inv
from terracarbon.session import output_dir
from terracarbon.sources.files import read_csv, write_and_read
from terracarbon.sources.releases import release
from terracarbon.sources.tables import load_tables

SERIES_SCHEMA = "survey_year INT, variable STRING, land_class STRING, value DOUBLE"


def _working_lands_and_inventory(spark: SparkSession, root: str, params: RangelandParams) -> tuple[DataFrame, DataFrame]:
    """Yearly farm-class inventory and the rangeland year's class inventory, from one written ledger."""
    years = sorted(set(SURVEY_YEARS) | {params.inventory_year})
    ledger = write_and_read(
        ledger_for(spark, root, years), f"{output_dir(spark, root, 'baseline')}/pixel_ledger", ["survey_year"]
    ).where(F.col("survey_year").isin(*years))
    working = inv.working_lands_inventory(ledger.where(F.col("survey_year").isin(*SURVEY_YEARS)))
    inventory = inv.class_inventory(ledger.where(F.col("survey_year") == params.inventory_year).drop("survey_year"))
    return working, inventory


def panel_for(spark: SparkSession, root: str, params: RangelandParams = RangelandParams()) -> DataFrame:
    """The working-lands panel, checkpointed.

    The panel is a few rows per class and year; checkpointing it means every
    series, fit and projection derived from it reads those rows instead of
    recomputing the pixel ledger once per branch.
    """
    working, inventory = _working_lands_and_inventory(spark, root, params)
    return bl.working_lands_panel(working, bl.rangeland_estimate(inventory, params)).checkpoint()


def observed_for(spark: SparkSession, root: str, panel: DataFrame | None = None) -> DataFrame:
    return bl.observed_series(panel if panel is not None else panel_for(spark, root))


def coefficients_for(spark: SparkSession, root: str, panel: DataFrame | None = None) -> DataFrame:
    return bl.trend_coefficients(observed_for(spark, root, panel))


def predicted_for(
    spark: SparkSession, root: str, years: Sequence[int] = (2012, 2016, 2019, 2030), panel: DataFrame | None = None
) -> DataFrame:
    return bl.baseline_projection(coefficients_for(spark, root, panel), years)


def _export_csv(spark: SparkSession, df: DataFrame, out: str, name: str, schema: str) -> DataFrame:
    """Release one table as a headed CSV folder, which becomes the current one, and return what it holds."""
    return read_csv(spark, release(spark, f"{out}/{name}", {name: df})[name], schema)


def run_rangeland_estimate(spark: SparkSession, root: str, params: RangelandParams = RangelandParams()) -> DataFrame:
    """Rangeland stocks per survey year from blended grassland and shrubland per-acre stocks."""
    _, inventory = _working_lands_and_inventory(spark, root, params)
    return bl.rangeland_estimate(inventory, params)


def run_working_lands_panel(spark: SparkSession, root: str) -> DataFrame:
    """Yearly farm-class rows and rangeland rows stacked into one panel, without totals."""
    return panel_for(spark, root)


def run_storage_intensity(spark: SparkSession, root: str) -> DataFrame:
    """Per-acre stocks and N2O of every working-land class and survey year."""
    return bl.storage_intensity(panel_for(spark, root))


def run_observed_series(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Observed long series with all-class totals, exported as a headed CSV folder."""
    out = out or output_dir(spark, root, "baseline")
    return _export_csv(spark, observed_for(spark, root), out, "observed_series", SERIES_SCHEMA)


def run_observed_series_wide(spark: SparkSession, root: str) -> DataFrame:
    """The observed panel as one row per survey year and one column per measure and class."""
    observed = observed_for(spark, root).where(F.col("land_class") != ALL_CLASSES)
    return bl.series_to_wide(observed)


def run_trend_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line of value on year for every working-lands measure and class."""
    return coefficients_for(spark, root)


def run_baseline_projection(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each series' line at 2012, 2016, 2019 and 2030 with all-class totals, exported as CSV."""
    out = out or output_dir(spark, root, "baseline")
    return _export_csv(spark, predicted_for(spark, root), out, "baseline_projection", SERIES_SCHEMA)


def run_baseline_projection_wide(spark: SparkSession, root: str) -> DataFrame:
    """The baseline projection as one row per prediction year and one column per measure and class."""
    predicted = predicted_for(spark, root).where(F.col("land_class") != ALL_CLASSES)
    return bl.series_to_wide(predicted)


def run_annual_projection(spark: SparkSession, root: str, first_year: int = 2012, last_year: int = 2050) -> DataFrame:
    """Every working-lands trend line evaluated for each calendar year of a range."""
    return bl.annual_projection(coefficients_for(spark, root), first_year, last_year)


def run_fit_vs_observed(spark: SparkSession, root: str) -> DataFrame:
    """Observed and fitted values of every working-lands series and year, with residuals."""
    panel = panel_for(spark, root)
    observed = observed_for(spark, root, panel)
    return bl.fit_vs_observed(observed, bl.baseline_projection(bl.trend_coefficients(observed)))


def stock_series_for(spark: SparkSession, root: str, series: str = "observed", panel: DataFrame | None = None) -> DataFrame:
    if series == "observed":
        return bl.stock_series(observed_for(spark, root, panel))
    if series == "predicted":
        return bl.stock_series(predicted_for(spark, root, panel=panel))
    raise ValueError(f"series must be 'observed' or 'predicted', not {series!r}")


def run_stock_series(spark: SparkSession, root: str, series: str = "observed") -> DataFrame:
    """Dashboard series with display labels, net replaced by total stock."""
    return stock_series_for(spark, root, series)


def run_splice_forecast(spark: SparkSession, root: str, forecast_year: int = 2030, out: str | None = None) -> DataFrame:
    """Observed dashboard series plus the forecast year's projections, exported as CSV."""
    out = out or output_dir(spark, root, "baseline")
    panel = panel_for(spark, root)
    spliced = bl.splice_forecast(
        stock_series_for(spark, root, "observed", panel), stock_series_for(spark, root, "predicted", panel), forecast_year
    )
    return _export_csv(spark, spliced, out, "splice_forecast", SERIES_SCHEMA + ", is_forecast BOOLEAN")


def run_baseline_backtest(
    spark: SparkSession, root: str, forecast_year: int = 2030, params: RangelandParams = RangelandParams()
) -> DataFrame:
    """Baseline refitted after each survey year found in the deliveries, with its forecasts and later observations."""
    home = f"{output_dir(spark, root, 'baseline')}/every_year"
    ledger = write_and_read(ledger_for(spark, root, None), home, ["survey_year"])
    inventory = inv.class_inventory(ledger.where(F.col("survey_year") == params.inventory_year).drop("survey_year"))
    surveyed = load_tables(spark, root).survey.select("survey_year").distinct()
    rangeland = bl.rangeland_estimate(inventory, params).join(F.broadcast(surveyed), "survey_year", "left_semi")
    panel = bl.working_lands_panel(inv.working_lands_inventory(ledger), rangeland).checkpoint()
    return bl.backtest(bl.observed_series(panel), forecast_year)


def run_composition_units(
    spark: SparkSession, root: str, year: int = 2019, variable: str = "acres", units: int = 200
) -> DataFrame:
    """Each working-land class's share of a measure and that share in half-percent units summing to 200."""
    return bl.composition_units(observed_for(spark, root), year, variable, units)


def run_pct_change_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Relative change of every working-lands measure and class from the previous survey year."""
    return bl.pct_change(observed_for(spark, root))


# Reference SQL (DuckDB) at default parameters.
_BASE = LEDGER_CTES + WORKING_LANDS_CTES

RANGELAND_ESTIMATE_SQL = _BASE + "SELECT * FROM rangeland"
WORKING_LANDS_PANEL_SQL = _BASE + "SELECT * FROM panel"
STORAGE_INTENSITY_SQL = (
    _BASE
    + """SELECT survey_year, land_class, acres,
       CASE WHEN acres <> 0 THEN aboveground_t_c / acres END AS aboveground_per_acre,
       CASE WHEN acres <> 0 THEN soil_t_c / acres END AS soil_per_acre,
       CASE WHEN acres <> 0 THEN total_stock_t_c / acres END AS stock_per_acre,
       CASE WHEN acres <> 0 THEN n2o_t_co2e / acres END AS n2o_per_acre
FROM panel"""
)
OBSERVED_SERIES_SQL = _BASE + "SELECT * FROM observed"
TREND_COEFFICIENTS_SQL = _BASE + "SELECT variable, land_class, n_points, slope, intercept FROM coefficients"
BASELINE_PROJECTION_SQL = _BASE + "SELECT * FROM predicted"


def _wide_sql(source: str) -> str:
    cells = ",\n       ".join(
        f"max(CASE WHEN variable = '{m}' AND replace(lower(land_class), ' ', '_') = '{c}' THEN value END) AS {m}_{c}"
        for m, _ in SERIES_MEASURES
        for c in WIDE_CLASSES
    )
    return f"SELECT survey_year,\n       {cells}\nFROM {source} WHERE land_class <> 'total_allclasses' GROUP BY survey_year"


OBSERVED_SERIES_WIDE_SQL = _BASE + _wide_sql("observed")
BASELINE_PROJECTION_WIDE_SQL = _BASE + _wide_sql("predicted")

FIT_VS_OBSERVED_SQL = (
    _BASE
    + """SELECT coalesce(o.survey_year, p.survey_year) AS survey_year, coalesce(o.variable, p.variable) AS variable,
       coalesce(o.land_class, p.land_class) AS land_class, o.value AS observed, p.value AS fitted,
       o.value - p.value AS residual
FROM observed o FULL JOIN predicted p
  ON o.survey_year = p.survey_year AND o.variable = p.variable AND o.land_class = p.land_class"""
)

ANNUAL_PROJECTION_SQL = (
    _BASE
    + f""", annual AS (
    SELECT y.year::INTEGER AS year, c.variable, c.land_class, c.intercept + c.slope * y.year AS value
    FROM coefficients c CROSS JOIN range(2012, 2051) y(year)
)
SELECT * FROM annual
UNION ALL
SELECT year, variable, 'total_allclasses', CAST(sum(CAST(value AS DECIMAL(38,18))) AS DOUBLE)
FROM annual GROUP BY year, variable"""
)

PCT_CHANGE_BY_CLASS_SQL = (
    _BASE
    + """, lagged AS (
    SELECT *, lag(survey_year) OVER w AS previous_year, lag(value) OVER w AS previous_value
    FROM observed WINDOW w AS (PARTITION BY variable, land_class ORDER BY survey_year)
)
SELECT survey_year, variable, land_class, value, previous_year, previous_value,
       CASE WHEN previous_value <> 0 THEN (value - previous_value) / previous_value END AS pct_change
FROM lagged"""
)

_TITLE = (
    "CASE WHEN land_class = 'total_allclasses' THEN 'Total (all classes)' "
    "ELSE array_to_string(list_transform(string_split(lower(land_class), ' '), "
    "lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') END"
)


def _stock_sql(source: str, name: str) -> str:
    return f""", {name} AS (
    SELECT survey_year, variable, {_TITLE} AS land_class, value FROM (
        SELECT survey_year, variable, land_class, value FROM {source} WHERE variable <> 'net'
        UNION ALL
        SELECT survey_year, 'total_stock', land_class,
               max(CASE WHEN variable = 'soilc' THEN value END) + max(CASE WHEN variable = 'abvgc' THEN value END)
        FROM {source} GROUP BY survey_year, land_class
    )
)
"""


STOCK_SERIES_SQL = _BASE + _stock_sql("observed", "stock_observed") + "SELECT * FROM stock_observed"

SPLICE_FORECAST_SQL = (
    _BASE
    + _stock_sql("observed", "stock_observed")
    + _stock_sql("predicted", "stock_predicted")
    + """SELECT *, false AS is_forecast FROM stock_observed
UNION ALL
SELECT p.*, true FROM stock_predicted p
WHERE p.survey_year = 2030 AND NOT EXISTS (
    SELECT 1 FROM stock_observed o
    WHERE o.survey_year = p.survey_year AND o.variable = p.variable AND o.land_class = p.land_class)"""
)

COMPOSITION_UNITS_SQL = (
    _BASE
    + """, comp AS (
    SELECT land_class, value, coalesce(value > 0, false) AS part FROM observed
    WHERE survey_year = 2019 AND variable = 'acres' AND land_class <> 'total_allclasses'
), comp_total AS (
    SELECT CAST(sum(CAST(CASE WHEN part THEN value END AS DECIMAL(38,18))) AS DOUBLE) AS total FROM comp
), comp_share AS (
    SELECT c.*, CASE WHEN part THEN value / total END AS share FROM comp c CROSS JOIN comp_total
), comp_base AS (
    SELECT *, floor(share * 200) AS base, share * 200 - floor(share * 200) AS rem FROM comp_share
), comp_rank AS (
    SELECT *, 200 - sum(base) OVER () AS missing,
           row_number() OVER (ORDER BY part DESC, rem DESC NULLS LAST, land_class) AS rk
    FROM comp_base
)
SELECT land_class, value, share,
       CAST(CASE WHEN part THEN base + CASE WHEN rk <= missing THEN 1 ELSE 0 END ELSE 0 END AS INTEGER) AS units
FROM comp_rank"""
)

BASELINE_BACKTEST_SQL = (
    LEDGER_CTES
    + WORKING_LANDS_CTES
    + f"""
, years AS (SELECT DISTINCT survey_year FROM farm_survey)
, known AS (
    SELECT y.survey_year AS as_of_year, o.* FROM observed o JOIN years y ON o.survey_year <= y.survey_year
    WHERE o.land_class <> 'total_allclasses' AND o.value IS NOT NULL
), fits AS (
    SELECT as_of_year, variable, land_class, count(*) AS n_points, avg(value) AS y, avg(survey_year::DOUBLE) AS x,
           CASE WHEN count(DISTINCT survey_year) > 1 THEN regr_slope(value, survey_year::DOUBLE) ELSE 0.0 END AS slope
    FROM known GROUP BY ALL
), targets AS (SELECT survey_year AS target_year FROM years UNION SELECT 2030)
, classes AS (
    SELECT as_of_year, target_year, variable, land_class, n_points, y + slope * (target_year - x) AS forecast
    FROM fits JOIN targets ON target_year > as_of_year
), every AS (
    SELECT * FROM classes
    UNION ALL
    SELECT as_of_year, target_year, variable, 'total_allclasses', NULL, {exact_sum_sql('forecast')} FROM classes
    GROUP BY as_of_year, target_year, variable
)
SELECT e.*, o.value AS observed
FROM every e LEFT JOIN observed o
  ON o.survey_year = e.target_year AND o.variable = e.variable AND o.land_class = e.land_class
"""
)

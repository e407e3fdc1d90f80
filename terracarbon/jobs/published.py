"""Jobs about published figures: the release of all results tables, and how past inventories read at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terracarbon.config import ALL_CLASSES, SURVEY_YEARS, RangelandParams
from terracarbon.jobs.inventory import build_ledger
from terracarbon.jobs.ledger_sql import LEDGER_CTES, class_inventory_sql
from terracarbon.plans import baseline as bl
from terracarbon.plans import inventory as inv
from terracarbon.plans import restatement as rs
from terracarbon.session import output_dir
from terracarbon.sources.files import write_and_read
from terracarbon.sources.releases import manifest, release
from terracarbon.sources.tables import load_tables


def results_tables(
    spark: SparkSession, root: str, year: int, out: str, params: RangelandParams = RangelandParams()
) -> dict[str, DataFrame]:
    """Every results table, all derived from one written overlay and ledger."""
    years = sorted({*SURVEY_YEARS, year, params.inventory_year})
    overlay, ledger = build_ledger(spark, root, years, out)

    def of(table: DataFrame, one: int) -> DataFrame:
        return table.where(F.col("survey_year") == one).drop("survey_year")

    working = write_and_read(
        inv.working_lands_inventory(ledger.where(F.col("survey_year").isin(*SURVEY_YEARS))), f"{out}/working_lands"
    )
    rangeland = bl.rangeland_estimate(inv.class_inventory(of(ledger, params.inventory_year)), params)
    panel = bl.working_lands_panel(working, rangeland).checkpoint()
    observed = bl.observed_series(panel)
    predicted = bl.baseline_projection(bl.trend_coefficients(observed))
    each_class = F.col("land_class") != ALL_CLASSES
    return {
        "pixel_ledger": of(ledger, year).select(*inv.LEDGER_COLUMNS),
        "class_map": of(overlay, year).select("pointid", "land_class"),
        "landscape_inventory": inv.class_inventory(of(ledger, year)),
        "working_lands_inventory": working,
        "storage_intensity": bl.storage_intensity(panel),
        "observed_series": observed,
        "observed_series_wide": bl.series_to_wide(observed.where(each_class)),
        "baseline_projection": predicted,
        "baseline_projection_wide": bl.series_to_wide(predicted.where(each_class)),
        "splice_forecast": bl.splice_forecast(bl.stock_series(observed), bl.stock_series(predicted)),
    }


def run_publish_results(spark: SparkSession, root: str, year: int = 2016, out: str | None = None) -> DataFrame:
    """Publish all results tables as one release of CSV folders; returns its manifest.

    The release with its manifest replaces the one before only once every table is written.
    """
    out = out or output_dir(spark, root, "results")
    tables = results_tables(spark, root, year, f"{out}/work")
    entries = write_and_read(manifest(tables), f"{out}/work/manifest")
    release(spark, f"{out}/release", {**tables, "manifest": entries.coalesce(1)})
    return entries


def run_inventory_as_published(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every survey year's inventory as it stood on each 1 January since its first delivery."""
    out = out or output_dir(spark, root, "as_published")
    t = load_tables(spark, root)
    usable, _ = inv.split_repeated_pointids(inv.vegetation_stack(t.evc, t.evh, t.evt, t.veg_groups, t.evt_reclass))
    intervals = rs.survey_intervals(rs.valid_deliveries(t.survey))
    overlay = inv.overlay_landcover(usable, intervals, keys=rs.INTERVAL)
    ledger = inv.pixel_ledger(overlay, t.soil, t.density, t.rates, keys=rs.INTERVAL)
    return write_and_read(rs.inventory_as_published(ledger, t.survey), f"{out}/inventory")


# A date is written into the survey year (20180000 + 2016 is the survey of 2016 as of 2018), so that
# the ledger's own statements keep the dates apart.
INVENTORY_AS_PUBLISHED_SQL = (
    LEDGER_CTES.replace(
        "WITH ",
        """WITH spans AS (
    SELECT survey_year, year(min(loaded_at AT TIME ZONE 'UTC')) + 1 AS first,
           (SELECT year(max(loaded_at AT TIME ZONE 'UTC')) + 1 FROM farm_survey) AS last
    FROM farm_survey GROUP BY survey_year
), dates AS (SELECT survey_year, unnest(range(first, last + 1)) AS as_of FROM spans)
, delivered AS (
    SELECT f.* REPLACE (as_of * 10000 + f.survey_year AS survey_year)
    FROM farm_survey f JOIN dates d ON d.survey_year = f.survey_year
     AND f.loaded_at AT TIME ZONE 'UTC' < make_timestamp(d.as_of, 1, 1, 0, 0, 0.0)
), """,
        1,
    )
    .replace("        FROM farm_survey\n    ) WHERE", "        FROM delivered\n    ) WHERE")
    .replace("survey_year IN (2012, 2016)", "survey_year % 10000 IN (2012, 2016)")
    + class_inventory_sql("true", by="survey_year").replace(
        "SELECT survey_year, land_class, CAST(",
        "SELECT CAST(survey_year % 10000 AS INT) AS survey_year, make_date(survey_year // 10000, 1, 1) AS as_of, land_class, CAST(",
    )
)

"""Estimate jobs: approximate quantiles and distinct counts, sampled inventory, soil imputation, farm forecast."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terracarbon.config import SURVEY_YEARS
from terracarbon.jobs.inventory import ledger_for, ledger_plan
from terracarbon.plans import estimates as est
from terracarbon.plans import inventory as inv
from terracarbon.session import checkpoint_dir
from terracarbon.sources.tables import load_tables

DEFAULT_YEAR = 2016


def run_approx_stock_quantiles(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Exact pixel counts and approximate deciles and median of per-pixel total stock per land class."""
    return est.stock_quantiles(ledger_for(spark, root, [year]))


def run_approx_distinct_strata(spark: SparkSession, root: str, years: Sequence[int] = SURVEY_YEARS) -> DataFrame:
    """Estimated distinct pixels and stratum keys per survey year and land class (HLL sketches)."""
    return est.approx_distinct(ledger_plan(load_tables(spark, root), years).overlay)


def run_sampled_inventory_estimate(
    spark: SparkSession, root: str, year: int = DEFAULT_YEAR, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Class acres and stocks of one year estimated from a 10 % pixel sample, with 95 % intervals."""
    return est.sampled_inventory(ledger_for(spark, root, [year]), fraction, seed)


# ---------------------------------------------------------------------------
# Soil carbon imputation

SOIL_LEVELS = ("evt_name", "type_group")


def soil_frame(spark: SparkSession, root: str) -> DataFrame:
    """Stack pixels with a pointid, their features and their soil value (null when missing)."""
    t = load_tables(spark, root)
    stack = inv.vegetation_stack(t.evc, t.evh, t.evt, t.veg_groups, t.evt_reclass).where(F.col("pointid").isNotNull())
    soil = t.soil.select("pointid", "mukey", "soc0_30")
    return stack.join(soil, "pointid", "left")


def impute_soil(pixels: DataFrame, train: DataFrame, levels: Sequence[str] = SOIL_LEVELS) -> DataFrame:
    """Predicted soil carbon for ``pixels`` from medians learned on ``train``, one row per pointid."""
    upper = train.agg(F.max("soc0_30")).first()[0] or 0.0
    model = est.fit_soil_medians(train, levels)
    scored = est.apply_soil_medians(pixels, model, upper)
    return scored.groupBy("pointid").agg(F.min_by("predicted_soc0_30", "objectid").alias("predicted_soc0_30"))


def run_soil_carbon_imputation(spark: SparkSession, root: str) -> DataFrame:
    """Soil carbon for stack pixels whose soil row is missing or null."""
    checkpoint_dir(spark)
    pixels = soil_frame(spark, root).checkpoint()
    train = pixels.where(F.col("soc0_30").isNotNull())
    targets = pixels.where(F.col("soc0_30").isNull())
    return impute_soil(targets, train)


# ---------------------------------------------------------------------------
# Farm status forecast

FARM_LEVELS = (("f16", "f12", "stack_class"), ("f16", "f12"), ("f16",))


def farm_frame(spark: SparkSession, root: str, target_year: int = 2019, past: Sequence[int] = (2012, 2016)) -> DataFrame:
    """Pixels of the target year's overlay with label, stack class and past survey status.

    A past status is the normalized farm class, else 'landfire' for a
    surveyed non-farm pixel, else 'absent' when the year has no row.
    """
    plan = ledger_plan(load_tables(spark, root), [*past, target_year])
    target = plan.overlay.where(F.col("survey_year") == target_year).select(
        "pointid", (F.col("source") == "calag").alias("label")
    )
    stack = plan.usable_stack.select("pointid", "stack_class", "type_group")
    frame = target.join(stack, "pointid", "left")
    for year in past:
        tag = f"f{str(year)[-2:]}"
        status = plan.survey.where(F.col("survey_year") == year).select(
            "pointid", F.coalesce(F.col("ag_class"), F.col("source")).alias(tag)
        )
        frame = frame.join(status, "pointid", "left").withColumn(tag, F.coalesce(F.col(tag), F.lit("absent")))
    return frame


FORECAST_FOLDS = 5


def forecast_farm(rows: DataFrame, train: DataFrame, levels=FARM_LEVELS) -> DataFrame:
    model = est.fit_farm_table(train, levels)
    scored = est.apply_farm_table(rows, model)
    return scored.select(
        "pointid", "farm_probability", (F.col("farm_probability") >= 0.5).alias("is_farm")
    )


def run_farm_class_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Farm probability of every pixel of the 2019 overlay, learned from 2012 and 2016 status.

    Pixels are scored in folds by tables of the other folds, so no pixel's own label reaches its score.
    """
    checkpoint_dir(spark)
    fold = F.floor(est.unit_hash(F.col("pointid"), seed=5) * FORECAST_FOLDS)
    frame = farm_frame(spark, root).withColumn("_fold", fold).checkpoint()
    scored = [
        forecast_farm(frame.where(F.col("_fold") == i), frame.where(F.col("_fold") != i)) for i in range(FORECAST_FOLDS)
    ]
    return reduce(DataFrame.unionByName, scored)

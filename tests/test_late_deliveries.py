"""Stored survey tables stay complete: late rows with old timestamps, replaced files, changed inputs."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from terracarbon.functions.columns import number_or_null
from terracarbon.jobs import inventory, survey
from terracarbon.sources.tables import SCHEMAS
from tests.conftest import data_root


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture
def county(spark, tmp_path):
    """A copy of the small county whose survey lacks its first pixels' 2016 deliveries."""
    root = tmp_path / "county"
    root.mkdir()
    for name in sorted(set(SCHEMAS) - {"farm_survey"}):
        shutil.copyfile(os.path.join(data_root("sf0.001"), f"{name}.parquet"), root / f"{name}.parquet")
    whole = spark.read.parquet(os.path.join(data_root("sf0.001"), "farm_survey.parquet"))
    late = (F.col("objectid") % 400 == 0) & (F.col("survey_year") == 2016)

    def deliver(rows):
        # One file, replaced under its old name.
        rows.toPandas().astype({"survey_year": "int32"}).to_parquet(
            root / "farm_survey.parquet", coerce_timestamps="us", index=False
        )

    deliver(whole.where(~late))
    return str(root), lambda: deliver(whole)


def test_upsert_takes_late_rows_with_old_times(spark, county, tmp_path):
    root, deliver_all = county
    before = survey.run_survey_upsert(spark, root, out=str(tmp_path / "out")).count()
    deliver_all()
    spark.catalog.clearCache()
    after = survey.run_survey_upsert(spark, root, out=str(tmp_path / "out"))
    fresh = survey.run_survey_upsert(spark, root, out=str(tmp_path / "fresh"))
    assert after.count() > before
    assert _rows(after) == _rows(fresh)


def test_ledger_refresh_takes_late_rows_and_changed_soil(spark, county, tmp_path):
    root, deliver_all = county
    out = str(tmp_path / "out")
    survey.run_ledger_incremental_refresh(spark, root, out=out).count()
    deliver_all()
    refreshed = survey.run_ledger_incremental_refresh(spark, root, out=out)
    assert _rows(refreshed) == _rows(survey.run_ledger_incremental_refresh(spark, root, out=str(tmp_path / "fresh")))
    soil = spark.read.parquet(f"{root}/soil_points.parquet").withColumn("soc0_30", F.col("soc0_30") * 2).toPandas()
    soil.to_parquet(f"{root}/soil_points.parquet", index=False)
    total = refreshed.agg(F.sum("soil_t_c")).first()[0]
    doubled = survey.run_ledger_incremental_refresh(spark, root, out=out).agg(F.sum("soil_t_c")).first()[0]
    assert doubled == pytest.approx(2 * total)


def test_acreage_stream_reads_a_replaced_file(spark, county, tmp_path):
    root, deliver_all = county
    out = str(tmp_path / "out")
    survey.run_survey_stream_farm_acreage(spark, root, out=out).count()
    deliver_all()
    again = survey.run_survey_stream_farm_acreage(spark, root, out=out)
    assert _rows(again) == _rows(survey.run_survey_stream_farm_acreage(spark, root, out=str(tmp_path / "fresh")))


def test_year_without_rows_is_empty(spark, tmp_path):
    root = data_root("sf0.001")
    assert inventory.run_pixel_ledger(spark, root, year=2014).count() == 0
    assert inventory.run_class_acreage(spark, root, year=2014).where("pixels IS NULL").count() == 0
    assert inventory.run_working_lands_inventory(spark, root, years=[2014]).count() == 0


def test_only_decimal_numbers_are_numbers(spark):
    texts = ["1.5", " -2 ", "1e3", ".5", "NaN", "Infinity", "1d", "2f", "N.E.**", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(number_or_null("t")).collect()
    assert [r[0] for r in rows] == [1.5, -2.0, 1000.0, 0.5] + [None] * 7

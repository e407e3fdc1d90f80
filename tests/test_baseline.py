"""Baseline jobs against reference SQL, plus anchors and laws of the trend plans."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from terracarbon.jobs import baseline as J
from terracarbon.plans import baseline as bl

from .conftest import assert_same_rows, data_root, duck_frame

CASES = [
    ("rangeland_estimate", J.run_rangeland_estimate, J.RANGELAND_ESTIMATE_SQL, ["survey_year"]),
    ("working_lands_panel", J.run_working_lands_panel, J.WORKING_LANDS_PANEL_SQL, ["survey_year", "land_class"]),
    ("storage_intensity", J.run_storage_intensity, J.STORAGE_INTENSITY_SQL, ["survey_year", "land_class"]),
    ("observed_series", J.run_observed_series, J.OBSERVED_SERIES_SQL, ["survey_year", "variable", "land_class"]),
    ("observed_series_wide", J.run_observed_series_wide, J.OBSERVED_SERIES_WIDE_SQL, ["survey_year"]),
    ("trend_coefficients", J.run_trend_coefficients, J.TREND_COEFFICIENTS_SQL, ["variable", "land_class"]),
    ("baseline_projection", J.run_baseline_projection, J.BASELINE_PROJECTION_SQL, ["survey_year", "variable", "land_class"]),
    ("baseline_projection_wide", J.run_baseline_projection_wide, J.BASELINE_PROJECTION_WIDE_SQL, ["survey_year"]),
    ("annual_projection", J.run_annual_projection, J.ANNUAL_PROJECTION_SQL, ["year", "variable", "land_class"]),
    ("fit_vs_observed", J.run_fit_vs_observed, J.FIT_VS_OBSERVED_SQL, ["survey_year", "variable", "land_class"]),
    ("pct_change_by_class", J.run_pct_change_by_class, J.PCT_CHANGE_BY_CLASS_SQL, ["survey_year", "variable", "land_class"]),
    ("stock_series", J.run_stock_series, J.STOCK_SERIES_SQL, ["survey_year", "variable", "land_class"]),
    ("splice_forecast", J.run_splice_forecast, J.SPLICE_FORECAST_SQL, ["survey_year", "variable", "land_class"]),
    ("composition_units", J.run_composition_units, J.COMPOSITION_UNITS_SQL, ["land_class"]),
]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, dataset, name, job, sql, key):
    root = data_root(dataset)
    got = job(spark, root).toPandas()
    expected = duck_frame(root, sql)
    assert_same_rows(got, expected, key, rel=1e-8, abs_tol=1e-6)


def test_rangeland_blend_anchor(spark):
    inventory = spark.createDataFrame(
        [
            ("Grassland", 239987.99110452188, 676689.8808960036, 3543562.3876019954),
            ("Shrubland", 804518.161601186, 18591734.12824817, 6228164.287682991),
        ],
        "land_class string, acres double, aboveground_t_c double, soil_t_c double",
    )
    rows = {r.survey_year: r for r in bl.rangeland_estimate(inventory).collect()}
    assert math.isclose(rows[2016].aboveground_t_c / 586047, 14.98307302300588, rel_tol=1e-9)
    assert math.isclose(rows[2016].soil_t_c / 586047, 10.554686240566861, rel_tol=1e-9)
    assert rows[2012].acres == 584125 and rows[2019].n2o_t_co2e == 0.0


def test_rangeland_missing_class_gives_null_stocks(spark):
    inventory = spark.createDataFrame(
        [("Grassland", 10.0, 5.0, 5.0)], "land_class string, acres double, aboveground_t_c double, soil_t_c double"
    )
    rows = bl.rangeland_estimate(inventory).collect()
    assert len(rows) == 3 and all(r.aboveground_t_c is None and r.total_stock_t_c is None for r in rows)


def _series(spark, rows):
    return spark.createDataFrame(rows, "survey_year int, variable string, land_class string, value double")


def test_projection_anchors_and_negative_forecast(spark):
    series = _series(
        spark,
        [
            (2012, "acres", "Pastureland", 4010.303928836175),
            (2016, "acres", "Pastureland", 2541.2157153446997),
            (2019, "acres", "Pastureland", 1725.9451445515197),
            (2012, "acres", "Rangeland", 584125.0),
            (2016, "acres", "Rangeland", 586047.0),
            (2019, "acres", "Rangeland", 573678.0),
        ],
    )
    pred = {
        (r.survey_year, r.land_class): r.value
        for r in bl.baseline_projection(bl.trend_coefficients(series)).collect()
    }
    assert math.isclose(pred[(2030, "Pastureland")], -1950.0570993531728, rel_tol=1e-9)
    assert math.isclose(pred[(2016, "Rangeland")], 580821.4054054059, rel_tol=1e-9)
    assert math.isclose(pred[(2030, "Rangeland")], 561420.4324324289, rel_tol=1e-9)
    assert math.isclose(pred[(2030, "total_allclasses")], pred[(2030, "Pastureland")] + pred[(2030, "Rangeland")])


def test_trend_laws(spark):
    series = _series(spark, [(2012, "v", "A", 1.0), (2016, "v", "A", 4.0), (2019, "v", "A", 2.5), (2016, "v", "B", 7.0)])
    shifted = series.withColumn("value", F.col("value") + 100.0)
    a = {r.land_class: r for r in bl.trend_coefficients(series).collect()}
    b = {r.land_class: r for r in bl.trend_coefficients(shifted).collect()}
    mean_year, mean_value = (2012 + 2016 + 2019) / 3, 7.5 / 3
    assert math.isclose(a["A"].intercept + a["A"].slope * mean_year, mean_value, rel_tol=1e-12)
    assert math.isclose(b["A"].slope, a["A"].slope, rel_tol=1e-9)
    assert math.isclose(b["A"].intercept - a["A"].intercept, 100.0, rel_tol=1e-9)
    assert a["B"].slope == 0.0 and a["B"].intercept == 7.0 and a["B"].n_points == 1


def test_composition_units_sum_and_ties(spark):
    series = _series(
        spark,
        [
            (2019, "acres", "b", 1.0),
            (2019, "acres", "a", 1.0),
            (2019, "acres", "c", 1.0),
            (2019, "acres", "z", 0.0),
            (2019, "acres", "n", None),
        ],
    )
    rows = {r.land_class: r for r in bl.composition_units(series).collect()}
    assert sum(r.units for r in rows.values()) == 200
    assert rows["a"].units == 67 and rows["b"].units == 67 and rows["c"].units == 66
    assert rows["z"].units == 0 and rows["z"].share is None and rows["n"].units == 0


def test_pct_change_percent_form(spark):
    series = spark.createDataFrame(
        [(2012, "acres", "Orchard", 10.0), (2016, "acres", "Orchard", 15.0), (2019, "acres", "Orchard", None)],
        "survey_year INT, variable STRING, land_class STRING, value DOUBLE",
    )
    got = {r.survey_year: r.pct_change for r in bl.pct_change(series, percent=True, first_as_zero=True).collect()}
    assert got == {2012: 0.0, 2016: 50.0, 2019: None}
    plain = {r.survey_year: r.pct_change for r in bl.pct_change(series).collect()}
    assert plain == {2012: None, 2016: 0.5, 2019: None}

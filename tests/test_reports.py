"""Report jobs against reference SQL, plus anchors and laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from terracarbon.jobs import inventory as I
from terracarbon.jobs import reports as J
from terracarbon.plans.reports import mitigation_scenarios

from .conftest import assert_same_rows, data_root, duck_frame

CASES = [
    ("practice_potential", J.run_practice_potential, J.PRACTICE_POTENTIAL_SQL, ["crop"]),
    ("practice_by_land_class", J.run_practice_by_land_class, J.PRACTICE_BY_LAND_CLASS_SQL, ["land_class"]),
    ("adoption_scenarios", J.run_adoption_scenarios, J.ADOPTION_SCENARIOS_SQL, ["crop", "practice", "adoption_pct", "acreage_year"]),
    ("mitigation_scenarios", J.run_mitigation_scenarios, J.MITIGATION_SCENARIOS_SQL, ["land_class", "adoption_pct"]),
    ("practice_coefficients", J.run_practice_coefficients, J.PRACTICE_COEFFICIENTS_SQL, ["crop", "gas", "practice_code"]),
    ("lookup_gaps", J.run_lookup_gaps, J.LOOKUP_GAPS_SQL, ["evt_name"]),
    ("distinct_label_counts", J.run_distinct_label_counts, J.DISTINCT_LABEL_COUNTS_SQL, ["layer"]),
    ("county_total_stock", J.run_county_total_stock, J.COUNTY_TOTAL_STOCK_SQL, ["survey_year"]),
    ("source_split_summary", J.run_source_split_summary, J.SOURCE_SPLIT_SUMMARY_SQL, ["land_class", "source"]),
    ("emissions_by_nitrogen_category", J.run_emissions_by_nitrogen_category, J.EMISSIONS_BY_NITROGEN_CATEGORY_SQL, ["survey_year", "nitrogen_cat"]),
    ("missing_density_strata", J.run_missing_density_strata, J.MISSING_DENSITY_STRATA_SQL, ["stratum_key"]),
    ("pixel_stock_histogram", J.run_pixel_stock_histogram, J.PIXEL_STOCK_HISTOGRAM_SQL, ["land_class", "bin_lower"]),
    ("class_order_by_intensity", J.run_class_order_by_intensity, J.CLASS_ORDER_BY_INTENSITY_SQL, ["land_class"]),
    ("formatted_inventory_report", J.run_formatted_inventory_report, J.FORMATTED_INVENTORY_REPORT_SQL, ["land_class"]),
    ("land_class_transitions", J.run_land_class_transitions, J.LAND_CLASS_TRANSITIONS_SQL, ["from_year", "to_year", "from_class", "to_class"]),
    ("stock_change_by_class", J.run_stock_change_by_class, J.STOCK_CHANGE_BY_CLASS_SQL, ["from_year", "to_year", "land_class"]),
    ("legacy_inventory", J.run_legacy_inventory, J.LEGACY_INVENTORY_SQL, ["land_class"]),
    ("stack_quarantine_report", J.run_stack_quarantine_report, J.STACK_QUARANTINE_REPORT_SQL, ["objectid"]),
    ("class_storage_intensity", J.run_class_storage_intensity, J.CLASS_STORAGE_INTENSITY_SQL, ["survey_year", "land_class"]),
    ("farm_crop_mix", J.run_farm_crop_mix, J.FARM_CROP_MIX_SQL, ["survey_year", "ag_class", "crop"]),
    ("soil_stock_by_map_unit", J.run_soil_stock_by_map_unit, J.SOIL_STOCK_BY_MAP_UNIT_SQL, ["mukey", "land_class"]),
]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, dataset, name, job, sql, key):
    root = data_root(dataset)
    got = job(spark, root).toPandas()
    expected = duck_frame(root, sql)
    assert_same_rows(got, expected, key, rel=1e-9, abs_tol=1e-6)


def test_practices_of_a_class_share_its_acres(spark):
    """Made-up classes: two equal practices, one that only emits, and negative forecast acres."""
    forecast = spark.createDataFrame(
        [("Orchard", 100.0, 50.0), ("Vineyard", 10.0, 5.0), ("Fodder", -4.0, 2.0)], "land_class STRING, acres DOUBLE, baseline_n2o DOUBLE"
    )
    rows = [("a", "Mulch", 0.5, "0.1", ""), ("a", "Hedge", 0.4, "0.2", None), ("b", "Till", -1.0, "N.E.", "0"), ("c", "Mulch", 1.0, "0", "0")]
    practices = spark.createDataFrame(rows, "crop STRING, practice STRING, carbon DOUBLE, n2o STRING, ch4 STRING")
    crops = spark.createDataFrame([("a", "Orchard"), ("b", "Vineyard"), ("c", "Fodder")], "crop STRING, land_class STRING")
    got = {r.land_class: r for r in mitigation_scenarios(forecast, practices, crops, [50]).collect()}
    assert (got["Orchard"].practice, got["Vineyard"].practice, got["Fodder"].practice) == ("Hedge", None, "Mulch")
    assert [got[c].saving_co2e for c in ("Vineyard", "Fodder")] == [0, 0]
    assert got["Orchard"].saving_co2e == pytest.approx(30) and got["Orchard"].with_practices == pytest.approx(20)
    assert got["total_allclasses"].acres == pytest.approx(106) and got["total_allclasses"].with_practices == pytest.approx(27)


def test_adoption_anchor(spark):
    # Made-up practice row carrying the published anchor values.
    df = spark.createDataFrame(
        [("Crop", "Practice (PRC 1)", 77583.82686, 77583.82686, 0.495, "-0.1", "0")],
        "crop STRING, practice STRING, acres_2016 DOUBLE, acres_2030 DOUBLE, carbon DOUBLE, n2o STRING, ch4 STRING",
    )
    from terracarbon.plans.reports import adoption_scenarios

    row = adoption_scenarios(df).where("adoption_pct = 25 AND acreage_year = 2016").first()
    assert row.co2e == pytest.approx(7661.402902, abs=1e-6)


def test_source_split_sums_to_class_acreage(spark):
    root = data_root("odd")
    split = J.run_source_split_summary(spark, root).groupBy("land_class").agg(F.sum("pixels").alias("pixels"))
    acreage = I.run_class_acreage(spark, root).where(F.col("land_class").isNull() | (F.col("land_class") != "Total"))
    assert_same_rows(split.toPandas(), acreage.select("land_class", "pixels").toPandas(), ["land_class"])


def test_transitions_sum_to_from_year_counts(spark):
    root = data_root("odd")
    got = J.run_land_class_transitions(spark, root).where("from_year = 2012")
    total = got.agg(F.sum("pixels")).first()[0]
    overlay = I.overlay_for(spark, root, [2012, 2016])
    both = overlay.groupBy("pointid").count().where("count = 2").count()
    assert total == both

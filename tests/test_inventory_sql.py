"""Inventory jobs against their reference SQL, on clean and on odd tables."""

from __future__ import annotations

import pytest

from terracarbon.jobs import inventory as J

from .conftest import assert_same_rows, data_root, duck_frame

CASES = [
    ("landscape_inventory", J.run_landscape_inventory, J.LANDSCAPE_INVENTORY_SQL, ["land_class"]),
    ("multi_year", J.run_multi_year_landscape_inventory, J.MULTI_YEAR_LANDSCAPE_INVENTORY_SQL, ["survey_year", "land_class"]),
    ("pixel_ledger", J.run_pixel_ledger, J.PIXEL_LEDGER_SQL, ["pointid"]),
    ("vegetation_stack", J.run_vegetation_stack, J.VEGETATION_STACK_SQL, ["objectid"]),
    ("normalize_survey", J.run_normalize_survey, J.NORMALIZE_SURVEY_SQL, ["pointid", "survey_year"]),
    ("overlay_landcover", J.run_overlay_landcover, J.OVERLAY_LANDCOVER_SQL, ["pointid"]),
    ("class_map", J.run_class_map, J.CLASS_MAP_SQL, ["pointid"]),
    ("class_acreage", J.run_class_acreage, J.CLASS_ACREAGE_SQL, ["land_class"]),
    ("working_lands_inventory", J.run_working_lands_inventory, J.WORKING_LANDS_INVENTORY_SQL, ["survey_year", "land_class"]),
]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, dataset, name, job, sql, key):
    root = data_root(dataset)
    got = job(spark, root).toPandas()
    expected = duck_frame(root, sql)
    assert_same_rows(got, expected, key)

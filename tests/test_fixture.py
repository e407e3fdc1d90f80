"""Ten hand-made pixels that exercise the null, overlay and join rules, with hand-computed results.

All rows are made up for the test.  Each pixel checks one rule:

1 stray survey nitrogen on a non-farm pixel is erased; 2 urban trees on
Developed; 3 a null token, the Wetland alias and a null soil value; 4 the
survey wins and Irrigated Pasture becomes Fodder; 5 Barren / Fallow sets
nitrogen "0" and has a null density; 6 nitrogen comes from the stack;
7 a surveyed class with null nitrogen does not fall back to the stack;
8 a type without a group gives the key NAH1C1, which misses the decoy H1C1;
9 no soil row drops the pixel; 10 no survey row drops the pixel.
"""

from __future__ import annotations

import datetime as dt

import pytest

from terracarbon.jobs import inventory, reports
from terracarbon.sources.tables import SCHEMAS

PIXELS = [
    # pointid, type, height, cover, survey class, survey nitrogen, soc0_30 ("none" = no soil row)
    (1, "Oak", "Tall", "Dense", None, "Field Crops", 4000.0),
    (2, "Town", "Low", "Open", None, None, 2000.0),
    (3, "Marsh", "Low", "Dense", "NoData", None, None),
    (4, "Oak", "Tall", "Dense", "Irrigated Pasture", "Field Crops", 5000.0),
    (5, "Grove", "Tall", "Open", "Barren / Fallow", "Tree Fruit", 3000.0),
    (6, "Grove", "Tall", "Open", None, None, 1000.0),
    (7, "Grove", "Tall", "Open", "Orchard", None, 1000.0),
    (8, "Scree", "Low", "Open", None, None, 500.0),
    (9, "Oak", "Tall", "Dense", None, None, "none"),
    (10, "Oak", "Tall", "Dense", "no row", "no row", 4000.0),
]

EXPECTED = {
    # class: (aboveground, soil, n2o, total stock, acres)
    "Barren": (0.0, 0.45, 0.0, 0.45, 0.222387),
    "Developed": (7.140837, 1.8, 0.0, 8.940837, 0.222387),
    "Fallow": (0.0, 2.7, 0.0, 2.7, 0.222387),
    "Fodder": (0.27, 4.5, 0.024199, 4.77, 0.222387),
    "Forest": (9.0, 3.6, 0.0, 12.6, 0.222387),
    "Orchard": (3.6, 1.8, 0.052607, 5.4, 0.444774),
    "Riparian/Wetland": (0.9, 0.0, 0.0, 0.9, 0.222387),
    "Total": (20.910837, 14.85, 0.076806, 35.760837, 1.779096),
}


@pytest.fixture(scope="module")
def fixture_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("ten_pixels"))
    at = dt.datetime(2017, 3, 1, tzinfo=dt.timezone.utc)
    tables = {
        "evc_pixels": [(p, 1, cover) for p, _, _, cover, *_ in PIXELS],
        "evh_pixels": [(p, 1, height) for p, _, height, *_ in PIXELS],
        "evt_pixels": [(p, p, evt, "old class") for p, evt, *_ in PIXELS],
        "farm_survey": [
            (p, 2016, cls, n, "N", "Grapes; Hay", at) for p, _, _, _, cls, n, _ in PIXELS if cls != "no row"
        ],
        "soil_points": [(p, "MU-1", soc) for p, *_, soc in PIXELS if soc != "none"],
        "pixel_coords": [],
        "boundary_vertices": [],
        "veg_groups": [
            ("height", "Low", "H1"),
            ("height", "Tall", "H2"),
            ("cover", "Open", "C1"),
            ("cover", "Dense", "C2"),
            ("type", "Oak", "F"),
            ("type", "Town", "U"),
            ("type", "Marsh", "W"),
            ("type", "Grove", "O"),
        ],
        "evt_reclass": [
            ("Oak", "Forest", None),
            ("Town", "Developed", None),
            ("Marsh", "Wetland", None),
            ("Grove", "Orchard", "Tree Fruit"),
            ("Scree", "Barren", None),
        ],
        "carbon_density": [
            ("FH2C2", 100.0),
            ("UH1C1", 2.0),
            ("WH1C2", 10.0),
            ("OH2C1", 20.0),
            ("H1C1", 999.0),
            ("Fodder", 3.0),
            ("Orchard", 20.0),
            ("Fallow", None),
        ],
        "nitrogen_rates": [("Field Crops", 46.0), ("Tree Fruit", 100.0)],
        "practices": [],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            f"{root}/{name}.parquet"
        )
    return root


def test_inventory_of_ten_pixels(spark, fixture_root):
    got = {r.land_class: r for r in inventory.run_landscape_inventory(spark, fixture_root, 2016).collect()}
    assert set(got) == set(EXPECTED)
    for cls, (ab, soil, n2o, stock, acres) in EXPECTED.items():
        row = got[cls]
        assert row.aboveground_t_c == pytest.approx(ab, abs=1e-6), cls
        assert row.soil_t_c == pytest.approx(soil, abs=1e-6), cls
        assert row.n2o_t_co2e == pytest.approx(n2o, abs=1e-6), cls
        assert row.total_stock_t_c == pytest.approx(stock, abs=1e-6), cls
        assert row.acres == pytest.approx(acres, abs=1e-6), cls


def test_ledger_keeps_the_right_pixels(spark, fixture_root):
    ledger = inventory.run_pixel_ledger(spark, fixture_root, 2016).collect()
    assert sorted(r.pointid for r in ledger) == [1, 2, 3, 4, 5, 6, 7, 8]
    by_id = {r.pointid: r for r in ledger}
    assert by_id[1].n2o_t_co2e == 0.0 and by_id[1].source == "landfire"
    assert by_id[3].land_class == "Riparian/Wetland" and by_id[3].soil_t_c is None
    assert by_id[4].land_class == "Fodder" and by_id[4].source == "calag"
    assert by_id[7].n2o_t_co2e == 0.0
    assert by_id[8].aboveground_t_c is None


def test_lookup_gap_is_scree(spark, fixture_root):
    assert [(r.evt_name, r.pixels) for r in reports.run_lookup_gaps(spark, fixture_root).collect()] == [("Scree", 1)]


def test_unit_factor_anchors(spark):
    from pyspark.sql import functions as F

    from terracarbon.functions.columns import acres_of
    from terracarbon.plans.inventory import aboveground_per_pixel, n2o_per_pixel

    row = (
        spark.range(1)
        .select(
            acres_of(F.lit(581075)).alias("acres"),
            (aboveground_per_pixel(F.lit(20.7)) * F.lit(62056)).alias("aboveground"),
            (n2o_per_pixel(F.lit(46.0)) * F.lit(16374)).alias("n2o"),
        )
        .first()
    )
    assert row.acres == pytest.approx(129223.49888806524, rel=1e-9)
    assert row.aboveground == pytest.approx(115610.328, rel=1e-9)
    assert row.n2o == pytest.approx(396.2391066124907, rel=1e-9)

"""Releases, restated inventories, back-tests, outlines and change maps."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from terracarbon.jobs import baseline, inventory, maps, published
from terracarbon.plans import baseline as bl
from terracarbon.plans import spatial as sp
from terracarbon.plans.boundaries import in_outlines
from terracarbon.sources.files import read_csv, write_csv
from terracarbon.sources.releases import manifest, read_released, release, released

from .conftest import assert_same_rows, data_root, duck_frame

CASES = [
    (published.run_inventory_as_published, published.INVENTORY_AS_PUBLISHED_SQL),
    (baseline.run_baseline_backtest, baseline.BASELINE_BACKTEST_SQL),
    (maps.run_inventory_by_boundary, maps.INVENTORY_BY_BOUNDARY_SQL),
    (maps.run_stock_change_raster, maps.STOCK_CHANGE_RASTER_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql(spark, dataset, job, sql):
    root = data_root(dataset)
    assert_same_rows(job(spark, root).toPandas(), duck_frame(root, sql))


def test_last_date_equals_the_inventory_of_today(spark):
    root = data_root("odd")
    rows = published.run_inventory_as_published(spark, root).where("survey_year = 2016")
    last = rows.where(F.col("as_of") == rows.agg(F.max("as_of")).first()[0]).drop("survey_year", "as_of")
    assert_same_rows(last.toPandas(), inventory.run_landscape_inventory(spark, root).toPandas())


# ---------------------------------------------------------------------------
# Releases


def test_a_second_run_gives_one_current_copy_and_the_same_manifest(spark, tmp_path):
    root, out = data_root("sf0.001"), str(tmp_path)
    first = sorted(published.run_publish_results(spark, root, out=out).collect())
    before = released(spark, f"{out}/release")
    assert sorted(published.run_publish_results(spark, root, out=out).collect()) == first
    after = released(spark, f"{out}/release")
    assert set(before) == set(after) and not set(before.values()) & set(after.values())
    for name, folder in after.items():
        if name != "manifest":
            counted = {r.column_name: r.row_count for r in first if r.table_name == name}
            copy = read_csv(spark, folder, ", ".join(f"`{c}` STRING" for c in counted))
            assert {copy.count()} == set(counted.values()), name


def test_a_stopped_release_leaves_the_old_one_current(spark, tmp_path):
    base = str(tmp_path / "out")
    old = spark.createDataFrame([(1, "NA"), (2, None)], "k INT, v STRING")
    release(spark, base, {"a": old, "b": old})
    kept = released(spark, base)

    def stops(df, path):
        if path.endswith("/b"):
            raise OSError("disk full")
        return write_csv(df, path)

    with pytest.raises(OSError):
        release(spark, base, {"a": old.limit(1), "b": old}, stops)
    assert released(spark, base) == kept
    assert read_released(spark, base, "a", old.schema).count() == 2


def test_manifest_of_nulls_and_no_rows(spark):
    some = spark.createDataFrame([(1, 0.1, "x"), (2, 0.2, None), (3, None, None)], "k INT, `v.1` DOUBLE, t STRING")
    rows = {tuple(r) for r in manifest({"some": some, "none": some.limit(0)}).collect()}
    assert rows == {
        ("some", "k", 3, 0, None),
        ("some", "v.1", 3, 1, 0.3),
        ("some", "t", 3, 2, None),
        ("none", "k", 0, 0, None),
        ("none", "v.1", 0, 0, 0.0),
        ("none", "t", 0, 0, None),
    }


def test_exports_have_one_current_copy(spark, tmp_path):
    root, out = data_root("sf0.001"), str(tmp_path)
    rows = sorted(map(tuple, baseline.run_observed_series(spark, root, out=out).collect()), key=str)
    baseline.run_observed_series(spark, root, out=out)
    again = read_released(spark, f"{out}/observed_series", "observed_series", baseline.SERIES_SCHEMA)
    assert sorted(map(tuple, again.collect()), key=str) == rows


# ---------------------------------------------------------------------------
# Outlines


def _inside(x, y, ring):
    """Whether a ray to the right crosses the ring an odd number of times."""
    crossed = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
        if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
            crossed = not crossed
    return crossed


def test_points_in_crossing_overlapping_and_reversed_outlines(spark):
    rng = random.Random(11)
    star = [(0, 0), (400, 900), (800, 0), (-100, 600), (900, 600)]
    shapes = {
        1: star,
        2: star[::-1][2:] + star[::-1][:2],
        3: [(-500, -500), (1500, -500), (1500, 1500), (-500, 1500)],
        4: [(rng.uniform(-900, 900), rng.uniform(-900, 900)) for _ in range(40)],
        5: [(0, 0), (100, 100)],
    }
    vertices = [(s, i + 1, float(x), float(y)) for s, ring in shapes.items() for i, (x, y) in enumerate(ring)]
    points = [(i, rng.uniform(-1000, 1600), rng.uniform(-1000, 1600)) for i in range(500)] + [(500, None, None)]
    rng.shuffle(vertices)
    found = in_outlines(
        spark.createDataFrame(points, "id INT, x_ft DOUBLE, y_ft DOUBLE"),
        spark.createDataFrame(vertices, "shape_id LONG, seq INT, x DOUBLE, y DOUBLE"),
        strip=70.0,
        tile=130.0,
    )
    expected = set()
    for i, x, y in points:
        around = [s for s, ring in shapes.items() if x is not None and _inside(x, y, ring)]
        expected |= {(i, s) for s in around or [None]}
    assert {(r.id, r.shape_id) for r in found.collect()} == expected
    assert {(i, 1) for i, s in expected if s == 2} == {(i, s) for i, s in expected if s == 1}


# ---------------------------------------------------------------------------
# Change maps and back-tests


def test_cells_do_not_depend_on_other_land(spark):
    grid = sp.RasterGrid(xmin=0.0, ymax=100.0, resolution=10.0, ncols=10, nrows=10)
    rows = [(1, 5.0, 95.0, True, 2.0), (2, 5.0, 95.0, False, -0.5), (3, 100.0, 0.0, False, 1.0), (4, 100.1, 50.0, True, 9.0)]
    rows += [(5, -0.1, 50.0, True, 9.0), (6, None, None, True, 9.0)]
    changes = spark.createDataFrame(rows, "pointid LONG, x_ft DOUBLE, y_ft DOUBLE, class_changed BOOLEAN, change DOUBLE")
    every = {tuple(r) for r in sp.change_raster(changes, grid).collect()}
    assert every == {(0, 0, 2, 1, 2.0, -0.5), (9, 9, 1, 0, 1.0, 0.0)}
    some = {tuple(r) for r in sp.change_raster(changes.where("pointid <= 2"), grid).collect()}
    assert some == {(0, 0, 2, 1, 2.0, -0.5)}


def test_backtest_takes_up_a_new_survey_year(spark):
    # Made-up acres of one class over four surveys.
    rows = [(2012, 10.0), (2016, 14.0), (2019, 17.0), (2022, 50.0)]
    observed = spark.createDataFrame([(y, "acres", "Orchard", v) for y, v in rows], "survey_year INT, variable STRING, land_class STRING, value DOUBLE")
    observed = bl.with_all_class_rows(observed)
    got = {(r.as_of_year, r.target_year, r.land_class): r for r in bl.backtest(observed, 2030).collect()}
    assert {k[:2] for k in got} == {(a, b) for a, _ in rows for b in (2016, 2019, 2022, 2030) if b > a}
    line = got[2019, 2022, "Orchard"]
    assert (line.n_points, line.observed) == (3, 50.0) and line.forecast == pytest.approx(20.0)
    assert got[2012, 2030, "Orchard"].forecast == 10.0
    assert got[2019, 2022, "total_allclasses"].n_points is None

"""Map-layer jobs against reference SQL, plus projection anchors and raster laws."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from terracarbon.functions.geo import lcc_forward
from terracarbon.jobs import maps as J
from terracarbon.plans import spatial as sp
from terracarbon.sources.exports import read_export

from .conftest import assert_same_rows, data_root, duck_frame

CASES = [
    ("make_points", J.run_make_points, J.MAKE_POINTS_SQL, ["pointid"]),
    ("projected_points", J.run_projected_points, J.PROJECTED_POINTS_SQL, ["pointid"]),
    ("grid_extent", J.run_grid_extent, J.GRID_EXTENT_SQL, None),
    ("map_points", J.run_map_points, J.MAP_POINTS_SQL, ["pointid"]),
    ("landclass_codes", J.run_landclass_codes, J.LANDCLASS_CODES_SQL, ["land_class"]),
    ("carbon_rasters", J.run_carbon_rasters, J.CARBON_RASTERS_SQL, ["row", "col"]),
    ("raster_legend", J.run_raster_legend, J.RASTER_LEGEND_SQL, ["class_code"]),
    ("raster_cell_centres", J.run_raster_cell_centres, J.RASTER_CELL_CENTRES_SQL, ["row", "col"]),
    ("raster_mask", J.run_raster_mask, J.RASTER_MASK_SQL, ["row", "col"]),
    ("raster_refine", J.run_raster_refine, J.RASTER_REFINE_SQL, ["row", "col"]),
    ("raster_coarsen", J.run_raster_coarsen, J.RASTER_COARSEN_SQL, ["row", "col"]),
    ("top_stock_cells", J.run_top_stock_cells, J.TOP_STOCK_CELLS_SQL, ["rank_order"]),
    ("raster_tile_export", J.run_raster_tile_export, J.RASTER_TILE_EXPORT_SQL, ["tile_row", "tile_col"]),
    ("hex_stock_summary", J.run_hex_stock_summary, J.HEX_STOCK_SUMMARY_SQL, ["hu", "hv"]),
    ("class_stock_density_map", J.run_class_stock_density_map, J.CLASS_STOCK_DENSITY_MAP_SQL, ["row", "col", "land_class"]),
]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, dataset, name, job, sql, key):
    root = data_root(dataset)
    got = job(spark, root).toPandas()
    expected = duck_frame(root, sql)
    assert_same_rows(got, expected, key, rel=1e-9, abs_tol=1e-6)


def test_projection_anchors(spark):
    df = spark.createDataFrame([(-118.0, 33.5), (-120.0, 34.7)], "lon DOUBLE, lat DOUBLE")
    x, y = lcc_forward("lon", "lat")
    got = df.select(x.alias("x"), y.alias("y")).collect()
    assert got[0].x == pytest.approx(6561666.667, abs=0.01)
    assert got[0].y == pytest.approx(1640416.667, abs=0.01)
    assert got[1].x == pytest.approx(5960572.384, abs=0.01)
    assert got[1].y == pytest.approx(2083107.378, abs=0.01)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_boundary_round_trip(spark, dataset):
    root = data_root(dataset)
    lonlat = J.run_boundary_lonlat(spark, root)
    x, y = lcc_forward("lon", "lat")
    back = lonlat.select("shape_id", "seq", x.alias("x2"), y.alias("y2"))
    raw = spark.read.parquet(f"{root}/boundary_vertices.parquet")
    worst = (
        raw.join(back, ["shape_id", "seq"])
        .agg(F.max(F.greatest(F.abs(F.col("x") - F.col("x2")), F.abs(F.col("y") - F.col("y2")))).alias("d"))
        .first()
        .d
    )
    assert worst < 0.001
    assert lonlat.count() == raw.count()


def test_refine_then_coarsen_is_identity(spark):
    root = data_root("sf0.001")
    raster = J.raster_for(spark, root).select("row", "col", "class_code", "mean_total_stock")
    fine = sp.refine(raster, 3).withColumns(
        {"n_points": F.lit(1), "mean_aboveground": F.lit(0.0), "mean_soil": F.lit(0.0), "mean_n2o": F.lit(0.0)}
    )
    back = sp.coarsen(fine, 3).select("row", "col", "class_code", "mean_total_stock")
    assert_same_rows(back.toPandas(), raster.toPandas(), ["row", "col"])


def _brute_pyramid(cells):
    levels = {0: {(r, c): (v, w) for r, c, v, w in cells}}
    k = 0
    while len(levels[k]) > 1:
        nxt = defaultdict(lambda: [0.0, 0.0, 0])
        for (r, c), (v, w) in levels[k].items():
            acc = nxt[(r // 2, c // 2)]
            if v is not None:
                acc[0] += v * w
                acc[1] += w
            acc[2] += w
        levels[k + 1] = {key: ((a / b) if b else None, n) for key, (a, b, n) in nxt.items()}
        k += 1
    return levels


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_pyramid_matches_brute_force(spark, dataset):
    root = data_root(dataset)
    got = J.run_raster_pyramid(spark, root).toPandas()
    raster = J.raster_for(spark, root).select("row", "col", "mean_total_stock", "n_points").collect()
    levels = _brute_pyramid([(r.row, r.col, r.mean_total_stock, r.n_points) for r in raster])
    assert got["level"].max() == max(levels)
    assert len(levels[max(levels)]) == 1
    assert len(got) == sum(len(v) for v in levels.values())
    for rec in got.itertuples(index=False):
        v, w = levels[rec.level][(rec.row, rec.col)]
        assert rec.weight == w
        assert (v is None and rec.value != rec.value) or rec.value == pytest.approx(v, rel=1e-9)
    points = J.map_points_for(spark, root).agg(F.avg("total_stock")).first()[0]
    top = got[got["level"] == got["level"].max()].iloc[0]
    assert top.value == pytest.approx(points, rel=1e-9)


def _brute_patches(cells, ncols):
    code = {(r, c): k for r, c, k in cells}
    seen, patches = set(), []
    for start in sorted(code):
        if start in seen:
            continue
        stack, members = [start], []
        seen.add(start)
        while stack:
            r, c = stack.pop()
            members.append((r, c))
            for nb in ((r + 1, c), (r - 1, c), (r, c + 1), (r, c - 1)):
                if nb in code and nb not in seen and code[nb] == code[start]:
                    seen.add(nb)
                    stack.append(nb)
        first = min(members)
        patches.append((first[0] * ncols + first[1], code[start], len(members), first[0], first[1]))
    return sorted(patches)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_class_patches_match_flood_fill(spark, dataset):
    root = data_root(dataset)
    got = J.run_class_patches(spark, root).toPandas()
    grid = sp.grid_of(J.extent_for(spark, root))
    cells = J.raster_for(spark, root).where(F.col("class_code").isNotNull()).select("row", "col", "class_code").collect()
    expected = _brute_patches([(r.row, r.col, r.class_code) for r in cells], grid.ncols)
    rows = sorted(
        (int(r.patch_id), int(r.class_code), int(r.cells), int(r.first_row), int(r.first_col))
        for r in got.itertuples(index=False)
    )
    assert rows == expected
    assert all(math.isclose(a, c * 300.0 * 300.0 / 43560.0) for a, c in zip(got["acres"], got["cells"]))


def test_patches_that_wind_through_many_tiles(spark):
    # A spiral and a comb of class 1 in class 2, and cells on the last and first column of neighbouring grid rows.
    picture = [
        "1111111.1",
        "2222221.1",
        "1111121.1",
        "1222121.1",
        "1211121.1",
        "1222221.2",
        "1111111.2",
        ".......11",
        "1.1.1.1..",
        "111111111",
    ]
    cells = [(r, c, int(k)) for r, line in enumerate(picture) for c, k in enumerate(line) if k != "."]
    grid = sp.RasterGrid(0.0, 0.0, 300.0, ncols=9, nrows=len(picture))
    raster = spark.createDataFrame(cells, "row BIGINT, col BIGINT, class_code INT")
    for tile in (2, 3, 256):
        got = sp.class_patches(raster, grid, tile).collect()
        rows = sorted((r.patch_id, r.class_code, r.cells, r.first_row, r.first_col) for r in got)
        assert rows == _brute_patches(cells, 9)
    assert sp.class_patches(raster.limit(0), grid).count() == 0


def test_tile_export_is_versioned_and_resumable(spark, tmp_path):
    root = data_root("sf0.001")
    out = str(tmp_path / "export")
    first = J.run_raster_tile_export(spark, root, tile=4, out=out).toPandas()
    again = J.run_raster_tile_export(spark, root, tile=4, out=out).toPandas()
    assert_same_rows(again, first, ["tile_row", "tile_col"])
    legend = read_export(spark, f"{out}/raster_tiles", "legend").toPandas()
    assert_same_rows(legend, J.run_raster_legend(spark, root).toPandas(), ["class_code"])
    grid = read_export(spark, f"{out}/raster_tiles", "grid").first()
    assert grid.tile == 4 and grid.resolution == 300.0


def test_stopped_export_resumes_and_rewrites_only_unfinished_bands(spark, tmp_path, monkeypatch):
    from terracarbon.sources import exports

    rows = [(r, c, 1, 1, float(r + c), 0.0, 0.0, 0.0) for r in range(6) for c in range(3)]
    cells = spark.createDataFrame(
        rows,
        "row BIGINT, col BIGINT, n_points BIGINT, class_code INT, mean_total_stock DOUBLE, "
        "mean_aboveground DOUBLE, mean_soil DOUBLE, mean_n2o DOUBLE",
    )
    legend = spark.createDataFrame([(1, "Shrubland")], "class_code INT, land_class STRING")
    base = str(tmp_path / "export")
    real_append = exports.append_log
    logged = []

    def stop_after_first_band(spark_, path, rows_, schema):
        if path.endswith("_bands"):
            if logged:
                raise RuntimeError("stopped")  # made-up stop for the test
            logged.append(rows_)
        real_append(spark_, path, rows_, schema)

    monkeypatch.setattr(exports, "append_log", stop_after_first_band)
    with pytest.raises(RuntimeError):
        exports.export_tiled(spark, cells, {"legend": legend}, base, 2, "same-cells")
    assert exports.committed_version(spark, base) is None
    first_band = sorted(p.name for p in tmp_path.glob("export/v=*/cells/tile_row=0/*/*/*.parquet"))
    assert first_band
    monkeypatch.setattr(exports, "append_log", real_append)

    version = exports.export_tiled(spark, cells, {"legend": legend}, base, 2, "same-cells")
    assert exports.committed_version(spark, base) == version
    assert len(list(tmp_path.glob("export/v=*"))) == 1
    assert sorted(p.name for p in tmp_path.glob("export/v=*/cells/tile_row=0/*/*/*.parquet")) == first_band
    back = exports.read_export(spark, base)
    assert back.count() == len(rows)
    assert back.select("tile_row").distinct().count() == 3


def test_a_year_without_survey_gives_no_raster_cells(spark, tmp_path):
    assert J.run_carbon_rasters(spark, data_root("sf0.001"), year=2014, out=str(tmp_path)).count() == 0
    assert J.run_raster_tile_export(spark, data_root("sf0.001"), year=2014, out=str(tmp_path)).count() == 0

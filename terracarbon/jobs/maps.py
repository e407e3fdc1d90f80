"""Map-layer jobs: validated and projected points, carbon rasters, hexagons and raster algebra.

Every raster job starts from the same plan: the pixel ledger of one survey
year joined to placeable coordinates (map points), projected, and binned on
a square grid laid over all placeable pixel points.  The grid is one
aggregated row; everything else stays distributed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terracarbon.config import DEFAULT_PROJECTION
from terracarbon.jobs.inventory import ledger_plan
from terracarbon.jobs.ledger_sql import LEDGER_CTES, class_inventory_sql, zero_sum_sql
from terracarbon.plans import inventory as inv
from terracarbon.plans import spatial as sp
from terracarbon.plans.boundaries import in_outlines
from terracarbon.session import checkpoint_dir, output_dir
from terracarbon.sources.exports import export_tiled, fingerprint, read_export
from terracarbon.sources.files import write_and_read, write_table
from terracarbon.sources.releases import release
from terracarbon.sources.tables import load_tables

DEFAULT_YEAR = 2016
DEFAULT_RESOLUTION = 300.0


@dataclass(frozen=True)
class RasterPlan:
    """Lazy frames and the grid of one year's carbon rasters."""

    points: DataFrame  # map points with x_ft, y_ft
    codes: DataFrame
    grid: sp.RasterGrid | None
    raster: DataFrame | None  # includes has_farmland


def map_points_for(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    tables = load_tables(spark, root)
    ledger = ledger_plan(tables, [year]).ledger.drop("survey_year")
    return sp.map_points(ledger, tables.coords)


def extent_for(spark: SparkSession, root: str, resolution: float = DEFAULT_RESOLUTION) -> DataFrame:
    coords = load_tables(spark, root).coords
    return sp.grid_extent(sp.project_points(sp.valid_points(coords)), resolution)


def raster_plan(
    spark: SparkSession, root: str, year: int = DEFAULT_YEAR, resolution: float = DEFAULT_RESOLUTION
) -> RasterPlan:
    """Map points, class codes, grid and cell table of one year.

    The class codes come from the year's overlay and the points from its
    ledger, so the overlay is checkpointed once and both are derived from
    it instead of joining the pixel tables twice.
    """
    tables = load_tables(spark, root)
    checkpoint_dir(spark)
    overlay = ledger_plan(tables, [year]).overlay.checkpoint()
    ledger = inv.pixel_ledger(overlay, tables.soil, tables.density, tables.rates)
    points = sp.map_points(ledger.drop("survey_year"), tables.coords)
    projected = sp.project_points(points, DEFAULT_PROJECTION, keep=sp.MAP_POINT_COLUMNS)
    codes = sp.landclass_codes(overlay)
    grid = sp.grid_of(extent_for(spark, root, resolution))
    raster = None if grid is None else sp.rasterize(projected, grid, codes)
    return RasterPlan(projected, codes, grid, raster)


def _materialized_raster(spark: SparkSession, root: str, year: int, resolution: float) -> RasterPlan:
    """The raster plan with its cell table checkpointed, for jobs that read it more than once."""
    plan = raster_plan(spark, root, year, resolution)
    if plan.raster is None:
        return plan
    return RasterPlan(plan.points, plan.codes, plan.grid, plan.raster.checkpoint())


# ---------------------------------------------------------------------------
# Points


def run_make_points(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validated points; rows that cannot be placed are also written to a quarantine folder."""
    out = out or output_dir(spark, root, "maps")
    points = sp.make_points(load_tables(spark, root).coords)
    write_table(points.where(~F.col("valid")), f"{out}/quarantine/invalid_points")
    return points


def run_projected_points(spark: SparkSession, root: str) -> DataFrame:
    """Planar coordinates (US survey feet) of every placeable pixel point."""
    return sp.project_points(sp.valid_points(load_tables(spark, root).coords))


def run_boundary_lonlat(spark: SparkSession, root: str) -> DataFrame:
    """Longitude and latitude of the projected boundary vertices, for web maps."""
    return sp.unproject_vertices(load_tables(spark, root).boundary)


def run_grid_extent(spark: SparkSession, root: str, resolution: float = DEFAULT_RESOLUTION) -> DataFrame:
    """Bounding box of the projected pixel points and the square grid laid over it."""
    return extent_for(spark, root, resolution)


def run_map_points(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Ledger pixels with placeable coordinates, total stock and stock net of emissions."""
    return map_points_for(spark, root, year)


def run_landclass_codes(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Land classes of the year's overlay numbered 1..n in binary string order, for raster codes."""
    return sp.landclass_codes(ledger_plan(load_tables(spark, root), [year]).overlay)


# ---------------------------------------------------------------------------
# Rasters


def _empty_raster(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [],
        "row BIGINT, col BIGINT, n_points BIGINT, class_code INT, mean_total_stock DOUBLE, "
        "mean_aboveground DOUBLE, mean_soil DOUBLE, mean_n2o DOUBLE, has_farmland BOOLEAN",
    )


def raster_for(spark: SparkSession, root: str, year: int = DEFAULT_YEAR, resolution: float = DEFAULT_RESOLUTION) -> DataFrame:
    plan = raster_plan(spark, root, year, resolution)
    return plan.raster if plan.raster is not None else _empty_raster(spark)


def _export(
    spark: SparkSession, root: str, name: str, year: int, resolution: float, tile: int, out: str | None
) -> str:
    out = out or output_dir(spark, root, "maps")
    base = f"{out}/{name}"
    plan = _materialized_raster(spark, root, year, resolution)
    cells = plan.raster if plan.raster is not None else _empty_raster(spark)
    grid = plan.grid
    grid_table = spark.createDataFrame(
        [] if grid is None else [(grid.xmin, grid.ymax, grid.resolution, grid.ncols, grid.nrows, int(tile), year)],
        "xmin DOUBLE, ymax DOUBLE, resolution DOUBLE, ncols BIGINT, nrows BIGINT, tile BIGINT, survey_year INT",
    )
    legend = sp.raster_legend(cells, plan.codes)
    # A digest of the cell table itself, so an unfinished export is resumed only for the same cells.
    digest = cells.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*cells.columns).cast("decimal(38,0)"))).first()
    stamp = fingerprint(root, year, resolution, tile, grid, *digest)
    export_tiled(spark, cells.drop("has_farmland"), {"grid": grid_table, "legend": legend}, base, tile, stamp)
    return base


def run_carbon_rasters(
    spark: SparkSession,
    root: str,
    year: int = DEFAULT_YEAR,
    resolution: float = DEFAULT_RESOLUTION,
    tile: int = 256,
    out: str | None = None,
) -> DataFrame:
    """Five raster layers as one cell table, exported by tile with grid and legend tables."""
    base = _export(spark, root, "carbon_rasters", year, resolution, tile, out)
    return read_export(spark, base, empty=_empty_raster(spark)).select(*sp.RASTER_COLUMNS)


def run_raster_tile_export(
    spark: SparkSession,
    root: str,
    year: int = DEFAULT_YEAR,
    resolution: float = DEFAULT_RESOLUTION,
    tile: int = 256,
    out: str | None = None,
) -> DataFrame:
    """Tiled export of the rasters, replaced only when complete; returns one row per written tile."""
    base = _export(spark, root, "raster_tiles", year, resolution, tile, out)
    cells = read_export(spark, base, empty=_empty_raster(spark))
    return cells.groupBy("tile_row", "tile_col").agg(
        F.count(F.lit(1)).alias("cells"), F.sum("n_points").alias("n_points")
    ).select(
        F.col("tile_row").cast("bigint").alias("tile_row"),
        F.col("tile_col").cast("bigint").alias("tile_col"),
        "cells",
        F.col("n_points").cast("bigint").alias("n_points"),
    )


# The grid that change maps of all counties share (projected feet).
TEMPLATE_GRID = sp.RasterGrid(xmin=5_400_000.0, ymax=2_500_000.0, resolution=300.0, ncols=6000, nrows=6000)


def run_stock_change_raster(
    spark: SparkSession,
    root: str,
    before: int = 2012,
    after: int = 2019,
    grid: sp.RasterGrid = TEMPLATE_GRID,
    out: str | None = None,
) -> DataFrame:
    """Carbon gained and lost per cell of the template grid between two survey years, released with the grid."""
    out = out or output_dir(spark, root, "maps")
    tables = load_tables(spark, root)
    changes = sp.stock_changes(ledger_plan(tables, sorted({before, after})).ledger, before, after)
    positions = sp.project_points(sp.valid_points(tables.coords))
    cells = sp.change_raster(changes.join(positions, "pointid"), grid)
    shape = spark.createDataFrame(
        [(grid.xmin, grid.ymax, grid.resolution, grid.ncols, grid.nrows, before, after)],
        "x0 DOUBLE, y0 DOUBLE, resolution DOUBLE, ncols BIGINT, nrows BIGINT, before_year INT, after_year INT",
    )
    folders = release(spark, f"{out}/stock_change", {"cells": cells, "grid": shape}, write_table)
    return spark.read.schema(cells.schema).parquet(folders["cells"])


def run_inventory_by_boundary(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Land-class inventory of every outline, and of the pixels outside them all (``shape_id`` null)."""
    tables = load_tables(spark, root)
    ledger = ledger_plan(tables, [year]).ledger.drop("survey_year")
    positions = sp.project_points(sp.valid_points(tables.coords))
    placed = in_outlines(ledger.join(positions, "pointid", "left"), tables.boundary)
    return inv.class_inventory(placed, by=["shape_id"])


def run_raster_legend(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Class codes present in the class raster with their land-class names."""
    plan = raster_plan(spark, root, year)
    if plan.raster is None:
        return plan.codes.limit(0)
    return sp.raster_legend(plan.raster, plan.codes)


def run_raster_cell_centres(
    spark: SparkSession, root: str, year: int = DEFAULT_YEAR, resolution: float = DEFAULT_RESOLUTION
) -> DataFrame:
    """Centre coordinates, class code and mean stock of every non-empty raster cell."""
    plan = raster_plan(spark, root, year, resolution)
    if plan.raster is None:
        return sp.cell_centres(_empty_raster(spark), sp.RasterGrid(0.0, 0.0, resolution, 1, 1))
    return sp.cell_centres(plan.raster, plan.grid)


def run_raster_coarsen(spark: SparkSession, root: str, factor: int = 4, year: int = DEFAULT_YEAR) -> DataFrame:
    """The rasters with f x f blocks merged: mean of cell means and the most common class."""
    return sp.coarsen(raster_for(spark, root, year), factor)


def run_raster_refine(spark: SparkSession, root: str, factor: int = 2, year: int = DEFAULT_YEAR) -> DataFrame:
    """The rasters with every cell split into f x f cells carrying the same values."""
    return sp.refine(raster_for(spark, root, year), factor)


def run_raster_mask(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Raster cells holding surveyed farmland, values unchanged."""
    return sp.mask_to_farmland(raster_for(spark, root, year))


def run_top_stock_cells(spark: SparkSession, root: str, k: int = 100, year: int = DEFAULT_YEAR) -> DataFrame:
    """The k raster cells with the highest mean total stock, for hot-spot maps."""
    return sp.top_cells(raster_for(spark, root, year), k)


def run_raster_pyramid(spark: SparkSession, root: str, year: int = DEFAULT_YEAR, out: str | None = None) -> DataFrame:
    """Levels 0..depth of the total-stock raster, each level written once and read by the next."""
    out = out or output_dir(spark, root, "maps")
    raster = raster_for(spark, root, year)
    level = write_and_read(
        raster.select(
            "row", "col", F.col("mean_total_stock").alias("value"), F.col("n_points").cast("bigint").alias("weight")
        ),
        f"{out}/raster_pyramid/level=0",
    )
    depth = sp.pyramid_depth(level)
    levels = [level.withColumn("level", F.lit(0))]
    for k in range(1, depth + 1):
        level = write_and_read(sp.pyramid_level(level), f"{out}/raster_pyramid/level={k}")
        levels.append(level.withColumn("level", F.lit(k)))
    result = levels[0]
    for more in levels[1:]:
        result = result.unionByName(more)
    return result.select(
        F.col("level").cast("int").alias("level"), "row", "col", "value", F.col("weight").cast("bigint").alias("weight")
    )


def run_class_patches(spark: SparkSession, root: str, year: int = DEFAULT_YEAR, resolution: float = DEFAULT_RESOLUTION) -> DataFrame:
    """Edge-connected patches of one land class on the class raster, with size and top-left cell."""
    plan = _materialized_raster(spark, root, year, resolution)
    if plan.raster is None:
        return spark.createDataFrame(
            [], "patch_id BIGINT, class_code INT, cells BIGINT, acres DOUBLE, first_row BIGINT, first_col BIGINT"
        )
    return sp.class_patches(plan.raster, plan.grid)


def run_class_stock_density_map(
    spark: SparkSession, root: str, year: int = DEFAULT_YEAR, resolution: float = DEFAULT_RESOLUTION
) -> DataFrame:
    """Pixels, acres, total stock and stock per acre of each land class in each raster cell."""
    plan = raster_plan(spark, root, year, resolution)
    if plan.grid is None:
        return spark.createDataFrame(
            [], "row BIGINT, col BIGINT, land_class STRING, pixels BIGINT, acres DOUBLE, stock_t_c DOUBLE, stock_per_acre DOUBLE"
        )
    return sp.class_density_cells(plan.points, plan.grid)


def run_hex_stock_summary(spark: SparkSession, root: str, bins: int = 30, year: int = DEFAULT_YEAR) -> DataFrame:
    """Point count and mean total stock per hexagon, about thirty hexagons across the county."""
    checkpoint_dir(spark)
    points = sp.project_points(map_points_for(spark, root, year), keep=sp.MAP_POINT_COLUMNS).checkpoint()
    grid = sp.hex_extent(points, bins)
    if grid is None:
        return spark.createDataFrame(
            [], "hu DOUBLE, hv DOUBLE, centre_x DOUBLE, centre_y DOUBLE, n_points BIGINT, mean_total_stock DOUBLE"
        )
    return sp.hex_summary(points, grid)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), written independently of the plans above.


def _lcc_sql(lon: str, lat: str) -> tuple[str, str]:
    """SQL expressions of the forward projection (metres to US survey feet)."""
    p = DEFAULT_PROJECTION
    n, a_f, rho0 = p.constants
    e = p.e
    phi, lam = f"radians({lat})", f"radians({lon})"
    t = f"(tan(pi() / 4 - {phi} / 2) / pow((1 - {e!r} * sin({phi})) / (1 + {e!r} * sin({phi})), {e / 2!r}))"
    rho = f"({a_f!r} * pow({t}, {n!r}))"
    theta = f"({n!r} * ({lam} - radians({p.lon0!r})))"
    unit = repr(p.metres_per_unit)
    x = f"(({p.false_easting_m!r} + {rho} * sin({theta})) / {unit})"
    y = f"(({p.false_northing_m + rho0!r} - {rho} * cos({theta})) / {unit})"
    return x, y


_X, _Y = _lcc_sql("lon", "lat")

VALID_POINTS_CTE = """
, valid AS (
    SELECT pointid, lon, lat FROM pixel_coords
    WHERE lon IS NOT NULL AND lat IS NOT NULL AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
      AND NOT (lon = 0 AND lat = 0)
)
"""

MAP_CTES = (
    LEDGER_CTES
    + VALID_POINTS_CTE
    + f"""
, projected AS (SELECT pointid, {_X} AS x_ft, {_Y} AS y_ft FROM valid)
, extent AS (
    SELECT min(x_ft) AS xmin, max(x_ft) AS xmax, min(y_ft) AS ymin, max(y_ft) AS ymax, 300.0::DOUBLE AS resolution,
           CAST(greatest(1, ceil((max(x_ft) - min(x_ft)) / 300.0::DOUBLE)) AS BIGINT) AS ncols,
           CAST(greatest(1, ceil((max(y_ft) - min(y_ft)) / 300.0::DOUBLE)) AS BIGINT) AS nrows
    FROM projected HAVING count(*) > 0
)
, mpts AS (
    SELECT l.pointid, v.lon, v.lat, l.land_class, l.source,
           coalesce(l.aboveground_t_c, 0.0) AS aboveground_t_c, coalesce(l.soil_t_c, 0.0) AS soil_t_c, l.n2o_t_co2e,
           coalesce(l.soil_t_c, 0.0) + coalesce(l.aboveground_t_c, 0.0) AS total_stock,
           coalesce(l.soil_t_c, 0.0) + coalesce(l.aboveground_t_c, 0.0) - l.n2o_t_co2e AS net_of_emissions
    FROM ledger l JOIN valid v ON v.pointid = l.pointid
    WHERE l.survey_year = 2016
)
, mproj AS (SELECT *, {_X} AS x_ft, {_Y} AS y_ft FROM mpts)
, codes AS (
    SELECT CAST(dense_rank() OVER (ORDER BY land_class) AS INTEGER) AS class_code, land_class
    FROM (SELECT DISTINCT land_class FROM overlay WHERE survey_year = 2016 AND land_class IS NOT NULL)
)
, binned AS (
    SELECT m.*,
           CAST(least(floor((e.ymax - m.y_ft) / 300.0::DOUBLE), e.nrows - 1) AS BIGINT) AS row,
           CAST(least(floor((m.x_ft - e.xmin) / 300.0::DOUBLE), e.ncols - 1) AS BIGINT) AS col
    FROM mproj m, extent e
)
, last_class AS (
    SELECT row, col, land_class FROM (
        SELECT row, col, land_class, row_number() OVER (PARTITION BY row, col ORDER BY pointid DESC) AS rn FROM binned
    ) WHERE rn = 1
)
, cell_means AS (
    SELECT row, col, count(*) AS n_points,
           CAST(sum(CAST(total_stock AS DECIMAL(38,18))) AS DOUBLE) / count(total_stock) AS mean_total_stock,
           CAST(sum(CAST(aboveground_t_c AS DECIMAL(38,18))) AS DOUBLE) / count(aboveground_t_c) AS mean_aboveground,
           CAST(sum(CAST(soil_t_c AS DECIMAL(38,18))) AS DOUBLE) / count(soil_t_c) AS mean_soil,
           CAST(sum(CAST(n2o_t_co2e AS DECIMAL(38,18))) AS DOUBLE) / count(n2o_t_co2e) AS mean_n2o,
           bool_or(source = 'calag') AS has_farmland
    FROM binned GROUP BY row, col
)
, raster AS (
    SELECT c.row, c.col, c.n_points, k.class_code, c.mean_total_stock, c.mean_aboveground, c.mean_soil, c.mean_n2o,
           coalesce(c.has_farmland, false) AS has_farmland
    FROM cell_means c JOIN last_class l ON l.row = c.row AND l.col = c.col
    LEFT JOIN codes k ON k.land_class = l.land_class
)
"""
)

MAKE_POINTS_SQL = """
SELECT pointid, lon, lat,
       coalesce(lon IS NOT NULL AND lat IS NOT NULL AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
                AND NOT (lon = 0 AND lat = 0), false) AS valid,
       CASE WHEN lon IS NULL OR lat IS NULL THEN 'null'
            WHEN NOT (lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90) THEN 'range'
            WHEN lon = 0 AND lat = 0 THEN 'zero' END AS reason
FROM pixel_coords
"""

PROJECTED_POINTS_SQL = MAP_CTES + "SELECT pointid, x_ft, y_ft FROM projected"

GRID_EXTENT_SQL = MAP_CTES + "SELECT xmin, xmax, ymin, ymax, resolution, ncols, nrows FROM extent"

MAP_POINTS_SQL = (
    MAP_CTES
    + """SELECT pointid, lon, lat, land_class, source, aboveground_t_c, soil_t_c, n2o_t_co2e, total_stock,
       net_of_emissions FROM mpts"""
)

LANDCLASS_CODES_SQL = MAP_CTES + "SELECT class_code, land_class FROM codes"

CARBON_RASTERS_SQL = (
    MAP_CTES
    + """SELECT row, col, n_points, class_code, mean_total_stock, mean_aboveground, mean_soil, mean_n2o
FROM raster"""
)

RASTER_LEGEND_SQL = (
    MAP_CTES
    + """SELECT DISTINCT r.class_code, k.land_class FROM raster r JOIN codes k ON k.class_code = r.class_code"""
)

RASTER_CELL_CENTRES_SQL = (
    MAP_CTES
    + """SELECT r.row, r.col, e.xmin + (r.col + 0.5) * 300.0::DOUBLE AS x_ft, e.ymax - (r.row + 0.5) * 300.0::DOUBLE AS y_ft,
       r.class_code, r.mean_total_stock
FROM raster r, extent e"""
)

RASTER_MASK_SQL = MAP_CTES + "SELECT row, col, class_code, mean_total_stock FROM raster WHERE has_farmland"

RASTER_REFINE_SQL = (
    MAP_CTES
    + """SELECT r.row * 2 + i AS row, r.col * 2 + j AS col, r.class_code, r.mean_total_stock
FROM raster r, range(2) a(i), range(2) b(j)"""
)

RASTER_COARSEN_SQL = (
    MAP_CTES
    + """
, blocks AS (SELECT *, row // 4 AS brow, col // 4 AS bcol FROM raster)
, class_counts AS (
    SELECT brow, bcol, class_code, count(*) AS n FROM blocks WHERE class_code IS NOT NULL GROUP BY ALL
)
, modal AS (
    SELECT brow, bcol, class_code FROM (
        SELECT *, row_number() OVER (PARTITION BY brow, bcol ORDER BY n DESC, class_code) AS rn FROM class_counts
    ) WHERE rn = 1
)
, means AS (
    SELECT brow, bcol, count(*) AS n_cells,
           CAST(sum(CAST(mean_total_stock AS DECIMAL(38,18))) AS DOUBLE) / count(mean_total_stock) AS mean_total_stock,
           CAST(sum(CAST(mean_aboveground AS DECIMAL(38,18))) AS DOUBLE) / count(mean_aboveground) AS mean_aboveground,
           CAST(sum(CAST(mean_soil AS DECIMAL(38,18))) AS DOUBLE) / count(mean_soil) AS mean_soil,
           CAST(sum(CAST(mean_n2o AS DECIMAL(38,18))) AS DOUBLE) / count(mean_n2o) AS mean_n2o
    FROM blocks GROUP BY brow, bcol
)
SELECT CAST(m.brow AS BIGINT) AS row, CAST(m.bcol AS BIGINT) AS col, m.n_cells, c.class_code,
       m.mean_total_stock, m.mean_aboveground, m.mean_soil, m.mean_n2o
FROM means m LEFT JOIN modal c ON c.brow = m.brow AND c.bcol = m.bcol
"""
)

TOP_STOCK_CELLS_SQL = (
    MAP_CTES
    + """SELECT CAST(row_number() OVER (ORDER BY mean_total_stock DESC, row, col) AS INTEGER) AS rank_order,
       row, col, mean_total_stock, n_points
FROM raster WHERE mean_total_stock IS NOT NULL
ORDER BY mean_total_stock DESC, row, col LIMIT 100"""
)

RASTER_TILE_EXPORT_SQL = (
    MAP_CTES
    + """SELECT row // 256 AS tile_row, col // 256 AS tile_col, count(*) AS cells, CAST(sum(n_points) AS BIGINT) AS n_points
FROM raster GROUP BY ALL"""
)

HEX_STOCK_SUMMARY_SQL = (
    MAP_CTES
    + """
, hext AS (
    SELECT min(x_ft) AS xmin, min(y_ft) AS ymin, (max(x_ft) - min(x_ft)) / 30.0::DOUBLE AS wx,
           (max(y_ft) - min(y_ft)) / 30.0::DOUBLE AS wy
    FROM mproj
)
, uv AS (
    SELECT m.total_stock, (m.x_ft - h.xmin) / h.wx AS u, (m.y_ft - h.ymin) / (sqrt(3.0) * h.wy) AS v, h.*
    FROM mproj m, hext h
)
, cand AS (
    SELECT *, floor(u + 0.5) AS u1, floor(v + 0.5) AS v1, floor(u) + 0.5 AS u2, floor(v) + 0.5 AS v2 FROM uv
)
, pick AS (
    SELECT *,
           (u - u1) * (u - u1) + 3 * (v - v1) * (v - v1) <= (u - u2) * (u - u2) + 3 * (v - v2) * (v - v2) AS first
    FROM cand
)
, hexes AS (
    SELECT CASE WHEN first THEN u1 ELSE u2 END AS hu, CASE WHEN first THEN v1 ELSE v2 END AS hv,
           total_stock, xmin, ymin, wx, wy
    FROM pick
)
SELECT hu, hv, min(xmin) + hu * min(wx) AS centre_x, min(ymin) + hv * sqrt(3.0) * min(wy) AS centre_y,
       count(*) AS n_points,
       CAST(sum(CAST(total_stock AS DECIMAL(38,18))) AS DOUBLE) / count(total_stock) AS mean_total_stock
FROM hexes GROUP BY hu, hv
"""
)

CLASS_STOCK_DENSITY_MAP_SQL = (
    MAP_CTES
    + """SELECT row, col, land_class, count(*) AS pixels,
       CAST(count(*) AS DOUBLE) * 900.0::DOUBLE / 4047.0::DOUBLE AS acres,
       CAST(sum(CAST(total_stock AS DECIMAL(38,18))) AS DOUBLE) AS stock_t_c,
       CAST(sum(CAST(total_stock AS DECIMAL(38,18))) AS DOUBLE) / (CAST(count(*) AS DOUBLE) * 900.0::DOUBLE / 4047.0::DOUBLE)
           AS stock_per_acre
FROM binned GROUP BY row, col, land_class"""
)

STOCK_CHANGE_RASTER_SQL = (
    MAP_CTES
    + f"""
, pixel AS (
    SELECT l.survey_year, l.pointid, l.land_class, p.x_ft, p.y_ft,
           coalesce(l.soil_t_c, 0.0) + coalesce(l.aboveground_t_c, 0.0) AS stock
    FROM ledger l JOIN projected p ON p.pointid = l.pointid
    WHERE p.x_ft BETWEEN 5400000 AND 7200000 AND p.y_ft BETWEEN 700000 AND 2500000
), both_years AS (
    SELECT least(CAST(floor((2500000 - a.y_ft) / 300) AS BIGINT), 5999) AS row,
           least(CAST(floor((a.x_ft - 5400000) / 300) AS BIGINT), 5999) AS col,
           a.land_class IS DISTINCT FROM b.land_class AS changed, b.stock - a.stock AS d
    FROM pixel a JOIN pixel b ON b.pointid = a.pointid AND a.survey_year = 2012 AND b.survey_year = 2019
)
SELECT row, col, count(*) AS pixels, CAST(count(*) FILTER (changed) AS BIGINT) AS class_changes,
       {zero_sum_sql('CASE WHEN d > 0 THEN d END')} AS gain_t_c, {zero_sum_sql('CASE WHEN d < 0 THEN d END')} AS loss_t_c
FROM both_years GROUP BY row, col
"""
)

# Every pixel against every edge.
INVENTORY_BY_BOUNDARY_SQL = (
    MAP_CTES
    + """
, edges AS (
    SELECT shape_id, x AS x1, y AS y1,
           coalesce(lead(x) OVER w, first_value(x) OVER w) AS x2, coalesce(lead(y) OVER w, first_value(y) OVER w) AS y2
    FROM boundary_vertices WINDOW w AS (PARTITION BY shape_id ORDER BY seq)
), inside AS (
    SELECT p.pointid, e.shape_id FROM projected p JOIN edges e
      ON (e.y1 > p.y_ft) <> (e.y2 > p.y_ft) AND p.x_ft < e.x1 + (p.y_ft - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)
    GROUP BY p.pointid, e.shape_id HAVING count(*) % 2 = 1
), placed AS (
    SELECT l.*, i.shape_id FROM ledger l LEFT JOIN inside i ON i.pointid = l.pointid WHERE l.survey_year = 2016
)
"""
    + class_inventory_sql("true", by="shape_id").replace("FROM ledger", "FROM placed")
)

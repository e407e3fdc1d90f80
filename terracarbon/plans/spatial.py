"""Map layers: points, projection, square rasters, hexagon bins and raster algebra.

Points and cells are ordinary rows.  A raster is a cell table keyed by
(row, col), counted from 0 at the top left; empty cells have no row.  The
grid itself (origin, resolution, size) is one small row computed by an
aggregate and handed to the cell expressions as literals, so binning is a
projection followed by one grouped aggregate: no join, no sort.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terracarbon.config import DEFAULT_PROJECTION, LambertConformalConic
from terracarbon.functions.columns import exact_mean, exact_sum, sum_or_zero
from terracarbon.functions.geo import hex_centre, invalid_reason, lcc_forward, lcc_inverse, valid_lonlat
from terracarbon.operators.components import connected_components
from terracarbon.operators.lookup import sized_broadcast
from terracarbon.session import checkpoint_dir

SQ_FT_PER_ACRE = 43560.0


# ---------------------------------------------------------------------------
# Points


def make_points(coords: DataFrame) -> DataFrame:
    """Every coordinate row with a validity flag and the reason it cannot be placed."""
    return coords.select(
        "pointid",
        "lon",
        "lat",
        valid_lonlat("lon", "lat").alias("valid"),
        invalid_reason("lon", "lat").alias("reason"),
    )


def valid_points(coords: DataFrame) -> DataFrame:
    """(pointid, lon, lat) of placeable points only; the check is pushed to the scan."""
    return coords.where(valid_lonlat("lon", "lat")).select("pointid", "lon", "lat")


def project_points(
    points: DataFrame, projection: LambertConformalConic = DEFAULT_PROJECTION, keep: Sequence[str] = ("pointid",)
) -> DataFrame:
    """Projected planar coordinates ``x_ft``, ``y_ft`` of lon/lat points."""
    x, y = lcc_forward("lon", "lat", projection)
    return points.select(*keep, x.alias("x_ft"), y.alias("y_ft"))


def unproject_vertices(vertices: DataFrame, projection: LambertConformalConic = DEFAULT_PROJECTION) -> DataFrame:
    """Longitude and latitude of projected outline vertices."""
    lon, lat = lcc_inverse("x", "y", projection)
    return vertices.select("shape_id", "seq", lon.alias("lon"), lat.alias("lat"))


def map_points(ledger: DataFrame, coords: DataFrame) -> DataFrame:
    """Ledger pixels with placeable coordinates; null stocks read as 0.

    ``total_stock`` is soil + aboveground carbon; ``net_of_emissions`` also
    subtracts the fertilizer N2O, mixing t C and t CO2e as the map layers do.
    """
    zero = F.lit(0.0)
    ab = F.coalesce(F.col("aboveground_t_c"), zero)
    soil = F.coalesce(F.col("soil_t_c"), zero)
    joined = ledger.join(valid_points(coords), "pointid")
    return joined.select(
        "pointid",
        "lon",
        "lat",
        "land_class",
        "source",
        ab.alias("aboveground_t_c"),
        soil.alias("soil_t_c"),
        "n2o_t_co2e",
        (soil + ab).alias("total_stock"),
        (soil + ab - F.col("n2o_t_co2e")).alias("net_of_emissions"),
    )


MAP_POINT_COLUMNS = [
    "pointid",
    "lon",
    "lat",
    "land_class",
    "source",
    "aboveground_t_c",
    "soil_t_c",
    "n2o_t_co2e",
    "total_stock",
    "net_of_emissions",
]


# ---------------------------------------------------------------------------
# Grid


@dataclass(frozen=True)
class RasterGrid:
    """A square grid: top-left corner, cell size and shape."""

    xmin: float
    ymax: float
    resolution: float
    ncols: int
    nrows: int

    def col(self, x: Column) -> Column:
        """Column index; a point on the right edge goes to the last column."""
        raw = F.floor((x - F.lit(self.xmin)) / F.lit(self.resolution))
        return F.least(raw, F.lit(self.ncols - 1).cast("bigint"))

    def row(self, y: Column) -> Column:
        """Row index from the top; a point on the bottom edge goes to the last row."""
        raw = F.floor((F.lit(self.ymax) - y) / F.lit(self.resolution))
        return F.least(raw, F.lit(self.nrows - 1).cast("bigint"))


    def covers(self, x: Column, y: Column) -> Column:
        """Whether a point lies on the grid, its edges included."""
        width, height = self.ncols * self.resolution, self.nrows * self.resolution
        return x.between(self.xmin, self.xmin + width) & y.between(self.ymax - height, self.ymax)


def grid_extent(projected: DataFrame, resolution: float = 300.0) -> DataFrame:
    """One row: bounding box of the projected points and the grid shape; no row without points."""
    r = F.lit(float(resolution))
    box = projected.agg(
        F.min("x_ft").alias("xmin"),
        F.max("x_ft").alias("xmax"),
        F.min("y_ft").alias("ymin"),
        F.max("y_ft").alias("ymax"),
        F.count("x_ft").alias("_n"),
    ).where(F.col("_n") > 0)
    return box.select(
        "xmin",
        "xmax",
        "ymin",
        "ymax",
        r.alias("resolution"),
        F.greatest(F.lit(1), F.ceil((F.col("xmax") - F.col("xmin")) / r)).cast("bigint").alias("ncols"),
        F.greatest(F.lit(1), F.ceil((F.col("ymax") - F.col("ymin")) / r)).cast("bigint").alias("nrows"),
    )


def grid_of(extent: DataFrame) -> RasterGrid | None:
    """The grid of a one-row extent table (a single aggregated row reaches the driver)."""
    row = extent.first()
    if row is None:
        return None
    return RasterGrid(float(row.xmin), float(row.ymax), float(row.resolution), int(row.ncols), int(row.nrows))


# ---------------------------------------------------------------------------
# Class codes and rasterization


def landclass_codes(overlay: DataFrame) -> DataFrame:
    """Distinct non-null land classes numbered 1..n in binary string order.

    The window runs over the distinct class names only (a few dozen rows),
    never over pixels.
    """
    classes = overlay.where(F.col("land_class").isNotNull()).select("land_class").distinct()
    return classes.select(
        F.dense_rank().over(Window.orderBy("land_class")).cast("int").alias("class_code"), "land_class"
    )


def rasterize(points: DataFrame, grid: RasterGrid, codes: DataFrame) -> DataFrame:
    """Square-cell raster of map points in one aggregate.

    ``points`` carry x_ft, y_ft and the map-point columns.  Per non-empty
    cell: point count, mean of each stock layer, the class of the point with
    the greatest pointid (coded through ``codes``), and whether any point is
    surveyed farmland (for masking).
    """
    cells = points.select(
        grid.row(F.col("y_ft")).alias("row"),
        grid.col(F.col("x_ft")).alias("col"),
        "pointid",
        "land_class",
        "source",
        "total_stock",
        "aboveground_t_c",
        "soil_t_c",
        "n2o_t_co2e",
    ).where(F.col("row").isNotNull() & F.col("col").isNotNull())
    agg = cells.groupBy("row", "col").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.max_by("land_class", "pointid").alias("_last_class"),
        exact_mean("total_stock").alias("mean_total_stock"),
        exact_mean("aboveground_t_c").alias("mean_aboveground"),
        exact_mean("soil_t_c").alias("mean_soil"),
        exact_mean("n2o_t_co2e").alias("mean_n2o"),
        F.coalesce(F.bool_or(F.col("source") == "calag"), F.lit(False)).alias("has_farmland"),
    )
    lut = codes.select(F.col("land_class").alias("_code_class"), "class_code")
    coded = agg.join(sized_broadcast(lut), F.col("_last_class") == F.col("_code_class"), "left")
    return coded.select(
        F.col("row").cast("bigint").alias("row"),
        F.col("col").cast("bigint").alias("col"),
        "n_points",
        "class_code",
        "mean_total_stock",
        "mean_aboveground",
        "mean_soil",
        "mean_n2o",
        "has_farmland",
    )


def stock_changes(ledger: DataFrame, before: int, after: int) -> DataFrame:
    """Pixels in the ledger of both years: whether their class changed (null is one), and the change of total stock."""
    zero = F.lit(0.0)
    stock = F.coalesce("soil_t_c", zero) + F.coalesce("aboveground_t_c", zero)
    state = F.struct("land_class", stock.alias("stock"))

    def in_year(year: int) -> Column:
        return F.max(F.when(F.col("survey_year") == year, state))

    both = ledger.groupBy("pointid").agg(in_year(before).alias("a"), in_year(after).alias("b"))
    return both.where("a is not null and b is not null").select(
        "pointid",
        (~F.col("a.land_class").eqNullSafe(F.col("b.land_class"))).alias("class_changed"),
        (F.col("b.stock") - F.col("a.stock")).alias("change"),
    )


def change_raster(changes: DataFrame, grid: RasterGrid) -> DataFrame:
    """Gains and losses per cell of a given grid; pixels outside it are dropped, so no cell depends on other land."""
    x, y, change = F.col("x_ft"), F.col("y_ft"), F.col("change")
    placed = changes.where(grid.covers(x, y))
    return placed.groupBy(grid.row(y).alias("row"), grid.col(x).alias("col")).agg(
        F.count(F.lit(1)).alias("pixels"),
        F.count_if("class_changed").alias("class_changes"),
        sum_or_zero(F.when(change > 0, change)).alias("gain_t_c"),
        sum_or_zero(F.when(change < 0, change)).alias("loss_t_c"),
    )


RASTER_COLUMNS = [
    "row",
    "col",
    "n_points",
    "class_code",
    "mean_total_stock",
    "mean_aboveground",
    "mean_soil",
    "mean_n2o",
]

RASTER_VALUE_COLUMNS = ["mean_total_stock", "mean_aboveground", "mean_soil", "mean_n2o"]


def raster_legend(raster: DataFrame, codes: DataFrame) -> DataFrame:
    """Class codes present in the raster with their names."""
    present = raster.where(F.col("class_code").isNotNull()).select("class_code").distinct()
    return present.join(sized_broadcast(codes), "class_code").select("class_code", "land_class")


def cell_centres(raster: DataFrame, grid: RasterGrid) -> DataFrame:
    r = F.lit(grid.resolution)
    return raster.select(
        "row",
        "col",
        (F.lit(grid.xmin) + (F.col("col") + 0.5) * r).alias("x_ft"),
        (F.lit(grid.ymax) - (F.col("row") + 0.5) * r).alias("y_ft"),
        "class_code",
        "mean_total_stock",
    )


def mask_to_farmland(raster: DataFrame) -> DataFrame:
    """Cells holding at least one surveyed farm point, values unchanged."""
    return raster.where(F.col("has_farmland")).select("row", "col", "class_code", "mean_total_stock")


def top_cells(raster: DataFrame, k: int = 100) -> DataFrame:
    """The k cells with the highest mean total stock (row, then col, break ties).

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by one
    merge of k rows per partition; only the k survivors are numbered.
    """
    order = [F.col("mean_total_stock").desc(), F.col("row").asc(), F.col("col").asc()]
    top = raster.where(F.col("mean_total_stock").isNotNull()).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_order"),
        "row",
        "col",
        "mean_total_stock",
        "n_points",
    )


def coarsen(raster: DataFrame, factor: int = 4) -> DataFrame:
    """Merge factor x factor blocks: mean of cell means, most common class (smallest on a tie)."""
    f = F.lit(int(factor))
    blocks = raster.withColumns({"_brow": F.floor(F.col("row") / f), "_bcol": F.floor(F.col("col") / f)})
    return blocks.groupBy("_brow", "_bcol").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.mode("class_code", True).alias("class_code"),
        *[exact_mean(c).alias(c) for c in RASTER_VALUE_COLUMNS],
    ).select(
        F.col("_brow").cast("bigint").alias("row"),
        F.col("_bcol").cast("bigint").alias("col"),
        "n_cells",
        "class_code",
        *RASTER_VALUE_COLUMNS,
    )


def refine(raster: DataFrame, factor: int = 2, values: Sequence[str] = ("class_code", "mean_total_stock")) -> DataFrame:
    """Split each cell into factor x factor cells carrying the same values."""
    steps = F.sequence(F.lit(0), F.lit(int(factor) - 1))
    f = F.lit(int(factor)).cast("bigint")
    return (
        raster.select("row", "col", *values, F.explode(steps).alias("_i"))
        .select("*", F.explode(steps).alias("_j"))
        .select(
            (F.col("row") * f + F.col("_i")).alias("row"),
            (F.col("col") * f + F.col("_j")).alias("col"),
            *values,
        )
    )


def pyramid_depth(raster: DataFrame) -> int:
    """Number of halvings until the occupied cells fall into one cell (one aggregated row)."""
    ext = raster.agg(F.min("row"), F.max("row"), F.min("col"), F.max("col")).first()
    if ext is None or ext[0] is None:
        return 0
    rmin, rmax, cmin, cmax = (int(v) for v in ext)
    depth = 0
    while (rmin >> depth) != (rmax >> depth) or (cmin >> depth) != (cmax >> depth):
        depth += 1
    return depth


def pyramid_level(level: DataFrame) -> DataFrame:
    """Next pyramid level: 2 x 2 blocks, weight-weighted mean of child values, summed weights."""
    blocks = level.select(
        F.floor(F.col("row") / 2).cast("bigint").alias("row"),
        F.floor(F.col("col") / 2).cast("bigint").alias("col"),
        "value",
        "weight",
    )
    present = F.col("value").isNotNull()
    return blocks.groupBy("row", "col").agg(
        F.try_divide(
            exact_sum(F.col("value") * F.col("weight")),
            exact_sum(F.when(present, F.col("weight").cast("double"))),
        ).alias("value"),
        F.sum("weight").alias("weight"),
    )


# ---------------------------------------------------------------------------
# Hexagon bins


@dataclass(frozen=True)
class HexGrid:
    """Hexagon lattice over a point extent with ``bins`` hexagons across."""

    xmin: float
    ymin: float
    wx: float
    wy: float

    @classmethod
    def over(cls, xmin: float, xmax: float, ymin: float, ymax: float, bins: int = 30) -> HexGrid:
        return cls(xmin, ymin, (xmax - xmin) / bins, (ymax - ymin) / bins)


def hex_extent(projected: DataFrame, bins: int = 30) -> HexGrid | None:
    row = projected.agg(F.min("x_ft"), F.max("x_ft"), F.min("y_ft"), F.max("y_ft")).first()
    if row is None or row[0] is None:
        return None
    return HexGrid.over(*(float(v) for v in row), bins=bins)


def hex_summary(projected: DataFrame, grid: HexGrid, value: str = "total_stock") -> DataFrame:
    """Point count and mean ``value`` per non-empty hexagon."""
    s3 = math.sqrt(3.0)
    u = F.try_divide(F.col("x_ft") - F.lit(grid.xmin), F.lit(grid.wx))
    v = F.try_divide(F.col("y_ft") - F.lit(grid.ymin), F.lit(s3 * grid.wy))
    hu, hv = hex_centre(u, v)
    binned = projected.select(hu.alias("hu"), hv.alias("hv"), value)
    return binned.groupBy("hu", "hv").agg(
        F.count(F.lit(1)).alias("n_points"), exact_mean(value).alias("mean_total_stock")
    ).select(
        "hu",
        "hv",
        (F.lit(grid.xmin) + F.col("hu") * F.lit(grid.wx)).alias("centre_x"),
        (F.lit(grid.ymin) + F.col("hv") * F.lit(s3 * grid.wy)).alias("centre_y"),
        "n_points",
        "mean_total_stock",
    )


# ---------------------------------------------------------------------------
# Connected patches: labels inside tiles, then connected components of the tile borders


def _labels_in_tile(ncols: int):
    def label(cells: pa.Table) -> pa.Table:
        """Cells of one tile with ``part``: the smallest cell id that same-class neighbours in the tile lead to."""
        cells = cells.sort_by("id")
        ids, codes, cols = (cells[name].to_numpy() for name in ("id", "class_code", "col"))
        pairs = []
        for step in (1, ncols):
            at = np.minimum(np.searchsorted(ids, ids + step), len(ids) - 1)
            beside = (ids[at] == ids + step) & (codes[at] == codes)
            if step == 1:
                # The last cell of a grid row has no right neighbour, though the next id exists.
                beside &= cols + 1 < ncols
            pairs.append(np.stack([np.flatnonzero(beside), at[beside]]))
        a, b = np.concatenate(pairs, axis=1)
        root = np.arange(len(ids))
        while (apart := root[a] != root[b]).any():
            x, y = root[a[apart]], root[b[apart]]
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while (root[root] != root).any():
                root = root[root]
        return cells.append_column("part", pa.array(ids[root]))

    return label


def _border_links(cells: DataFrame, tile: int) -> DataFrame:
    """(a, b) parts of one class that touch across the border of two tiles."""
    links = []
    for along, across in (("row", "col"), ("col", "row")):
        last = cells.where(F.col(across) % tile == tile - 1)
        last = last.select(along, (F.col(across) + 1).alias(across), "class_code", F.col("part").alias("a"))
        first = cells.where(F.col(across) % tile == 0).select("row", "col", "class_code", F.col("part").alias("b"))
        links.append(last.join(first, ["row", "col", "class_code"]).select("a", "b"))
    return links[0].unionByName(links[1]).distinct()


def class_patches(raster: DataFrame, grid: RasterGrid, tile: int = 256) -> DataFrame:
    """Maximal edge-connected sets of same-class cells, with size, acres and top-left cell.

    Cells are first joined inside square tiles of ``tile`` cells a side, which
    bounds what a task holds.  Only parts that touch a tile border are then
    connected across tiles, so a large patch is a few parts, not a node a cell.
    """
    checkpoint_dir(raster.sparkSession)
    cells = raster.where(F.col("class_code").isNotNull()).select(
        F.col("row").cast("long").alias("row"), F.col("col").cast("long").alias("col"), "class_code"
    )
    cells = cells.withColumn("id", F.col("row") * grid.ncols + F.col("col"))
    kind = f"row long, col long, class_code {cells.schema['class_code'].dataType.simpleString()}, id long, part long"
    tiles = cells.groupBy(F.floor(F.col("row") / tile), F.floor(F.col("col") / tile))
    cells = tiles.applyInArrow(_labels_in_tile(grid.ncols), kind).checkpoint()
    # Parts are summed up before they meet their patch, so a patch of many cells is no hot key.
    parts = cells.groupBy("part").agg(
        F.first("class_code").alias("class_code"),
        F.count(F.lit(1)).alias("cells"),
        F.min(F.struct("row", "col")).alias("_first"),
    )
    components = connected_components(_border_links(cells, tile))
    parts = parts.join(components, parts["part"] == components["node"], "left")
    acres_per_cell = grid.resolution * grid.resolution / SQ_FT_PER_ACRE
    return parts.groupBy(F.coalesce("component", "part").alias("patch_id")).agg(
        F.first("class_code").alias("class_code"),
        F.sum("cells").alias("cells"),
        F.min("_first").alias("_first"),
    ).select(
        F.col("patch_id").cast("bigint").alias("patch_id"),
        "class_code",
        "cells",
        (F.col("cells") * F.lit(acres_per_cell)).alias("acres"),
        F.col("_first.row").alias("first_row"),
        F.col("_first.col").alias("first_col"),
    )


def class_density_cells(points: DataFrame, grid: RasterGrid, pixel_m2: float = 900.0, acre_m2: float = 4047.0) -> DataFrame:
    """Per raster cell and land class: pixels, acres, total stock and stock per acre.

    The same binning as the rasters, keyed also by class, so a map can show
    how densely each class stores carbon where it occurs.
    """
    cells = points.select(
        grid.row(F.col("y_ft")).alias("row"), grid.col(F.col("x_ft")).alias("col"), "land_class", "total_stock"
    )
    sums = cells.groupBy("row", "col", "land_class").agg(
        F.count(F.lit(1)).alias("pixels"), exact_sum("total_stock").alias("stock_t_c")
    )
    acres = F.col("pixels").cast("double") * F.lit(pixel_m2) / F.lit(acre_m2)
    return sums.select(
        F.col("row").cast("bigint").alias("row"),
        F.col("col").cast("bigint").alias("col"),
        "land_class",
        "pixels",
        acres.alias("acres"),
        "stock_t_c",
        F.try_divide(F.col("stock_t_c"), acres).alias("stock_per_acre"),
    )

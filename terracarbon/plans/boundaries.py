"""Points in outlines by counting crossings.

A point lies inside an outline if a ray from it to the right crosses the
outline's edges an odd number of times.  Edges are cut into horizontal strips
and kept by the tiles of a strip that rays through them can start in, so a
point meets only the few edges near its own height, and no others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terracarbon.operators.lookup import sized_broadcast

# Height of a strip and width of its tiles, in the units of the outlines (feet).
STRIP = 1_000.0
TILE = 50_000.0


def _at(c: str | Column, size: float) -> Column:
    return F.floor((F.col(c) if isinstance(c, str) else c) / F.lit(size))


def outline_edges(vertices: DataFrame) -> DataFrame:
    """Edges of every outline from its lower to its upper end; level edges, which no ray crosses, are left out.

    Vertices are joined in ``seq`` order, the last with the first.
    """
    order = Window.partitionBy("shape_id").orderBy("seq", "x", "y")
    here = F.struct("y", "x")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    following = F.coalesce(F.lead(here).over(order), F.first(here).over(whole))
    ends = vertices.select(
        "shape_id",
        F.array_sort(F.array(here, following)).alias("ends"),
        F.min("x").over(Window.partitionBy("shape_id")).alias("left"),
    )
    edges = ends.select(
        "shape_id",
        "left",
        F.col("ends")[0]["x"].alias("x1"),
        F.col("ends")[0]["y"].alias("y1"),
        F.col("ends")[1]["x"].alias("x2"),
        F.col("ends")[1]["y"].alias("y2"),
    )
    return edges.where("y1 < y2")


def tiled_outlines(vertices: DataFrame, strip: float = STRIP, tile: float = TILE) -> DataFrame:
    """(strip, tile, outlines): the edges that rays from points of each tile may cross, by outline."""
    strips = F.explode(F.sequence(_at("y1", strip), _at("y2", strip)))
    tiles = F.explode(F.sequence(_at("left", tile), _at(F.greatest("x1", "x2"), tile)))
    placed = outline_edges(vertices).select("*", strips.alias("strip")).select("*", tiles.alias("tile"))
    edges = placed.groupBy("strip", "tile", "shape_id").agg(F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("edges"))
    return edges.groupBy("strip", "tile").agg(F.collect_list(F.struct("shape_id", "edges")).alias("outlines"))


def in_outlines(points: DataFrame, vertices: DataFrame, strip: float = STRIP, tile: float = TILE) -> DataFrame:
    """Each point (x_ft, y_ft) once per outline around it, with its ``shape_id``; null if there is none.

    Where outlines overlap, a point is inside each of them; a part that an
    outline runs around twice is outside it.  A point without a position is
    inside none.  Exactly on an edge, either answer may come out.
    """
    x, y = F.col("x_ft"), F.col("y_ft")

    def crossed(e: Column) -> Column:
        return (e.y1 <= y) & (y < e.y2) & (x < e.x1 + (y - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1))

    outlines = sized_broadcast(tiled_outlines(vertices, strip, tile))
    near = points.withColumns({"_strip": _at("y_ft", strip), "_tile": _at("x_ft", tile)})
    near = near.join(outlines, (F.col("_strip") == F.col("strip")) & (F.col("_tile") == F.col("tile")), "left")
    around = F.filter("outlines", lambda o: F.size(F.filter(o.edges, crossed)) % 2 == 1)
    return near.select(*points.columns, F.explode_outer(F.transform(around, lambda o: o.shape_id)).alias("shape_id"))

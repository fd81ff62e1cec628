"""Point-in-polygon join between incident points and census-block polygons.

Polygons come from the GeoJSON feature lines (Polygon or MultiPolygon, rings
of [lon, lat] points).  The join meets on grid cells: every polygon is listed
under each cell its bounding box touches, every point under its own cell.
Candidate pairs are then checked against the bounding box and with an even-odd
ray-crossing test over all rings (holes and multi-part polygons included).

When the polygon-cell table is small enough, measured in bytes, it is broadcast.
Otherwise both sides are dealt out by cell, and a task takes the polygons of a
cell one by one and checks all its points at once.  If only the first polygon of
each point is asked for, a point found in one is not looked up again, so polygons
that lie on top of each other cost little.  The points of a crowded cell are split
over many tasks.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructType

from crimescope.functions.numbers import whole_int
from crimescope.sources.blocks import parse_feature

# Grid cell size in degrees for the candidate join.
CELL_DEGREES = 0.01
# The same where both sides are dealt out by cell: fewer and larger groups.
WIDE_CELL_DEGREES = 0.03
# Polygon-cell rows are copied to every task up to this many bytes in all.
MAX_BROADCAST_BYTES = 64 << 20
# A row's fixed columns, and a [lon, lat] pair with its array's overhead.
_ROW_BYTES, _POINT_BYTES = 128, 56
# About how many points of one cell a task checks.
POINTS_AT_ONCE = 100_000
# Points times edges compared in one step, which bounds the memory for it.
_COMPARED_AT_ONCE = 1 << 21

_GEOMETRY_SCHEMA = "geometry: struct<type: string, coordinates: string>, properties: struct<OBJECTID: string, ZCTA20: string, POP20: string>"


def block_polygons(features: DataFrame) -> DataFrame:
    """object_id, zip, pop and rings (array of rings of [lon, lat]) per distinct feature line.

    Blocks without a geometry have NULL rings; they hold no point but count
    for the population."""
    parsed = features.select("feature").distinct().select(parse_feature(_GEOMETRY_SCHEMA).alias("f")).where("f is not null")
    gtype = F.col("f.geometry.type")
    coords = F.col("f.geometry.coordinates")
    rings = (
        F.when(gtype == "Polygon", F.from_json(coords, "array<array<array<double>>>"))
        .when(gtype == "MultiPolygon", F.flatten(F.from_json(coords, "array<array<array<array<double>>>>")))
    )
    return parsed.select(
        whole_int(F.col("f.properties.OBJECTID")).cast("bigint").alias("object_id"),
        F.col("f.properties.ZCTA20").alias("zip"),
        whole_int(F.col("f.properties.POP20")).alias("pop"),
        rings.alias("rings"),
    )


def _bbox(rings: Column):
    pts = F.flatten(rings)
    xs = F.transform(pts, lambda p: p[0])
    ys = F.transform(pts, lambda p: p[1])
    return F.array_min(xs), F.array_max(xs), F.array_min(ys), F.array_max(ys)


def _inside(rings: Column, px: Column, py: Column) -> Column:
    """Even-odd test of (px, py) against all rings."""

    def ring_parity(ring):
        edges = F.sequence(F.lit(0), F.size(ring) - 2)

        def cross(acc, i):
            a, b = ring[i], ring[i + 1]
            xi, yi, xj, yj = a[0], a[1], b[0], b[1]
            straddles = (yi > py) != (yj > py)
            hit = straddles & (px < (xj - xi) * (py - yi) / (yj - yi) + xi)
            return F.when(hit, ~acc).otherwise(acc)

        return F.when(F.size(ring) >= 2, F.aggregate(edges, F.lit(False), cross)).otherwise(F.lit(False))

    return F.aggregate(rings, F.lit(False), lambda acc, ring: F.when(ring_parity(ring), ~acc).otherwise(acc))


def _within(px: np.ndarray, py: np.ndarray, x: np.ndarray, y: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Even-odd test of points against all rings, given their corners and which of these end a ring."""
    edges = np.flatnonzero(~last[:-1])
    xi, yi, xj, yj = x[edges], y[edges], x[edges + 1], y[edges + 1]
    found, step = np.zeros(len(px), bool), max(1, _COMPARED_AT_ONCE // max(1, len(edges)))
    with np.errstate(divide="ignore", invalid="ignore"):
        for i in range(0, len(px), step):
            qx, qy = px[i : i + step, None], py[i : i + step, None]
            hits = ((yi > qy) != (yj > qy)) & (qx < (xj - xi) * (qy - yi) / (yj - yi) + xi)
            found[i : i + step] = hits.sum(axis=1) % 2 == 1
    return found


def _corners(rings: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """x, y and whether it ends its ring for each corner, and where the corners of each polygon start."""
    points = rings.values.values
    places, bounds = points.offsets.to_numpy(), rings.values.offsets.to_numpy()
    values = np.append(points.values.to_numpy(zero_copy_only=False).astype(float), [np.nan, np.nan])
    last = np.zeros(len(points), bool)
    last[bounds[1:][np.diff(bounds) > 0] - 1] = True
    return values[places[:-1]], values[places[:-1] + 1], last, bounds[rings.offsets.to_numpy()]


def polygon_cells(polygons: DataFrame, cell: float = CELL_DEGREES) -> DataFrame:
    """One row per (polygon, grid cell touched by its bounding box)."""
    x0, x1, y0, y1 = _bbox(F.col("rings"))
    boxed = polygons.where(F.size("rings") > 0).select("*", x0.alias("x0"), x1.alias("x1"), y0.alias("y0"), y1.alias("y1"))
    cx = F.explode(F.sequence(F.floor(F.col("x0") / cell), F.floor(F.col("x1") / cell)))
    with_x = boxed.select("*", cx.alias("cx"))
    cy = F.explode(F.sequence(F.floor(F.col("y0") / cell), F.floor(F.col("y1") / cell)))
    return with_x.select("*", cy.alias("cy"))


def locate_points(points: DataFrame, polygons: DataFrame, lat: str = "lat", lon: str = "lon", first: list[str] | None = None) -> DataFrame:
    """Pairs of each point with every polygon containing it (point columns + polygon columns but the rings).

    If ``first`` names polygon columns, each point comes with just the polygon
    that is first in their order, nulls before all else; no two points may be
    equal in all columns then.
    """
    own, others = points.columns, [c for c in polygons.columns if c != "rings"]
    cells = polygon_cells(polygons)
    size = cells.agg(F.sum(_ROW_BYTES + _POINT_BYTES * F.size(F.flatten("rings")).cast("bigint"))).first()[0] or 0
    if size > MAX_BROADCAST_BYTES:
        return _locate_by_cell(points, polygons, lat, lon, first)
    px, py = F.col(lon), F.col(lat)
    pairs = points.withColumns({"cx": F.floor(px / CELL_DEGREES), "cy": F.floor(py / CELL_DEGREES)}).join(F.broadcast(cells), ["cx", "cy"])
    in_box = px.between(F.col("x0"), F.col("x1")) & py.between(F.col("y0"), F.col("y1"))
    found = pairs.where(in_box).where(_inside(F.col("rings"), px, py)).select(*own, *others)
    if not first:
        return found
    least = F.min(F.struct(*first, *[c for c in others if c not in first])).alias("_first")
    return found.groupBy(own).agg(least).select(*own, *[F.col(f"_first.{c}").alias(c) for c in others])


def _locate_by_cell(points: DataFrame, polygons: DataFrame, lat: str, lon: str, first: list[str] | None) -> DataFrame:
    """The same pairs, found cell by cell."""
    own, others, cell = points.columns, [c for c in polygons.columns if c != "rings"], WIDE_CELL_DEGREES
    pts = points.select("*", F.floor(F.col(lon) / cell).alias("cx"), F.floor(F.col(lat) / cell).alias("cy"))
    crowds = pts.groupBy("cx", "cy").agg(F.ceil(F.count("*") / POINTS_AT_ONCE).cast("int").alias("blocks"))
    pts = pts.join(crowds, ["cx", "cy"]).withColumn("block", F.pmod(F.xxhash64(*own), "blocks").cast("int")).drop("blocks")
    listed = polygon_cells(polygons, cell).join(crowds, ["cx", "cy"]).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")

    def pair(near: pa.Table, blocks: pa.Table) -> pa.Table:
        if first:
            blocks = blocks.take(pc.sort_indices(blocks, [(c, "ascending") for c in first], null_placement="at_start"))
        px, py = near.column(lon).to_numpy(), near.column(lat).to_numpy()
        boxes = zip(*(blocks.column(c).to_numpy() for c in ("x0", "x1", "y0", "y1")), strict=True)
        x, y, last, starts = _corners(pa.concat_arrays(blocks.column("rings").chunks)) if len(blocks) else ([], [], [], [])
        left, found, holders = np.arange(len(px)), [np.zeros(0, int)], [np.zeros(0, int)]
        for i, (x0, x1, y0, y1) in enumerate(boxes):
            lx, ly = px[left], py[left]
            boxed = np.flatnonzero((lx >= x0) & (lx <= x1) & (ly >= y0) & (ly <= y1))
            corners = slice(starts[i], starts[i + 1])
            inside = boxed[_within(lx[boxed], ly[boxed], x[corners], y[corners], last[corners])]
            found.append(left[inside])
            holders.append(np.full(len(inside), i))
            if first:
                left = np.delete(left, inside)
                if not len(left):
                    break
        near, blocks = near.select(own).take(np.concatenate(found)), blocks.select(others).take(np.concatenate(holders))
        return pa.table([*near.columns, *blocks.columns], [*own, *others])

    keys = ["cx", "cy", "block"]
    schema = StructType([*points.schema, *polygons.select(others).schema])
    return pts.groupBy(keys).cogroup(listed.groupBy(keys)).applyInArrow(pair, schema)

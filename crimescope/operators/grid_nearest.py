"""Exact nearest station for large station tables, by grid search.

When the station table is too large to inline or to hold in one array row,
stations are bucketed into square grid cells of ``size`` degrees and every
point looks at the 3 x 3 block of cells around its own.  The nearest
candidate is certain when its distance is below a lower bound on the
distance from the point to anything outside the block:

* a station whose latitude is outside the block is at least
  R * |dlat| away (a meridian arc is the shortest way to change latitude);
* a station inside the block's latitude band but outside its longitudes has
  haversine a >= cos(lat_point) * cos_min(band) * sin^2(dlon / 2).

Points whose best candidate does not beat the bound (or that have none) are
searched again on a grid three times coarser, until one block spans the
globe.  Each pass works only on the points still unresolved, and that set is
checkpointed between passes so the lineage stays short.  The station side of
each candidate join is broadcast when its row count allows, otherwise
shuffled (adaptive execution splits crowded cells).
"""

import math

from pyspark.sql import DataFrame, functions as F

from crimescope.functions.geo import EARTH_RADIUS_KM, haversine_km
from crimescope.session import ensure_checkpoint_dir

# Station rows up to this count are broadcast in each candidate join.
MAX_BROADCAST_STATIONS = 2_000_000
_NEIGHBOURS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]


def _bound(lat: str, lon: str, size: float):
    """Lower bound (km) on the distance from the point to any station outside its block."""
    rad = math.pi / 180.0
    cy = F.floor(F.col(lat) / size)
    cx = F.floor(F.col(lon) / size)
    lat_lo, lat_hi = (cy - 1) * size, (cy + 2) * size
    lon_lo, lon_hi = (cx - 1) * size, (cx + 2) * size
    dlat = F.least(F.col(lat) - lat_lo, lat_hi - F.col(lat))
    by_lat = F.lit(EARTH_RADIUS_KM * rad) * dlat
    dlon = F.least(F.col(lon) - lon_lo, lon_hi - F.col(lon))
    # The smallest cosine in the band is at its largest absolute latitude.
    band_cos = F.greatest(F.cos(F.radians(F.greatest(F.abs(lat_lo), F.abs(lat_hi)))), F.lit(0.0))
    a = F.cos(F.radians(F.col(lat))) * band_cos * F.pow(F.sin(F.radians(dlon) / 2), 2)
    by_lon = F.lit(2.0 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
    # Across the 180th meridian longitudes wrap, so no bound holds there.
    wraps = (lon_lo <= -180.0) | (lon_hi >= 180.0)
    return F.when(wraps, F.lit(0.0)).otherwise(F.least(by_lat, by_lon))


def grid_assign(points: DataFrame, stations: DataFrame, lat: str = "lat", lon: str = "lon",
                size: float | None = None) -> DataFrame:
    """``points`` plus division and distance_km of the nearest station (stations already usable).

    ``stations`` has division, lat, lon.  Equal distances go to the smaller
    division name.  ``size`` is the first grid's cell size in degrees; by
    default about two stations' worth of the stations' bounding box.
    """
    spark = points.sparkSession
    ensure_checkpoint_dir(spark)
    st = stations.select("division", F.col("lat").alias("_s_lat"), F.col("lon").alias("_s_lon"))
    stats = st.agg(
        F.count(F.lit(1)).alias("n"),
        (F.max("_s_lat") - F.min("_s_lat")).alias("h"),
        (F.max("_s_lon") - F.min("_s_lon")).alias("w"),
    ).first()
    cols = points.columns
    if not stats["n"]:
        return points.where(F.lit(False)).select(
            *cols, F.lit(None).cast("string").alias("division"), F.lit(None).cast("double").alias("distance_km")
        )
    if size is None:
        area = max(stats["h"] or 0.0, 1e-3) * max(stats["w"] or 0.0, 1e-3)
        size = max(math.sqrt(2.0 * area / stats["n"]), 1e-4)
    broadcast_ok = stats["n"] <= MAX_BROADCAST_STATIONS

    pending = points.withColumn("_pid", F.monotonically_increasing_id())
    done: list[DataFrame] = []
    while True:
        last = size * 3 >= 360.0
        cells = st.select("*", F.floor(F.col("_s_lon") / size).alias("_cx"), F.floor(F.col("_s_lat") / size).alias("_cy"))
        if last:
            cells = cells.withColumn("_cx", F.lit(0).cast("bigint")).withColumn("_cy", F.lit(0).cast("bigint"))
            near = pending.select("*", F.lit(0).cast("bigint").alias("_cx"), F.lit(0).cast("bigint").alias("_cy"))
        else:
            offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in _NEIGHBOURS])
            near = pending.select("*", F.explode(offsets).alias("_o")).select(
                *pending.columns,
                (F.floor(F.col(lon) / size) + F.col("_o.dx")).alias("_cx"),
                (F.floor(F.col(lat) / size) + F.col("_o.dy")).alias("_cy"),
            )
        side = F.broadcast(cells) if broadcast_ok else cells
        pairs = near.join(side, ["_cx", "_cy"], "left")
        d = haversine_km(F.col(lat), F.col(lon), F.col("_s_lat"), F.col("_s_lon"))
        best = F.min(F.when(F.col("division").isNotNull(), F.struct(d.alias("d"), F.col("division").alias("division"))))
        grouped = pairs.groupBy("_pid").agg(
            *[F.first(c).alias(c) for c in pending.columns if c != "_pid"], best.alias("_best")
        )
        if last:
            done.append(grouped)
            break
        checked = grouped.withColumn("_ok", F.col("_best.d") < _bound(lat, lon, size))
        done.append(checked.where(F.col("_ok")).drop("_ok"))
        pending = checked.where(~F.coalesce(F.col("_ok"), F.lit(False))).select(*pending.columns).checkpoint()
        if pending.isEmpty():
            break
        size *= 3.0
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out.select(*cols, F.col("_best.division").alias("division"), F.col("_best.d").alias("distance_km"))

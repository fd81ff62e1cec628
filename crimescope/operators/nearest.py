"""Nearest police station for every incident point.

Each point goes to the station at the least great-circle distance; equal
distances go to the smaller division name.  Points must already carry usable
coordinates (see ``functions.geo.usable_point``); stations with a NULL or NaN
coordinate are never chosen.

The stations become one array of structs sorted by name, holding each
station's unit vector.  For every point:

1. the dot product of the point's and each station's unit vector is
   computed with plain arithmetic (the squared chord is 2 - 2 x dot, and the
   chord rises with great-circle distance, so it ranks the stations);
2. stations within 1e-12 of the largest dot product are candidates -- far
   wider than any rounding difference between this ranking and the
   haversine formula;
3. with a single candidate (nearly always) the exact haversine distance is
   computed once, for it; with several, each candidate's haversine distance
   is compared and equal distances go to the first, i.e. smallest, name.

So the result is exactly that of ranking every station by haversine, while
the per-point cost is a few multiplications per station and one haversine.

Where the station array comes from is the plan choice:

* Inline (no strategy requested, station table under ``MAX_INLINE_STATIONS``
  rows): the stations are read once on the driver behind that row check and
  their coordinates become literals in the projections of the scan's stage
  (the expressions are written as SQL text, so building them costs a few
  calls).  Stations are ranked by a NULL-free dot product, which keeps the
  stage's generated code small enough for the JIT.
* Joined (a strategy requested): the array is built as one row by Spark and
  paired with the points by the requested strategy -- ``broadcast`` plans a
  broadcast nested loop join, ``shuffle_replicate_nl`` a cartesian product
  with a one-row side.  The array's length is checked before it is built.
* Indexed (no strategy, more stations than the inline limit): each task holds a
  spatial index of the stations, up to a limit in bytes (see
  ``operators.station_index``).
* Grid (no strategy, stations beyond that limit): an exact search over a grid
  of station cells (see ``operators.grid_nearest``).

The inline, joined and indexed plans neither group by point nor shuffle
point-station pairs; the grid plan groups only each point's candidates from
nearby cells.
"""

import math

from pyspark.sql import Column, DataFrame, functions as F

from crimescope.functions.geo import haversine_km, haversine_sql, sql_double
from crimescope.operators.grid_nearest import grid_assign
from crimescope.operators.joins import normalize_strategy, with_strategy
from crimescope.operators.station_index import index_assign, index_fits

# Station tables up to this many rows are unrolled into per-station columns.
MAX_INLINE_STATIONS = 64
# Station tables up to this many rows are gathered into one array row for a
# requested strategy; larger ones always use the grid search.
MAX_ARRAY_STATIONS = 1_000_000
# Relative margin on the least squared chord that makes a station a candidate.
CHORD_MARGIN = 1e-9
# Absolute margin on the largest dot product of unit vectors that makes a
# station a candidate (rounding error of a dot product is about 1e-16).
DOT_MARGIN = 1e-12

_STATION_FIELDS = ("division", "lat", "lon", "x", "y", "z")


def usable_stations(stations: DataFrame) -> DataFrame:
    """Stations whose lat and lon are both finite numbers."""
    finite = [F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)) for c in ("lat", "lon")]
    return stations.where(finite[0] & finite[1])


def _unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    phi, lam = F.radians(lat), F.radians(lon)
    return F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)


def _unit_vector_py(lat: float, lon: float) -> tuple[float, float, float]:
    phi, lam = math.radians(lat), math.radians(lon)
    return math.cos(phi) * math.cos(lam), math.cos(phi) * math.sin(lam), math.sin(phi)


def _sq(c: Column) -> Column:
    return c * c


def _chord(px: Column, py: Column, pz: Column, s: Column) -> Column:
    return _sq(px - s["x"]) + _sq(py - s["y"]) + _sq(pz - s["z"])


def _exact_among(stations: Column, lat: Column, lon: Column, px, py, pz, limit: Column) -> Column:
    """(division, d) of the least haversine distance among chord candidates."""
    candidates = F.filter(stations, lambda s: _chord(px, py, pz, s) <= limit)
    init = F.struct(F.lit(None).cast("string").alias("division"), F.lit(None).cast("double").alias("d"))

    def step(acc, s):
        d = haversine_km(lat, lon, s["lat"], s["lon"])
        closer = acc["d"].isNull() | (d < acc["d"])
        return F.when(closer, F.struct(s["division"].alias("division"), d.alias("d"))).otherwise(acc)

    return F.aggregate(candidates, init, step)


def _assign(df: DataFrame, stations: Column, n: int | None, lat: str, lon: str,
            literals: list[tuple] | None = None) -> DataFrame:
    """Add division and distance_km.

    ``stations`` is the sorted station array; ``n`` its length when the
    ranking is unrolled (None ranks with array functions).  ``literals``,
    when given, are the same stations as (name, lat, lon, x, y, z) values,
    used directly in the unrolled ranking so the plan holds plain numbers.
    """
    p_lat, p_lon = F.col(lat), F.col(lon)
    vec = _unit_vector(p_lat, p_lon)
    # Points carry usable coordinates; declaring the vector non-NULL keeps
    # the generated code free of NULL checks, and so small.
    df = df.select("*", *[F.coalesce(e, F.lit(0.0)).alias(f"_p{c}") for c, e in zip("xyz", vec)])
    px, py, pz = F.col("_px"), F.col("_py"), F.col("_pz")
    helpers = ["_px", "_py", "_pz", "_lim", "_res"]
    if n is None:
        cmin = F.array_min(F.transform(stations, lambda s: _chord(px, py, pz, s)))
        df = df.select("*", (cmin * F.lit(1.0 + CHORD_MARGIN) + F.lit(1e-300)).alias("_lim"))
        res = _exact_among(stations, p_lat, p_lon, px, py, pz, F.col("_lim"))
    else:
        chords = [f"_c{i}" for i in range(n)]
        helpers += chords + ["_k", "_i"]
        # Stations are ranked by the dot product of unit vectors, written as
        # plain SQL text (one call per column): the largest dot product is the
        # nearest station, since the squared chord is 2 - 2 x dot.
        if literals is not None:
            terms = [
                F.expr(f"_px * {sql_double(x)} + _py * {sql_double(y)} + _pz * {sql_double(z)}")
                for *_, x, y, z in literals
            ]
        else:
            terms = [F.expr(" + ".join(f"_p{c} * _s{c}{i}" for c in "xyz")) for i in range(n)]
        df = df.select("*", *[t.alias(c) for t, c in zip(terms, chords)])
        dmax = f"greatest({', '.join(chords)})" if n > 1 else chords[0]
        df = df.select("*", F.expr(f"{dmax} - {sql_double(DOT_MARGIN)}").alias("_dlim"))
        # The same bound as a squared chord, for the exact check of near-ties.
        df = df.select("*", F.expr(f"(2.0D - 2.0D * _dlim) * {sql_double(1.0 + CHORD_MARGIN)} + 1e-300").alias("_lim"))
        helpers += ["_dlim"]
        k = " + ".join(f"CASE WHEN {c} >= _dlim THEN 1 ELSE 0 END" for c in chords)
        first = "CASE " + " ".join(f"WHEN {c} >= _dlim THEN {i + 1}" for i, c in enumerate(chords)) + " END"
        df = df.select("*", F.expr(k).alias("_k"), F.expr(first).alias("_i"))
        if literals is not None:
            names = "array(" + ", ".join(_sql_string(r[0]) for r in literals) + ")"
            lats = "array(" + ", ".join(sql_double(r[1]) for r in literals) + ")"
            lons = "array(" + ", ".join(sql_double(r[2]) for r in literals) + ")"
            d = haversine_sql(lat, lon, f"element_at({lats}, _i)", f"element_at({lons}, _i)")
            single = F.expr(f"named_struct('division', element_at({names}, _i), 'd', {d})")
        else:
            winner = F.element_at(stations, F.col("_i"))
            w_name, w_lat, w_lon = winner["division"], winner["lat"], winner["lon"]
            single = F.struct(w_name.alias("division"), haversine_km(p_lat, p_lon, w_lat, w_lon).alias("d"))
        res = F.when(F.col("_k") == 1, single).otherwise(
            _exact_among(stations, p_lat, p_lon, px, py, pz, F.col("_lim"))
        )
    df = df.select("*", res.alias("_res"))
    keep = [c for c in df.columns if c not in helpers]
    # No filter on the result: it would be pushed below these projections
    # and repeat the whole distance computation inside the scan's filter.
    return df.select(
        *keep, F.col("_res.division").alias("division"), F.col("_res.d").alias("distance_km")
    )


def _station_struct(name, lat, lon, x, y, z) -> Column:
    return F.struct(*[v.alias(f) for f, v in zip(_STATION_FIELDS, (name, lat, lon, x, y, z))])


def station_array(stations: DataFrame) -> DataFrame:
    """One row holding every usable station, sorted by name.

    ``stations`` is the array of structs; ``xs``, ``ys`` and ``zs`` hold the
    unit vectors again as NULL-free double arrays in the same order, which
    keeps the per-point ranking code free of NULL checks.
    """
    s = usable_stations(stations)
    x, y, z = _unit_vector(F.col("lat"), F.col("lon"))
    row = _station_struct(F.col("division"), F.col("lat"), F.col("lon"), x, y, z)
    sorted_row = s.select(row.alias("s")).agg(F.array_sort(F.collect_list("s")).alias("stations"))
    def field(name):
        return lambda e: F.coalesce(e[name], F.lit(0.0))

    return sorted_row.select("stations", *[F.transform("stations", field(c)).alias(f"{c}s") for c in "xyz"])


def _literals(rows: list[tuple]) -> list[tuple]:
    return [(name, lat, lon, *_unit_vector_py(lat, lon)) for name, lat, lon in rows]


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _literal_array(literals: list[tuple]) -> Column:
    structs = []
    for row in literals:
        fields = [_sql_string(row[0])] + [sql_double(v) for v in row[1:]]
        structs.append("named_struct(" + ", ".join(f"'{f}', {v}" for f, v in zip(_STATION_FIELDS, fields)) + ")")
    return F.expr("array(" + ", ".join(structs) + ")")


def _no_station(points: DataFrame) -> DataFrame:
    return points.where(F.lit(False)).select(
        "*",
        F.lit(None).cast("string").alias("division"),
        F.lit(None).cast("double").alias("distance_km"),
    )


def assign_nearest(
    points: DataFrame,
    stations: DataFrame,
    strategy: str | None = None,
    lat: str = "lat",
    lon: str = "lon",
    max_inline: int = MAX_INLINE_STATIONS,
) -> DataFrame:
    """``points`` plus ``division`` and ``distance_km`` of the nearest usable station.

    ``strategy`` names how points and stations are paired (see
    ``operators.joins``); without one, small station tables are inlined.
    No usable station gives no rows.
    """
    s = normalize_strategy(strategy)
    usable = usable_stations(stations)
    if s is None:
        rows = (
            usable.select("division", "lat", "lon")
            .orderBy("division", "lat", "lon")
            .limit(max_inline + 1)
            .collect()
        )
        if len(rows) <= max_inline:
            if not rows:
                return _no_station(points)
            lits = _literals([(r[0], float(r[1]), float(r[2])) for r in rows])
            return _assign(points, _literal_array(lits), len(lits), lat, lon, lits)
        if index_fits(usable):
            return index_assign(points, usable, lat, lon)
        if not points.isStreaming:
            # Too many stations for one task: exact grid search.
            return grid_assign(points, usable.select("division", "lat", "lon"), lat, lon)
        # A stream cannot run the grid search's passes; pair with the broadcast array.
        s = "broadcast"
    n = usable.limit(MAX_ARRAY_STATIONS + 1).count()
    if n == 0:
        return _no_station(points)
    if n > MAX_ARRAY_STATIONS and not points.isStreaming:
        # Too many for one row, whichever way it would be paired.
        return grid_assign(points, usable.select("division", "lat", "lon"), lat, lon)
    unrolled = n <= max_inline
    side = station_array(stations)
    scalars = []
    if unrolled:
        # On the one station row, each station's unit vector as plain NULL-free
        # columns, so the per-point ranking reads columns, not array slots.
        scalars = [f"_s{c}{i}" for i in range(n) for c in "xyz"]
        side = side.select(
            "stations",
            *[F.coalesce(F.col(f"{c}s")[i], F.lit(0.0)).alias(f"_s{c}{i}") for i in range(n) for c in "xyz"],
        )
    arr = with_strategy(side, s)
    if s is None:
        arr = F.broadcast(arr)
    paired = points.crossJoin(arr)
    out = _assign(paired, F.col("stations"), n if unrolled else None, lat, lon)
    return out.drop("stations", "xs", "ys", "zs", *scalars)


def all_station_distances(
    points: DataFrame, stations: DataFrame, lat: str = "lat", lon: str = "lon"
) -> DataFrame:
    """Every (point, usable station) pair with its distance: the pairs are the result.

    The station side is broadcast after a size check; stations sharing a
    name stay separate.
    """
    st = usable_stations(stations).select(
        F.col("division"), F.col("lat").alias("_s_lat"), F.col("lon").alias("_s_lon")
    )
    n = st.limit(MAX_ARRAY_STATIONS + 1).count()
    side = F.broadcast(st) if n <= MAX_ARRAY_STATIONS else st
    pairs = points.crossJoin(side)
    return pairs.withColumn(
        "distance_km", haversine_km(F.col(lat), F.col(lon), F.col("_s_lat"), F.col("_s_lon"))
    ).drop("_s_lat", "_s_lon")

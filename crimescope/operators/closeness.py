"""Groups of events that follow one another closely in place and time.

Two events of one kind are linked when they are at most ``km`` and ``days``
apart; a group holds all events that links join, however long the chain.

Events fall into cells so small that any two in a cell are linked, and cells into
blocks.  A block also gets the cells just outside that its own may be linked with,
so each block finds its groups by itself and every event is sent to few blocks.
What is left is to join groups of different blocks that share a cell, or that hold
the same event, since an event may have been recorded at several places or days.

Places may lie anywhere but within a degree of a pole or across the 180th meridian.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from crimescope.functions.geo import EARTH_RADIUS_KM
from crimescope.operators.graphs import components, stored

KM_PER_DEGREE = EARTH_RADIUS_KM * math.pi / 180
#: Cells along the sides of a block, and in time.
WIDE, LONG = 64, 16
#: Pairs of a place and a cell, or of two places, that are compared at once.
AT_ONCE = 1 << 20


def _merged(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest cell of each cell's group, once the groups of a[i] and b[i] are joined."""
    while True:
        a, b = root[a], root[b]
        apart = a != b
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while ((up := root[root]) != root).any():
            root = up


def _km_between(lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray) -> np.ndarray:
    s_phi, s_lam = np.sin(np.radians(lat2 - lat1) / 2), np.sin(np.radians(lon2 - lon1) / 2)
    a = s_phi * s_phi + np.cos(np.radians(lat1)) * np.cos(np.radians(lat2)) * (s_lam * s_lam)
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(1, np.sqrt(a)))


def _cell_groups(cell: np.ndarray, day: np.ndarray, lat: np.ndarray, lon: np.ndarray, steps: np.ndarray, km: float, days: int) -> tuple[np.ndarray, np.ndarray]:
    """The different cells, ascending, and the place in that list of the first cell of each one's group.

    ``steps`` lead from a cell to those it may be linked with, the nearest first."""
    order = np.lexsort((lon, lat, cell))
    cell, day, lat, lon = cell[order], day[order], lat[order], lon[order]
    # Of the days at one place the first and last of a cell decide.
    heads = np.flatnonzero(np.concatenate([[True], (np.diff(cell) != 0) | (np.diff(lat) != 0) | (np.diff(lon) != 0)]))
    first, last = np.minimum.reduceat(day, heads), np.maximum.reduceat(day, heads)
    cell, lat, lon = cell[heads], lat[heads], lon[heads]
    cells, starts, own, sizes = np.unique(cell, return_index=True, return_inverse=True, return_counts=True)
    root, at_once = np.arange(len(cells)), max(1, AT_ONCE // len(cell))
    for i in range(0, len(steps), at_once):
        sought = cell + steps[i : i + at_once, None]
        found = np.minimum(np.searchsorted(cells, sought), len(cells) - 1)
        hit = cells[found] == sought
        places, others = np.nonzero(hit)[1], found[hit]
        while len(places):
            # Cells that are joined already need no further link.
            apart = root[own[places]] != root[others]
            places, others = places[apart], others[apart]
            n = max(1, int(np.searchsorted(np.cumsum(sizes[others]), AT_ONCE)))
            number = sizes[others[:n]]
            p = np.repeat(places[:n], number)
            q = np.repeat(starts[others[:n]] - np.cumsum(number) + number, number) + np.arange(len(p))
            near = (first[q] - last[p] <= days) & (_km_between(lat[p], lon[p], lat[q], lon[q]) <= km)
            root = _merged(root, own[p[near]], own[q[near]])
            places, others = places[n:], others[n:]
    return cells, root


def close_groups(events: DataFrame, km: float, days: int, folder: str) -> DataFrame:
    """kind, id, first and last day and ``group`` of every event in ``events`` (kind, id, day, lat, lon).

    An event may have several rows.  Nulls must be gone.  Steps of the search
    are stored under ``folder``, a new one."""
    # The diagonal of a cell is just under ``km``, its time at most ``days``.
    side = 0.99 * km / math.sqrt(2) / KM_PER_DEGREE
    up = math.ceil(km / (side * KM_PER_DEGREE))
    placed = events.select(
        "kind", "id", F.datediff("day", F.lit("1970-01-01").cast("date")).alias("day"), "lat", "lon",
        F.floor(F.datediff("day", F.lit("1970-01-01").cast("date")) / (days + 1)).cast("int").alias("t"),
        F.floor(F.col("lat") / side).cast("int").alias("y"), F.floor(F.col("lon") / side).cast("int").alias("x"),
    )
    # Meridians draw closer away from the equator, so more cells lie within reach.
    edge = F.radians(F.least(F.abs(F.col("y") * side) + 2 * up * side, F.lit(89.5)))
    across = F.ceil(km / (side * KM_PER_DEGREE) / F.cos(edge)).cast("int")

    def blocks(low: Column, high: Column, size: int) -> Column:
        return F.sequence(F.floor(low / size).cast("int"), F.floor(high / size).cast("int"))

    t, y, x = F.col("t"), F.col("y"), F.col("x")
    within = {"block_t": blocks(t - 1, t, LONG), "block_y": blocks(y - up, y + up, WIDE), "block_x": blocks(x - across, x + across, WIDE)}
    dealt = placed.select("kind", "day", "lat", "lon", "t", "y", "x", across.alias("across"))
    for name, found in within.items():
        dealt = dealt.withColumn(name, F.explode(found))

    def group(block: pa.Table) -> pa.Table:
        day, lat, lon, t, y, x, across = (block.column(c).to_numpy() for c in ("day", "lat", "lon", "t", "y", "x", "across"))
        corner, reach = [int(v.min()) for v in (t, y, x)], int(across.max())
        # Room behind each row of cells, so that no step leads into the next one.
        high, wide = int(y.max()) - corner[1] + 1 + up, int(x.max()) - corner[2] + 1 + reach
        cell = ((t.astype(np.int64) - corner[0]) * high + (y - corner[1])) * wide + (x - corner[2])
        steps = [(dt, dy, dx) for dt in (0, 1) for dy in range(-up, up + 1) for dx in range(-reach, reach + 1) if dt or (dy, dx) > (0, 0)]
        steps.sort(key=lambda s: s[0] + s[1] ** 2 + s[2] ** 2)
        cells, root = _cell_groups(cell, day, lat, lon, np.array([(dt * high + dy) * wide + dx for dt, dy, dx in steps]), km, days)
        columns = [pa.repeat(block.column("kind")[0], len(cells))]
        for c in (cells, cells[root]):
            columns += [pa.array(v + k, pa.int32()) for v, k in zip((c // wide // high, c // wide % high, c % wide), corner, strict=True)]
        b = [block.column(f"block_{c}")[0].as_py() for c in "tyx"]
        inside = np.all([v.to_numpy() // size == k for v, size, k in zip(columns[1:4], (LONG, WIDE, WIDE), b, strict=True)], axis=0)
        return pa.Table.from_arrays([*columns, pa.array(inside)], ["kind", "t", "y", "x", "root_t", "root_y", "root_x", "inside"])

    kind = events.schema["kind"].dataType.simpleString()
    schema = f"kind {kind}, t int, y int, x int, root_t int, root_y int, root_x int, inside boolean"
    cells = stored(dealt.groupBy("kind", *within).applyInArrow(group, schema), f"{folder}/cells")
    root = F.struct("kind", "root_t", "root_y", "root_x").alias("root")
    shared = cells.where(F.size(within["block_t"]) * F.size(within["block_y"]) * F.size(within["block_x"]) > 1)
    shared = shared.groupBy("kind", "t", "y", "x").agg(F.collect_set(root).alias("roots"))
    rooted = placed.select("kind", "id", "day", "t", "y", "x").join(cells.where("inside").select("kind", "t", "y", "x", root), ["kind", "t", "y", "x"])
    day = [F.date_from_unix_date(f("day")).alias(name) for f, name in ((F.min, "first"), (F.max, "last"))]
    found = stored(rooted.groupBy("kind", "id").agg(*day, F.collect_set("root").alias("roots")), f"{folder}/events")
    links = shared.select("roots").union(found.select("roots")).where(F.size("roots") > 1)
    joined = components(links.select(F.col("roots")[0].alias("a"), F.explode("roots").alias("b")), folder).toDF("node", "group")
    found = found.select("kind", "id", "first", "last", F.col("roots")[0].alias("node"))
    return found.join(joined, "node", "left").select("kind", "id", "first", "last", F.coalesce("group", "node").alias("group"))

import json

from pyspark.sql import functions as F

from crimescope import sources
from crimescope.functions.geo import usable_point
from crimescope.plans import spatial


def _inside(rings, x, y):
    inside = False
    for ring in rings:
        for (xi, yi), (xj, yj) in zip(ring[:-1], ring[1:]):
            if (yi > y) != (yj > y) and x < (xj - xi) * (y - yi) / (yj - yi) + xi:
                inside = not inside
    return inside


def test_zip_incident_rate_matches_brute_force(spark, small_dir):
    inc = sources.load_incidents(spark, small_dir)
    lines = sources.feature_lines(sources.read_block_lines(spark, small_dir))
    income = sources.load_income(spark, small_dir)
    got = {r["zip"]: (r["incidents"], r["population"]) for r in spatial.zip_incident_rate(inc, lines, income).collect()}

    blocks, people = {}, {}
    for text in {r[0] for r in lines.collect()}:
        try:
            f = json.loads(text)
        except ValueError:
            continue
        p = f["properties"]
        if p.get("ZCTA20") is not None and p.get("POP20") is not None:
            zip_code = str(p["ZCTA20"])
            people[zip_code] = people.get(zip_code, 0) + int(p["POP20"])
        g = f.get("geometry")
        if not g:
            continue
        rings = g["coordinates"] if g["type"] == "Polygon" else [r for poly in g["coordinates"] for r in poly]
        p = f["properties"]
        blocks[p["OBJECTID"]] = (None if p.get("ZCTA20") is None else str(p["ZCTA20"]), rings, p.get("POP20"))
    counts = {}
    for lat, lon in inc.where(usable_point("lat", "lon")).select("lat", "lon").collect():
        hits = sorted(oid for oid, (_, rings, _) in blocks.items() if _inside(rings, lon, lat))
        if hits and blocks[hits[0]][0] is not None:
            z = blocks[hits[0]][0]
            counts[z] = counts.get(z, 0) + 1
    for z, n in counts.items():
        assert got[z][0] == n, z
    assert {z: n for z, (_, n) in got.items() if n is not None} == people
    assert sum(v[0] for v in got.values()) == sum(counts.values()) > 0


def test_salted_polygon_join_matches_broadcast(spark, small_dir, monkeypatch):
    from crimescope.operators import polygons

    inc = sources.load_incidents(spark, small_dir)
    lines = sources.feature_lines(sources.read_block_lines(spark, small_dir))
    income = sources.load_income(spark, small_dir)
    want = sorted(tuple(r) for r in spatial.zip_incident_rate(inc, lines, income).collect())
    monkeypatch.setattr(polygons, "MAX_BROADCAST_BYTES", -1)
    got = sorted(tuple(r) for r in spatial.zip_incident_rate(inc, lines, income).collect())
    assert got == want


def test_blocks_on_top_of_each_other_are_searched_until_the_first(spark, monkeypatch):
    """Made-up squares, all over one another: a point belongs to the one with the least number."""
    from crimescope.operators import polygons

    def square(x, y, size):
        return [[[x, y], [x + size, y], [x + size, y + size], [x, y + size], [x, y]]]

    shapes = [(i, f"z{i}", square(10.0, 20.0, 0.002 * i)) for i in range(1, 30)] + [(None, "hole", square(10.04, 20.0, 0.01) + square(10.042, 20.002, 0.004))]
    blocks = spark.createDataFrame(shapes, "object_id long, zip string, rings array<array<array<double>>>")
    points = spark.createDataFrame([(20.0 + 0.001 * i, 10.0005 + 0.003 * i) for i in range(20)], "lat double, lon double")
    want = {}
    for p in points.collect():
        found = [(n is not None, n or 0, z) for n, z, rings in shapes if _inside(rings, p.lon, p.lat)]
        if found:
            want[p.lat, p.lon] = min(found)[2]
    for limit in (polygons.MAX_BROADCAST_BYTES, -1):
        monkeypatch.setattr(polygons, "MAX_BROADCAST_BYTES", limit)
        rows = polygons.locate_points(points, blocks, first=["object_id", "zip"]).collect()
        assert len(rows) == len(want) and {(r.lat, r.lon): r.zip for r in rows} == want

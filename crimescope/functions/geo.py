"""Great-circle distance as a column expression.

d = 2R asin(min(1, sqrt(a))), a = sin^2(dphi/2) + cos(phi1) cos(phi2)
sin^2(dlambda/2), with latitudes phi and longitudes lambda in radians and the
mean Earth radius R.  Written with built-in functions so that it compiles into
the generated code of the stage instead of calling Python per row.
"""

from pyspark.sql import Column, functions as F

# Mean Earth radius in kilometres used for every distance.
EARTH_RADIUS_KM = 6371.0088


def _col(c):
    if isinstance(c, (int, float)):
        return F.lit(float(c))
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Distance in km between two points given in degrees (columns or numbers)."""
    lat1, lon1, lat2, lon2 = map(_col, (lat1, lon1, lat2, lon2))
    dphi = F.radians(lat2 - lat1)
    dlam = F.radians(lon2 - lon1)
    s_phi, s_lam = F.sin(dphi / 2), F.sin(dlam / 2)
    a = s_phi * s_phi + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * (s_lam * s_lam)
    return F.lit(2.0 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def usable_point(lat: Column | str, lon: Column | str) -> Column:
    """Both coordinates non-NULL, not NaN and each non-zero (no range check)."""
    # Each coordinate is named once, since a filter repeats the cast behind every mention.
    known = [F.coalesce(F.nanvl(_col(c), F.lit(0.0)), F.lit(0.0)) != 0 for c in (lat, lon)]
    return known[0] & known[1]


def sql_double(value: float) -> str:
    """A double literal in Spark SQL text that reads back as exactly ``value``."""
    return f"({float(value)!r}D)"


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """SQL text of ``haversine_km`` over SQL expressions (same operations, same result)."""
    return (
        f"({sql_double(2.0 * EARTH_RADIUS_KM)} * asin(least({sql_double(1.0)}, sqrt("
        f"sin(radians(({lat2}) - ({lat1})) / 2) * sin(radians(({lat2}) - ({lat1})) / 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2}))"
        f" * (sin(radians(({lon2}) - ({lon1})) / 2) * sin(radians(({lon2}) - ({lon1})) / 2))))))"
    )

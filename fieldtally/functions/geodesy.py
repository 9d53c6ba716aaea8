"""Distances and areas on the WGS84 ellipsoid.

Points are converted to Earth-centred (ECEF) ``x``, ``y`` and ``z`` in metres. The poles and the antimeridian
then need no special handling, and chord length gives a cheap lower bound on geodesic distance.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldtally.functions.selections import Box

# The defining constants of WGS84.
EQUATORIAL_RADIUS_M = 6378137.0
FLATTENING = 1 / 298.257223563

POLAR_RADIUS_M = EQUATORIAL_RADIUS_M * (1 - FLATTENING)
ECCENTRICITY_SQUARED = FLATTENING * (2 - FLATTENING)
MIN_CURVATURE_RADIUS_M = POLAR_RADIUS_M**2 / EQUATORIAL_RADIUS_M

# Up to this chord length, the closed-form short_distance is within 0.1 mm of the geodesic distance.
MAX_SHORT_CHORD_M = 300_000.0

# Euclidean distance in metres from ``from_x``, ``from_y``, ``from_z`` to ``x``, ``y``, ``z``.
CHORD_SQL = "sqrt((x - from_x) * (x - from_x) + (y - from_y) * (y - from_y) + (z - from_z) * (z - from_z))"


def is_valid_coordinate(lat: str, lon: str) -> Column:
    """Check that coordinates are in range. Null, NaN and out-of-range values yield false or null."""
    return F.expr(f"{lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180")


def canonical_longitude_sql(lat: str, lon: str) -> str:
    """Build SQL that normalises ambiguous longitudes: 0 at the poles and 180 on the antimeridian."""
    return f"CASE WHEN abs({lat}) = 90 THEN 0 WHEN {lon} = -180 THEN 180 ELSE double({lon}) END"


def canonical_longitude(lat: str, lon: str) -> Column:
    return F.expr(canonical_longitude_sql(lat, lon))


def to_ecef_sql(lat: str, lon: str) -> dict[str, str]:
    """Build SQL for the ECEF ``x``, ``y`` and ``z`` of a point given in degrees."""
    phi = f"radians(double({lat}))"
    lam = f"radians(double({lon}))"
    prime_vertical_radius = f"({EQUATORIAL_RADIUS_M}D / sqrt(1 - {ECCENTRICITY_SQUARED}D * pow(sin({phi}), 2)))"
    return {
        "x": f"{prime_vertical_radius} * cos({phi}) * cos({lam})",
        "y": f"{prime_vertical_radius} * cos({phi}) * sin({lam})",
        "z": f"{prime_vertical_radius} * {1 - ECCENTRICITY_SQUARED}D * sin({phi})",
    }


def to_ecef(lat: str, lon: str, prefix: str = "") -> dict[str, Column]:
    return {prefix + axis: F.expr(sql) for axis, sql in to_ecef_sql(lat, lon).items()}


def chord() -> Column:
    return F.expr(CHORD_SQL)


def chord_bounds_to_box() -> dict[str, Column]:
    """Return the ``nearest`` and ``farthest`` chord distances to the bounding box ``min_x`` ... ``max_z``."""
    min_sq = " + ".join(
        f"pow(greatest(min_{axis} - from_{axis}, from_{axis} - max_{axis}, 0D), 2)"
        for axis in "xyz"
    )
    max_sq = " + ".join(
        f"pow(greatest(max_{axis} - from_{axis}, from_{axis} - min_{axis}), 2)"
        for axis in "xyz"
    )
    return {"nearest": F.expr(f"sqrt({min_sq})"), "farthest": F.expr(f"sqrt({max_sq})")}


def distance_upper_bound(chord_m: str) -> Column:
    """Return an upper bound on geodesic distance, using the maximum curvature (a meridian at the equator)."""
    diameter = 2 * MIN_CURVATURE_RADIUS_M
    half_equator = math.pi * EQUATORIAL_RADIUS_M
    return F.expr(
        f"if({chord_m} < {0.99 * diameter}D, {diameter}D * asin({chord_m} / {diameter}D), {half_equator}D)"
    )


def short_distance_sql(chord_m: str) -> str:
    """Build SQL for the geodesic distance between the endpoints of a chord of at most ``MAX_SHORT_CHORD_M``.

    At this length the geodesic approximates a circular arc with the surface's curvature at its midpoint, along
    its azimuth. The arc length is the chord length times a rapidly converging series in that curvature.
    """
    axis_ratio_sq = (EQUATORIAL_RADIUS_M / POLAR_RADIUS_M) ** 2
    radial_sq = "pow(x + from_x, 2) + pow(y + from_y, 2)"
    axial_sq = "pow(z + from_z, 2)"
    latitude_term = f"({radial_sq} + {axis_ratio_sq}D * {axial_sq}) / ({radial_sq} + {axis_ratio_sq**2}D * {axial_sq})"
    azimuth_term = f"{chord_m} + {axis_ratio_sq - 1}D * pow(z - from_z, 2) / greatest({chord_m}, 1e-9D)"
    angle_sq = f"(pow({azimuth_term}, 2) * {latitude_term} / {EQUATORIAL_RADIUS_M**2}D)"
    return f"{chord_m} * (1 + {angle_sq} * (1D / 24 + {angle_sq} * 3D / 640))"


def short_distance(chord_m: str) -> Column:
    return F.expr(short_distance_sql(chord_m))


def bounding_boxes(lat: float, lon: float, radius_m: float) -> list[Box]:
    """Return a bounding box for all points within the radius, split in two if it crosses the antimeridian."""
    angular_radius = radius_m / MIN_CURVATURE_RADIUS_M + 1e-9
    south = lat - math.degrees(angular_radius)
    north = lat + math.degrees(angular_radius)
    if south <= -90 or north >= 90:
        return [Box(max(south, -90), min(north, 90), -180, 180)]
    half_width = math.degrees(
        math.asin(min(1.0, math.sin(angular_radius) / math.cos(math.radians(lat))))
    )
    lon_ranges = [
        (lon + offset - half_width, lon + offset + half_width)
        for offset in (-360, 0, 360)
    ]
    return [
        Box(south, north, max(west, -180), min(east, 180))
        for west, east in lon_ranges
        if west <= 180 and east >= -180
    ]


def cell_area_km2(
    lat: str = "node_lat", lon: str = "node_lon", cell_size: str = "scale_deg"
) -> Column:
    """Return the area of the grid cell centred on a node, with its edges clamped to valid coordinates."""
    eccentricity = math.sqrt(ECCENTRICITY_SQUARED)

    def edge_sql(centre: str, sign: str, limit: int) -> str:
        return f"least(greatest(double({centre}) {sign} double({cell_size}) / 2, -{limit}D), {limit}D)"

    def zone_integral_sql(edge_lat: str) -> str:
        sin_lat = f"sin(radians({edge_lat}))"
        e_sin_lat = f"({eccentricity}D * {sin_lat})"
        return f"({sin_lat} / (1 - pow({e_sin_lat}, 2)) + atanh({e_sin_lat}) / {eccentricity}D)"

    zone = f"({zone_integral_sql(edge_sql(lat, '+', 90))} - {zone_integral_sql(edge_sql(lat, '-', 90))})"
    width = f"radians({edge_sql(lon, '+', 180)} - {edge_sql(lon, '-', 180)})"
    return F.expr(f"{POLAR_RADIUS_M**2 / 2e6}D * {width} * {zone}")

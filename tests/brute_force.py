"""Simple, slow reference implementations for verifying the library's optimised algorithms."""

import math
import re
from fractions import Fraction

EQUATORIAL_RADIUS_M = 6378137.0
FLATTENING = 1 / 298.257223563
POLAR_RADIUS_M = EQUATORIAL_RADIUS_M * (1 - FLATTENING)


def distance_m(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    """Return metres by Vincenty's inverse formula (1975), with sub-millimetre accuracy except near antipodes."""
    u1, u2 = (
        math.atan((1 - FLATTENING) * math.tan(math.radians(lat)))
        for lat in (lat1, lat2)
    )
    sin1 = math.sin(u1)
    cos1 = math.cos(u1)
    sin2 = math.sin(u2)
    cos2 = math.cos(u2)
    lam = delta_lon = math.radians((lon2 - lon1 + 180) % 360 - 180)
    for _ in range(50):
        sin_sigma = math.hypot(
            cos2 * math.sin(lam), cos1 * sin2 - sin1 * cos2 * math.cos(lam)
        )
        cos_sigma = sin1 * sin2 + cos1 * cos2 * math.cos(lam)
        if sin_sigma == 0:
            return 0.0
        sigma = math.atan2(sin_sigma, cos_sigma)
        sin_alpha = cos1 * cos2 * math.sin(lam) / sin_sigma
        cos_sq_alpha = 1 - sin_alpha**2
        cos_2sigma_m = (
            cos_sigma - 2 * sin1 * sin2 / cos_sq_alpha if cos_sq_alpha else 0.0
        )
        c = FLATTENING / 16 * cos_sq_alpha * (4 + FLATTENING * (4 - 3 * cos_sq_alpha))
        correction = (
            (1 - c)
            * FLATTENING
            * sin_alpha
            * (
                sigma
                + c
                * sin_sigma
                * (cos_2sigma_m + c * cos_sigma * (2 * cos_2sigma_m**2 - 1))
            )
        )
        if abs(delta_lon + correction - lam) < 1e-15:
            break
        lam = delta_lon + correction
    u_sq = cos_sq_alpha * ((EQUATORIAL_RADIUS_M / POLAR_RADIUS_M) ** 2 - 1)
    a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    higher_order = cos_sigma * (2 * cos_2sigma_m**2 - 1) - b / 6 * cos_2sigma_m * (
        4 * sin_sigma**2 - 3
    ) * (4 * cos_2sigma_m**2 - 3)
    return (
        POLAR_RADIUS_M
        * a
        * (sigma - b * sin_sigma * (cos_2sigma_m + b / 4 * higher_order))
    )


def trigram_set(text: str | None) -> set[str]:
    words = [f"  {word} " for word in re.findall(r"[^\W_]+", (text or "").lower())]
    return {word[start : start + 3] for word in words for start in range(len(word) - 2)}


def similarity(first: set[str], second: set[str]) -> Fraction:
    return Fraction(len(first & second), len(first | second) or 1)


def find_connected_components(nodes, has_edge) -> list[set]:
    """Return the connected components of the graph defined by ``nodes`` and the ``has_edge`` predicate."""
    components = []
    for node in nodes:
        adjacent = [
            component
            for component in components
            if any(has_edge(node, member) for member in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [{node}.union(*adjacent)]
    return components

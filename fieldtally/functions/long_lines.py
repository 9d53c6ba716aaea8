"""Geodesic distances of any length, including between antipodal points.

Long geodesics need an iterative solver, which runs in NumPy on Arrow batches. It is used only for pairs too far
apart for the closed form in :mod:`fieldtally.functions.geodesy`. The equations use the auxiliary sphere,
following Karney, "Algorithms for geodesics" (2013).
"""

import sys
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldtally.functions.geodesy import EQUATORIAL_RADIUS_M, FLATTENING, POLAR_RADIUS_M

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BISECTIONS = 90
_QUADRATURE_POINTS = 12


def geodesic_m(
    lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray
) -> np.ndarray:
    """Return the geodesic distance in metres between points given in degrees.

    Each pair is normalised so that the geodesic starts in the southern hemisphere, at the point farther from
    the equator, and runs east. The longitude difference is then monotonic in the initial azimuth, which is
    found by bisection.
    """
    reduced_lat1, reduced_lat2 = (
        np.arctan((1 - FLATTENING) * np.tan(np.radians(lat))) for lat in (lat1, lat2)
    )
    swap = np.abs(reduced_lat1) < np.abs(reduced_lat2)
    beta1, beta2 = np.where(swap, reduced_lat2, reduced_lat1), np.where(
        swap, reduced_lat1, reduced_lat2
    )
    beta1, beta2 = -np.maximum(np.abs(beta1), 1e-13), np.where(beta1 > 0, -beta2, beta2)
    target_lon_diff = np.radians(np.abs((lon2 - lon1 + 180) % 360 - 180))
    nodes, weights = np.polynomial.legendre.leggauss(_QUADRATURE_POINTS)

    def trace_geodesic(azimuth_from_east: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the longitude difference and distance in metres to the northward crossing of the end latitude."""
        sin_alpha0 = np.cos(azimuth_from_east) * np.cos(beta1)
        north1 = -np.sin(azimuth_from_east) * np.cos(beta1)
        north2 = np.sqrt(
            north1**2 + np.abs(np.sin(beta1 - beta2) * np.sin(beta1 + beta2))
        )
        endpoints = (beta1, north1), (beta2, north2)
        sigma1, sigma2 = (np.arctan2(np.sin(beta), north) for beta, north in endpoints)
        omega1, omega2 = (
            np.arctan2(sin_alpha0 * np.sin(beta), north) for beta, north in endpoints
        )
        half_arc = (sigma2 - sigma1) / 2
        sigmas = sigma1 + half_arc * (1 + nodes[:, None])
        k_sq = ((EQUATORIAL_RADIUS_M / POLAR_RADIUS_M) ** 2 - 1) * (1 - sin_alpha0**2)
        integrand = np.sqrt(1 + k_sq * np.sin(sigmas) ** 2)
        lon_integral = half_arc * (
            weights @ ((2 - FLATTENING) / (1 + (1 - FLATTENING) * integrand))
        )
        return (
            omega2 - omega1 - FLATTENING * sin_alpha0 * lon_integral,
            POLAR_RADIUS_M * half_arc * (weights @ integrand),
        )

    low = np.full_like(beta1, -np.pi / 2)
    high = np.full_like(beta1, np.pi / 2)
    for _ in range(_BISECTIONS):
        mid = (low + high) / 2
        below_target = trace_geodesic(mid)[0] < target_lon_diff
        low = np.where(below_target, mid, low)
        high = np.where(below_target, high, mid)
    return trace_geodesic((low + high) / 2)[1]


def geodesic_udf() -> Callable[..., Column]:
    """Wrap :func:`geodesic_m` in a pandas UDF that takes four double columns."""

    @F.pandas_udf("double")
    def distance(
        lat1: pd.Series, lon1: pd.Series, lat2: pd.Series, lon2: pd.Series
    ) -> pd.Series:
        return pd.Series(
            geodesic_m(
                lat1.to_numpy(), lon1.to_numpy(), lat2.to_numpy(), lon2.to_numpy()
            )
        )

    return distance


def long_distance(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    return geodesic_udf()(
        *(F.col(name).cast("double") for name in (lat1, lon1, lat2, lon2))
    )

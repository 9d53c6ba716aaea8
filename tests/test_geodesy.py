import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fieldtally.functions import geodesy, grid
from fieldtally.functions.long_lines import geodesic_m
from tests import brute_force

# Published WGS84 lengths: the meridian quadrant, one degree of the equator, and two geodesics from Karney (2013).
REFERENCE_GEODESICS = [
    ((0, 0, 90, 0), 10_001_965.729),
    ((0, 179.5, 0, -179.5), 111_319.491),
    ((0, 0, 0, 180), 20_003_931.459),
    ((-30, 0, 29.9, 179.8), 19_989_832.828),
    ((-30.12345, 0, -30.12344, 0.00005), 4.944),
    ((12.5, 7, 12.5, 7), 0),
]
GLOBE_AREA_KM2 = 510_065_621.724


@pytest.mark.parametrize(("ends", "length"), REFERENCE_GEODESICS)
def test_geodesic_matches_reference_length_in_both_directions(ends, length):
    endpoint_pairs = np.array([ends, ends[2:] + ends[:2]], dtype=float)
    assert geodesic_m(*endpoint_pairs.T) == pytest.approx(length, abs=1e-3)


def test_short_distance_is_within_a_tenth_of_a_millimetre_up_to_max_chord(spark):
    rng = random.Random(0)
    origins = [
        (rng.choice([90, -90, 0, rng.uniform(-90, 90)]), rng.uniform(-180, 180))
        for _ in range(2000)
    ]
    endpoint_pairs = [
        (
            float(lat),
            lon,
            max(-90.0, min(90.0, lat + rng.uniform(-2.7, 2.7))),
            lon + rng.uniform(-3, 3),
        )
        for lat, lon in origins
    ]
    results = (
        spark.createDataFrame(
            endpoint_pairs, "lat1 double, lon1 double, lat2 double, lon2 double"
        )
        .withColumns(
            geodesy.to_ecef("lat1", "lon1", "from_") | geodesy.to_ecef("lat2", "lon2")
        )
        .withColumn("chord", geodesy.chord())
        .withColumns(
            {
                "distance": geodesy.short_distance("chord"),
                "bound": geodesy.distance_upper_bound("chord"),
            }
        )
        .collect()
    )
    for row in (row for row in results if row.chord <= geodesy.MAX_SHORT_CHORD_M):
        assert row.distance == pytest.approx(brute_force.distance_m(*row[:4]), abs=1e-4)
        assert row.chord <= row.distance <= row.bound + 1e-6


@settings(deadline=None, derandomize=True)
@given(
    st.floats(-90, 90), st.floats(-180, 180), st.floats(-90, 90), st.floats(-180, 180)
)
def test_bounding_boxes_contain_circle_boundary(lat, lon, edge_lat, edge_lon):
    radius = geodesic_m(*np.array([[lat], [lon], [edge_lat], [edge_lon]]))[0]
    boxes = geodesy.bounding_boxes(lat, lon, radius)
    assert any(
        box.min_lat <= edge_lat <= box.max_lat
        and box.min_lon <= edge_lon <= box.max_lon
        for box in boxes
    )


@pytest.mark.parametrize("size", [0.8, 1.6, 5.0])
def test_cell_areas_sum_to_globe_area(spark, size):
    max_index = math.ceil(180 / size) + 1
    indices_df = spark.range(-max_index, max_index + 1).selectExpr(
        "id AS row", f"explode(sequence({-max_index}, {max_index})) AS col"
    )
    cells_df = indices_df.select(
        *grid.node_degrees(size), grid.grid_size(size).alias("scale_deg")
    )
    assert cells_df.agg(F.sum(geodesy.cell_area_km2())).first()[0] == pytest.approx(
        GLOBE_AREA_KM2, abs=0.01
    )

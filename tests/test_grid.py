import pytest
from pyspark.sql import functions as F

from fieldtally.functions import grid
from fieldtally.operators.z_order import with_z_order
from fieldtally.presets import AREA_SCALES


@pytest.fixture(scope="module")
def points(spark):
    """Return points 0.05 degrees of longitude apart, so that every grid size has rounding ties."""
    degrees_expr = "CAST(id / 20 AS DECIMAL(15, 10))"
    return spark.range(-3600, 3601).selectExpr(
        f"{degrees_expr} / 2 AS latitude", f"{degrees_expr} AS longitude"
    )


@pytest.mark.parametrize("size", [0.1, 0.5, 1.0, 5.0])
def test_points_snap_to_nearest_node_with_half_even_rounding(points, size):
    for point in points.select("*", *grid.node(size)).collect():
        assert (point.row, point.col) == (
            round(float(point.latitude) / size),
            round(float(point.longitude) / size),
        )


def test_coarser_nodes_snap_from_fine_node_not_original_point(points):
    fine_nodes_df = points.select("longitude", *grid.node(0.1))
    for cell in fine_nodes_df.select(
        "longitude", grid.coarser_nodes(0.1, AREA_SCALES)
    ).collect():
        assert cell.col == round(
            round(float(cell.longitude) / 0.1) * 0.1 / float(cell.scale_deg)
        )


def test_node_indices_round_trip_through_degrees(points):
    indices_df = points.select(*grid.node(0.1))
    assert (
        indices_df.select(*grid.node_degrees(0.1))
        .select(*grid.node_indices(0.1))
        .collect()
        == indices_df.collect()
    )


def test_quadrant_z_order_ranges_do_not_overlap(spark):
    points_df = spark.range(64 * 32).selectExpr(
        "(id div 64 + 0.5) * 5.625 - 90 AS latitude",
        "(id % 64 + 0.5) * 5.625 - 180 AS longitude",
    )
    quadrants = with_z_order(points_df).groupBy(
        F.floor(F.col("latitude") / 45), F.floor(F.col("longitude") / 45)
    )
    z_ranges = sorted(
        row[2:] for row in quadrants.agg(F.min("z_order"), F.max("z_order")).collect()
    )
    assert all(
        previous[1] < current[0] for previous, current in zip(z_ranges, z_ranges[1:])
    )


@pytest.mark.parametrize("size", [0, -1, 0.25, 10])
def test_rejects_non_positive_or_unrepresentable_grid_size(size):
    with pytest.raises(ValueError, match="grid size"):
        grid.grid_size(size)

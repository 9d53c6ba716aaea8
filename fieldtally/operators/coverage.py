"""Find the one-degree grid cells that cover a table of circles."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.functions import geodesy
from fieldtally.functions.selections import Box


@dataclass(frozen=True)
class Coverage:
    """One-degree grid cells, as a map from south-edge latitude to west-edge longitudes (-180 to 179)."""

    cells: dict[int, list[int]]

    @classmethod
    def of(cls, circles: DataFrame) -> "Coverage":
        """Collect the cells covering each ``lat``, ``lon`` and ``radius_m``. The global grid bounds the result size."""
        valid = circles.filter(geodesy.is_valid_coordinate("lat", "lon")).filter(
            "radius_m >= 0 AND NOT isnan(radius_m)"
        )
        angular_radius = F.least(
            F.degrees(F.col("radius_m") / geodesy.MIN_CURVATURE_RADIUS_M) + 1e-7,
            F.lit(180),
        )
        half_width = "if(abs(lat) + angle >= 90, 180, degrees(asin(least(1, sin(radians(angle)) / cos(radians(lat))))))"
        latitude_bands = (
            valid.withColumn("angle", angular_radius)
            .withColumn("half_width", F.expr(half_width))
            .selectExpr(
                "explode(sequence(floor(greatest(lat - angle, -90)), floor(least(lat + angle, 90)))) AS south",
                "floor(lon - half_width) AS first",
                "floor(lon + half_width) AS last",
            )
            .distinct()
        )
        cells = latitude_bands.selectExpr(
            "south", "explode(sequence(first, last)) AS west"
        )
        return cls(
            dict(
                cells.groupBy("south")
                .agg(F.expr("collect_set(pmod(west + 180, 360) - 180)"))
                .collect()
            )
        )

    def boxes(self) -> list[Box]:
        """Return bounding boxes that contain all cells. Longitude 180 belongs to the cells that start at -180."""
        if not self.cells:
            return []
        south = min(self.cells)
        north = max(self.cells) + 1
        west = min(map(min, self.cells.values()))
        east = max(map(max, self.cells.values())) + 1
        return [Box(south, north, west, east)] + [Box(south, north, 180, 180)] * (
            west == -180
        )

    def keep(self, sightings: DataFrame) -> DataFrame:
        cell_ids = ", ".join(
            str(360 * south + west % 360)
            for south in self.cells
            for west in self.cells[south]
        )
        cell_id_expr = "360 * int(floor(latitude)) + pmod(int(floor(longitude)), 360)"
        return sightings.filter(
            f"{cell_id_expr} IN ({cell_ids})" if cell_ids else "false"
        )

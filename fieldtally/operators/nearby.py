"""Batch radius queries using a hierarchical spatial index.

Sightings and queries are both skewed towards popular sites, so a join on grid cells would grow
quadratically. Instead, sightings are sorted along a space-filling curve and grouped into a tree of
equal-sized blocks, each with a bounding box. Queries traverse the tree level by level using equi-joins,
pruning blocks that cannot match. A block has at most ``FANOUT`` children regardless of density, which
bounds the fan-out of every join.

Queries are given as *circles*: ``circle_id``, ``lat``, ``lon`` and ``radius_m``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from fieldtally.functions import geodesy
from fieldtally.functions.evaluation import evaluate_once
from fieldtally.functions.long_lines import long_distance
from fieldtally.operators.joins import lookup
from fieldtally.operators.ranking import number_rows
from fieldtally.operators.sizing import fits_broadcast, spread
from fieldtally.operators.stacking import union_by_name
from fieldtally.operators.z_order import with_z_order
from fieldtally.sources.scratch import materialize

FANOUT = 40
# Above this limit, a circle's matches are ranked across multiple tasks.
MAX_SINGLE_TASK_LIMIT = 100_000

# Distances are compared in whole millimetres, so anything this close to a bound may still tie with it.
_TIE_TOLERANCE_M = 0.002
_BBOX_COLUMNS = {
    f"{bound}_{axis}": (bound, axis) for bound in ("min", "max") for axis in "xyz"
}


def nearest_first() -> list[Column]:
    """Return the sort order for matches: distance in whole millimetres, then UUID."""
    return [F.expr("floor(distance_m * 1000 + 0.5D)"), F.col("sighting_uuid")]


def with_ecef(df: DataFrame, lat: str, lon: str, prefix: str = "") -> DataFrame:
    """Add ECEF coordinates, normalizing longitude so that equivalent locations get identical values."""
    return df.withColumn(lon, geodesy.canonical_longitude(lat, lon)).withColumns(
        geodesy.to_ecef(lat, lon, prefix)
    )


def with_distance(pairs: DataFrame, max_radius_m: float) -> DataFrame:
    """Add ``distance_m`` to circle-sighting pairs and keep those within ``radius_m``.

    Rows only leave the JVM if ``max_radius_m`` exceeds the range of the closed-form distance formula.
    """
    chords = pairs.withColumn("chord_m", geodesy.chord())
    distances = chords.withColumn(
        "distance_m", evaluate_once(geodesy.short_distance("chord_m"))
    )
    if max_radius_m > geodesy.MAX_SHORT_CHORD_M:
        is_long = F.col("chord_m") > geodesy.MAX_SHORT_CHORD_M
        long_distance_m = evaluate_once(
            long_distance("lat", "lon", "latitude", "longitude")
        )
        distances = distances.filter(~is_long).union(
            chords.filter(is_long).withColumn("distance_m", long_distance_m)
        )
    return distances.filter("distance_m <= radius_m")


def _explode_levels(df: DataFrame, depth: int) -> DataFrame:
    """Explode each row into one row per ``level``, with the ``block`` containing its ``position``."""
    blocks = ", ".join(
        f"struct({level}, position div {FANOUT**level})"
        for level in range(1, depth + 1)
    )
    return df.selectExpr("*", f"inline(array({blocks})) AS (level, block)")


@dataclass(frozen=True)
class _Blocks:
    """Spatial index of sightings: ``points`` numbered in Z-order and the bounding ``boxes`` of all blocks.

    During traversal, a *candidate* pairs a circle with a block that still has to be searched.
    """

    points: DataFrame
    boxes: DataFrame
    depth: int

    @classmethod
    def of(cls, sightings: DataFrame) -> "_Blocks":
        valid = sightings.filter(geodesy.is_valid_coordinate("latitude", "longitude"))
        encoded = with_z_order(
            valid.withColumn(
                "longitude", geodesy.canonical_longitude("latitude", "longitude")
            )
        )
        sort_columns = ["z_order", "latitude", "longitude", "sighting_uuid"]
        numbered, count = number_rows(
            encoded, sort_columns, "position", sightings.columns
        )
        points = with_ecef(numbered, "latitude", "longitude")
        depth = 1
        while FANOUT ** (depth + 1) < count:
            depth += 1

        point_aggs = [
            F.expr(f"{bound}({axis}) AS {name}")
            for name, (bound, axis) in _BBOX_COLUMNS.items()
        ]
        box_aggs = [
            F.expr(f"{bound}({name}) AS {name}")
            for name, (bound, _) in _BBOX_COLUMNS.items()
        ]
        first_position = F.expr(f"position - position % {FANOUT} AS position")
        leaves = points.groupBy(first_position).agg(
            F.count("*").alias("size"), *point_aggs
        )
        boxes = (
            _explode_levels(leaves, depth)
            .groupBy("level", "block")
            .agg(F.sum("size").alias("size"), *box_aggs)
        )
        return cls(points, materialize(boxes, "block-boxes"), depth)

    def levels(self) -> range:
        return range(self.depth, 0, -1)

    def open(self, df: DataFrame, level: int) -> DataFrame:
        """Expand parent-level candidates (circles at the top level) to this level's blocks within the radius."""
        boxes = self.boxes.filter(f"level = {level}")
        growth = FANOUT ** (1 - level)
        if level == self.depth:
            roots = df.withColumn(
                "block", F.expr(f"explode(sequence(0L, {FANOUT - 1}L))")
            )
            joined = lookup(roots, boxes, "block", growth=growth)
        else:
            children = boxes.withColumn("parent", F.expr(f"block div {FANOUT}"))
            joined = lookup(
                df.withColumnRenamed("block", "parent"),
                children,
                "parent",
                growth=growth,
                costly=True,
            )
        return joined.withColumns(geodesy.chord_bounds_to_box()).filter(
            "nearest <= radius_m"
        )

    def sightings_in(self, candidates: DataFrame, max_radius_m: float) -> DataFrame:
        """Join candidate leaf blocks to their sightings and keep those within the radius."""
        block_points = self.points.withColumn("block", F.expr(f"position div {FANOUT}"))
        pairs = lookup(candidates, block_points, "block", costly=True)
        return with_distance(
            pairs.filter(geodesy.chord() <= F.col("radius_m")), max_radius_m
        )


def _prepare_circles(circles: DataFrame, *columns: str) -> tuple[DataFrame, Row]:
    """Return the valid circles, repartitioned and with ECEF coordinates, and the maximum of each given column."""
    valid = circles.filter(geodesy.is_valid_coordinate("lat", "lon")).filter(
        "radius_m >= 0 AND NOT isnan(radius_m)"
    )
    max_values = valid.selectExpr(
        *(f"coalesce(max({column}), 0)" for column in columns)
    ).first()
    return with_ecef(spread(valid, "circle_id"), "lat", "lon", "from_"), max_values


def _top_k_per_circle(matches: DataFrame, max_limit: int) -> DataFrame:
    """Return each circle's nearest ``lim`` matches. Large limits use range partitioning to rank in parallel."""
    if max_limit <= MAX_SINGLE_TASK_LIMIT:
        row_number = F.row_number().over(
            Window.partitionBy("circle_id").orderBy(*nearest_first())
        )
        return matches.withColumn("place", row_number).filter("place <= lim")
    order = ["circle_id", *nearest_first()]
    numbered, _ = number_rows(
        materialize(matches, "matches"), order, "place", matches.columns
    )
    offsets = materialize(
        numbered.groupBy("circle_id").agg(F.min("place").alias("start")), "first-places"
    )
    return lookup(numbered, offsets, "circle_id").filter("place - start < lim")


def nearest_sightings(circles: DataFrame, sightings: DataFrame) -> DataFrame:
    """Return each circle's ``lim`` nearest sightings within the radius, with ``distance_m``.

    At each level the radius shrinks to a distance guaranteed to contain ``lim`` sightings, so the cost
    per circle scales with its limit rather than with local density. The result is exact.
    """
    candidates, (max_radius_m, max_limit) = _prepare_circles(
        circles.filter("lim >= 1"), "radius_m", "lim"
    )
    candidate_columns = [*candidates.columns, "block"]
    index = _Blocks.of(sightings)

    distance_window = Window.partitionBy("circle_id").orderBy("farthest", "block")
    reaches_limit = F.sum("size").over(distance_window) >= F.col("lim")
    full_window = distance_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    chord_bound = F.min(F.when(F.col("holds_enough"), F.col("farthest"))).over(
        full_window
    )
    radius_bound = geodesy.distance_upper_bound("certain_chord") + _TIE_TOLERANCE_M

    # Sightings at identical coordinates tie on distance and are sorted by UUID, so only the first `lim` can qualify.
    is_single_point = F.expr("min_x = max_x AND min_y = max_y AND min_z = max_z")
    bbox_window = Window.partitionBy("circle_id", *_BBOX_COLUMNS).orderBy("block")
    is_outranked = is_single_point & (
        F.sum("size").over(bbox_window) - F.col("size") >= F.col("lim")
    )

    for level in index.levels():
        candidates = (
            index.open(candidates, level)
            .withColumn("holds_enough", reaches_limit)
            .withColumn("certain_chord", chord_bound)
            .withColumn("radius_m", F.least("radius_m", radius_bound))
            .filter("nearest <= radius_m")
            .withColumn("outranked", is_outranked)
            .filter("NOT outranked")
            .select(candidate_columns)
        )
    columns = [
        "circle_id",
        *sightings.drop("latitude", "longitude").columns,
        "distance_m",
    ]
    return _top_k_per_circle(
        index.sightings_in(candidates, max_radius_m).select(*columns, "lim"), max_limit
    ).select(columns)


def count_within_radius(circles: DataFrame, sightings: DataFrame, by: str) -> DataFrame:
    """Count ``sightings`` within the radius and find their ``last_observed`` date, per circle and ``by`` value.

    Blocks fully inside a circle use pre-aggregated counts. Only blocks on the boundary are expanded, and
    individual distances are computed only for sightings in boundary leaf blocks.
    """
    candidates, (max_radius_m,) = _prepare_circles(circles, "radius_m")
    candidate_columns = [*candidates.columns, "block"]
    index = _Blocks.of(
        sightings.select("sighting_uuid", "latitude", "longitude", "observed_on", by)
    )

    is_inside = (geodesy.distance_upper_bound("farthest") <= F.col("radius_m")).alias(
        "is_inside"
    )
    contained = []
    for level in index.levels():
        expanded = index.open(candidates, level).select(
            *candidate_columns, "level", is_inside
        )
        if not fits_broadcast(index.points):
            expanded = materialize(expanded, "block-visits")
        contained.append(
            expanded.filter("is_inside").select("circle_id", "level", "block")
        )
        candidates = expanded.filter("NOT is_inside").select(candidate_columns)

    block_counts = (
        _explode_levels(index.points, index.depth)
        .groupBy("level", "block", by)
        .agg(F.count("*").alias("sightings"), F.max("observed_on").alias("observed_on"))
    )
    interior = lookup(
        union_by_name(contained),
        block_counts,
        ["level", "block"],
        growth=index.depth,
        costly=True,
    )
    boundary = index.sightings_in(candidates, max_radius_m).withColumn(
        "sightings", F.lit(1)
    )
    return (
        union_by_name(
            df.select("circle_id", by, "sightings", "observed_on")
            for df in (interior, boundary)
        )
        .groupBy("circle_id", by)
        .agg(
            F.sum("sightings").alias("sightings"),
            F.max("observed_on").alias("last_observed"),
        )
    )

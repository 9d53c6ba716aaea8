"""Compare radius search results with a brute-force search over all pairs."""

import math
import random
from collections import Counter
from datetime import date, timedelta

import pytest

from fieldtally.operators.coverage import Coverage
from fieldtally.plans.places import (
    near_species_summary,
    sightings_near,
    sightings_near_batch,
)
from fieldtally.plans.shared import sightings_in
from fieldtally.sources.tables import open_tables
from tests import brute_force
from tests.building import make_sighting, write_tables

SITES = [(35.5, -83.2), (0.0, 0.0), (-16.8, 179.99), (89.97, 40.0), (-90.0, 0.0)]
SPECIES = range(1, 9)


def _is_valid_coordinate(lat, lon) -> bool:
    return lat is not None and lon is not None and abs(lat) <= 90 and abs(lon) <= 180


def _random_point_near_site(rng: random.Random) -> tuple[float, float]:
    (lat, lon), spread = rng.choice(SITES), rng.choice([0.001, 0.1, 2])
    lon += rng.gauss(0, spread) if abs(lat) < 89 else rng.uniform(0, 360)
    return max(-90, min(90, lat + rng.gauss(0, spread))), (lon + 180) % 360 - 180


def _random_sightings(rng: random.Random) -> list[dict]:
    """Generate skewed sightings, with about a third sharing the same coordinates."""
    points = [
        SITES[0] if rng.random() < 1 / 3 else _random_point_near_site(rng)
        for _ in range(2400)
    ]
    points += [
        (None, 0),
        (0, None),
        (90.001, 40),
        (-16.8, 180.001),
        (-16.8, 180),
        (-16.8, -180),
    ]
    return [
        make_sighting(
            rng.getrandbits(100),
            *point,
            taxon_id=rng.choice([None, 99, 404, *SPECIES]),
            quality_grade=rng.choice(["research", "research", "casual", None]),
            observed_on=rng.choice(
                [None, date(2020, 1, 1) + timedelta(days=rng.randrange(2000))]
            ),
        )
        for point in points
    ]


def _random_requests(rng: random.Random) -> list[dict]:
    circles = [
        (*_random_point_near_site(rng), rng.choice([None, 0.2, 25, 200]))
        for _ in range(40)
    ]
    circles += [(*site, radius) for site in SITES for radius in (0.001, 10)] + 3 * [
        (*SITES[0], 0)
    ]
    circles += [
        (20, -60, 450),
        (20, -60, 7000),
        (45, 100, math.inf),
        (*SITES[0], -1),
        (*SITES[0], math.nan),
    ]
    circles += [
        (None, 0, 50),
        (0, math.nan, 50),
        (90.001, 40, 50),
        (-16.8, 180.001, 50),
    ]
    limits = [None, -1, 0, 1, 7, 33, 2**31 - 1]
    return [
        {
            "request_id": request_id,
            "lat": lat,
            "lon": lon,
            "radius_km": radius,
            "lim": rng.choice(limits),
        }
        for request_id, (lat, lon, radius) in enumerate(circles + circles[-12:])
    ]


def _find_sightings_in_radius(request: dict, sightings: list[dict]) -> list[dict]:
    """Return the sightings within a request's radius, nearest first."""
    radius_m = 1000 * (10 if request["radius_km"] is None else request["radius_km"])
    centre = request["lat"], request["lon"]
    with_distance = [
        row
        | {
            "distance_m": brute_force.distance_m(
                *centre, float(row["latitude"]), float(row["longitude"])
            )
        }
        for row in sightings
        if _is_valid_coordinate(*centre)
        and _is_valid_coordinate(row["latitude"], row["longitude"])
    ]
    within_radius = (row for row in with_distance if row["distance_m"] <= radius_m)
    return sorted(
        within_radius,
        key=lambda row: (round(row["distance_m"], 3), row["sighting_uuid"]),
    )


SIGHTINGS = _random_sightings(random.Random(1))
REQUESTS = _random_requests(random.Random(2))


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    taxa = [{"taxon_id": taxon_id, "rank": "species"} for taxon_id in SPECIES] + [
        {"taxon_id": 99, "rank": "genus"}
    ]
    return write_tables(
        tmp_path_factory.mktemp("places"),
        sightings=SIGHTINGS,
        near_requests=REQUESTS,
        taxa=taxa,
    )


@pytest.fixture(scope="module")
def matches():
    return {
        request["request_id"]: _find_sightings_in_radius(request, SIGHTINGS)
        for request in REQUESTS
    }


@pytest.mark.parametrize(
    ("lat", "lon", "radius_km"),
    [
        (35.5, -83.2, 50),
        (35.52, -83.2, 2.2),
        (-16.8, -179.95, 30),
        (89.99, -140, 15),
        (-90, 77, 200),
        (5, 5, 900),
    ]
    + [(91, 0, 500), (math.nan, 0, 500), (0, 0, -1), (0, 0, math.nan)],
)
def test_single_lookup_returns_nearest_sightings_in_order(
    spark, folder, lat, lon, radius_km
):
    expected = _find_sightings_in_radius(
        {"lat": lat, "lon": lon, "radius_km": radius_km}, SIGHTINGS
    )[:60]
    actual = sightings_near(spark, folder, lat, lon, radius_km, limit=60).collect()
    assert [row.sighting_uuid for row in actual] == [
        row["sighting_uuid"] for row in expected
    ]
    assert [row.distance_m for row in actual] == pytest.approx(
        [row["distance_m"] for row in expected], abs=1e-4
    )


def test_default_radius_is_10_km(spark, folder):
    expected = _find_sightings_in_radius(
        {"lat": 0, "lon": 0, "radius_km": 10}, SIGHTINGS
    )
    assert sightings_near(spark, folder, 0, 0, limit=9999).count() == len(expected)


def test_batch_lookup_returns_nearest_sightings_per_request(any_spark, folder, matches):
    expected = {
        (
            request["request_id"],
            row["sighting_uuid"],
            row["taxon_id"],
            row["observed_on"],
        ): row["distance_m"]
        for request in REQUESTS
        for row in matches[request["request_id"]][
            : 100 if request["lim"] is None else max(request["lim"], 0)
        ]
    }
    rows = sightings_near_batch(any_spark, folder).collect()
    actual = {
        (
            row.request_id,
            row.sighting_uuid,
            row.taxon_id,
            row.observed_on,
        ): row.distance_m
        for row in rows
    }
    assert len(rows) == len(expected)
    assert actual == pytest.approx(expected, abs=2e-4)


def test_species_summary_includes_requests_without_matches(any_spark, folder, matches):
    def summarise(request_id: int, sightings: list[dict]) -> tuple:
        research_taxon_ids = (
            row["taxon_id"] for row in sightings if row["quality_grade"] == "research"
        )
        counts = Counter(
            taxon_id for taxon_id in research_taxon_ids if taxon_id in SPECIES
        )
        latest_date = max(
            filter(None, (row["observed_on"] for row in sightings)), default=None
        )
        return (
            request_id,
            len(sightings),
            latest_date,
            len(counts),
            max(sorted(counts), key=counts.get, default=None),
        )

    actual = near_species_summary(any_spark, folder).orderBy("request_id").collect()
    assert actual == [
        summarise(request_id, sightings) for request_id, sightings in matches.items()
    ]


@pytest.mark.parametrize(
    "circle",
    [(-16.8, 179.99, 30), (-16.8, -180.0, 0), (89.97, 40.0, 25), (0.0, 0.0, 200)],
)
def test_coverage_cells_contain_all_sightings_in_radius(spark, folder, circle):
    lat, lon, radius_km = circle
    coverage = Coverage.of(
        spark.createDataFrame(
            [(lat, lon, 1000.0 * radius_km)], ["lat", "lon", "radius_m"]
        )
    )
    actual = coverage.keep(
        sightings_in(open_tables(spark, folder), *coverage.boxes())
    ).collect()
    expected = _find_sightings_in_radius(
        {"lat": lat, "lon": lon, "radius_km": radius_km}, SIGHTINGS
    )
    assert {row["sighting_uuid"] for row in expected} <= {
        row.sighting_uuid for row in actual
    } and len(actual) < 500


def test_lookups_handle_empty_sightings_table(spark, tmp_path):
    folder = write_tables(tmp_path, near_requests=REQUESTS[:2])
    assert sightings_near_batch(spark, folder).collect() == []
    assert sorted(near_species_summary(spark, folder).collect()) == [
        (0, 0, None, 0, None),
        (1, 0, None, 0, None),
    ]


def test_equivalent_pole_and_antimeridian_coordinates_have_zero_distance(
    spark, tmp_path
):
    at_pole = [make_sighting(i, 90, 179 - i) for i in range(200)]
    on_meridian = [make_sighting(1000, 5, 180), make_sighting(1001, 5, -180)]
    requests = [
        {"request_id": request_id, "lat": lat, "lon": lon, "radius_km": 0, "lim": 2}
        for request_id, (lat, lon) in enumerate([(90, -100), (5, -180)])
    ]
    df = sightings_near_batch(
        spark,
        write_tables(tmp_path, sightings=at_pole + on_meridian, near_requests=requests),
    )
    expected = [(row["sighting_uuid"], 0) for row in at_pole[:2] + on_meridian]
    assert sorted(df.select("sighting_uuid", "distance_m").collect()) == expected
    assert sightings_near(spark, tmp_path, 5, 180, radius_km=0).count() == 2

"""Small synthetic test tables covering nulls, ties, boundary values and malformed records."""

import math
import random
from datetime import date, datetime, timedelta, timezone

from fieldtally.presets import AS_OF, HERP_GROUPS
from tests.building import (
    to_decimal_degrees,
    header,
    line,
    make_sighting,
    make_valid_files,
    uuid_of,
)

MAX_BIGINT = 2**63 - 1

TEXTS = [
    None,
    "",
    " ",
    " padded ",
    "NULL",
    "\\N",
    'a,"b"',
    '""',
    "back\\",
    "<&amp;>",
    "#1",
    "two\nlines",
    "cr\rlf\r\n",
]
TEXTS += ["tab\tbed", "\ufeffmark", "nul\0led", "é", "～", "🐸"]
NAMES = [
    "Velmorina tessalinda",
    "tessalinda, VELMORINA",
    "Velmorina",
    "Valbra × morin",
    "Cobraidae",
    "V\nl",
    "澄蛙谷",
]
GRADES = (
    12 * ["research"]
    + 3 * ["needs_id", "casual"]
    + [None, "", "Research", "research ", '<"&,\n>']
)
SCORES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -0.25,
    -0.0,
    0.0,
    0.00015,
    0.1,
    0.3,
    0.5,
    0.7,
    0.9,
    0.95,
    0.9995,
    1.5,
]
BOUNDARY_DATES = [
    "0001-01-01",
    "1582-10-10",
    "1969-12-31",
    "2016-04-30",
    "2016-05-01",
    "2021-04-30",
    "2021-05-01",
]
BOUNDARY_DATES += [
    "2024-02-29",
    "2024-12-31",
    "2025-01-01",
    "2026-05-01",
    "2026-05-02",
    "9999-12-31",
]
SITES = [
    (10.43, -83.98),
    (10.5, -84.5),
    (35.5, -83.2),
    (0, 0),
    (-16.8, 180),
    (-16.8, -180),
    (90, 10),
    (-90, -45),
]
# Offsets from a site that hit grid rounding ties and the boundaries of bounding boxes and circles.
COORDINATE_OFFSETS = [
    "0",
    "0",
    "0",
    "0.05",
    "-0.05",
    "0.09",
    "0.1",
    "-0.1",
    "0.15",
    "0.25",
    "0.3",
    "-0.5",
    "0.0000000001",
]
EDGE_CASE_ANCESTRIES = [
    None,
    "",
    "/",
    "900/",
    "/20978",
    "900//26036",
    "900/020978",
    "900/120978",
    "900/ 20978",
    "900/20978\n",
]
EDGE_CASE_ANCESTRIES += [
    "20978/26036",
    "20978/100/100/101",
    "900/x",
    "900/-7",
    "900/+900",
    "900/٩٠٠",
    f"26036/{MAX_BIGINT + 1}",
]


def _taxa(rng: random.Random) -> list[dict]:
    paths = {
        900: None,
        120978: "900",
        20978: "900",
        26036: "900",
        -7: "900/20978",
        MAX_BIGINT: "900/26036/404",
    }
    paths |= {
        20979: "900/20978",
        26718: "900/20978",
        39532: "900/26036",
        85553: "900/26036",
    }
    ranks = dict.fromkeys(paths, "order") | {
        900: None,
        20978: "class",
        26036: "class",
        MAX_BIGINT: "species",
    }
    parents = [*HERP_GROUPS.values(), 120978]
    for rank, ids in [
        ("family", range(100, 121)),
        ("genus", range(200, 225)),
        ("species", [981, *range(300, 360)]),
    ]:
        for taxon_id in ids:
            parent = rng.choice(parents)
            paths[taxon_id], ranks[taxon_id] = f"{paths[parent]}/{parent}", rank
        parents = ids
    paths |= dict(enumerate(EDGE_CASE_ANCESTRIES, start=500))
    self_loop = {600: "600"}
    cycle_child = {620: "613"}
    cycle = {610 + i: str(610 + (i + 1) % 7) for i in range(7)}
    long_chain = {taxon_id: str(taxon_id - 1) for taxon_id in range(700, 770)}
    many_siblings = dict.fromkeys(range(1000, 1110), "900/26036/200")
    paths |= self_loop | cycle | cycle_child | long_chain | many_siblings
    return [
        {
            "taxon_id": taxon_id,
            "ancestry": path,
            "rank_level": rng.choice([None, 5.0, 10.0, 33.5]),
            "rank": ranks.get(
                taxon_id, rng.choice(["species", "species", "Species", "", None])
            ),
            "name": rng.choice(
                [
                    f"Taxon {taxon_id}",
                    f"Taxon {taxon_id}",
                    rng.choice(NAMES),
                    rng.choice(TEXTS),
                ]
            ),
            "active": rng.choice([True, True, False, None]),
        }
        for taxon_id, path in paths.items()
    ]


def _random_sighting(rng: random.Random, number: int) -> dict:
    lat, lon = (
        to_decimal_degrees(coord) + to_decimal_degrees(rng.choice(COORDINATE_OFFSETS))
        for coord in rng.choice(SITES)
    )
    lat, lon = rng.choice(
        40 * [(lat, lon)]
        + [(lat, None), (None, lon), (None, None), ("99999.9999999999", -400)]
    )
    recent_day = date(2025, 5, 28) + timedelta(
        days=rng.choice([rng.randrange(16), -rng.randrange(2000)])
    )
    edge_case_taxon_id = rng.choice(
        [None, 404, -7, MAX_BIGINT, 100, 20978, *range(500, 518)]
    )
    return make_sighting(
        number,
        lat,
        lon,
        observer_id=rng.choice(
            [1, rng.randrange(80), rng.choice([None, -3, MAX_BIGINT, *range(9)])]
        ),
        positional_accuracy=rng.choice([None, 0, 99, 100, 2**31 - 1]),
        taxon_id=rng.choice([981, rng.randrange(300, 360), edge_case_taxon_id]),
        quality_grade=rng.choice(GRADES),
        observed_on=rng.choice(
            8 * [recent_day] + [None, date.fromisoformat(rng.choice(BOUNDARY_DATES))]
        ),
        anomaly_score=rng.choice([rng.random(), rng.random(), rng.choice(SCORES)]),
    )


def _make_previous_version(rng: random.Random, row: dict) -> dict:
    other = _random_sighting(rng, 0)
    return row | {
        name: other[name]
        for name in row
        if name != "sighting_uuid" and rng.random() < 0.03
    }


def _random_photo(rng: random.Random) -> dict:
    return {
        "photo_uuid": rng.choice(["A", "a", "🐸", "～"]),
        "photo_id": rng.choice([5, rng.randrange(-5, 900), rng.randrange(-5, 900)]),
        "sighting_uuid": uuid_of(rng.choice([1200, rng.randrange(2600)])),
        "observer_id": rng.choice([None, 1, 404]),
        "extension": rng.choice([None, "", "jpg", "JPG"]),
        "license": rng.choice([None, "", "CC0", "cc0", "CC-BY"]),
        "width": rng.choice([None, 0, 32767]),
        "height": rng.choice([None, -32768, 5]),
        "position": rng.choice([None, 0, 1]),
    }


def _random_observer(rng: random.Random, observer_id: int) -> dict:
    return {
        "observer_id": observer_id,
        "login": rng.choice([f"user{observer_id}", None, rng.choice(TEXTS)]),
        "name": rng.choice([None, rng.choice(TEXTS)]),
    }


def _random_event(rng: random.Random, event_id: int) -> dict:
    (lat, lon), start = rng.choice(SITES), date(2025, 5, 25) + timedelta(
        days=rng.randrange(12)
    )
    lat_offset = rng.choice([0.25, 0.25, -1])
    bounds = {
        "min_lat": lat - 0.1,
        "max_lat": lat + lat_offset,
        "min_lon": lon - 0.5,
        "max_lon": lon,
    }
    event = {
        "start_date": start,
        "end_date": start + timedelta(days=rng.randrange(-1, 20)),
    }
    event |= {name: to_decimal_degrees(bound) for name, bound in bounds.items()}
    return {name: value for name, value in event.items() if rng.random() > 0.03} | {
        "event_id": event_id
    }


def _random_events(rng: random.Random) -> list[dict]:
    world_bounds = {
        "min_lat": to_decimal_degrees(-90),
        "max_lat": to_decimal_degrees(90),
        "min_lon": to_decimal_degrees(-180),
        "max_lon": to_decimal_degrees(180),
    }
    catch_all_event = {
        "event_id": 0,
        "start_date": date.min,
        "end_date": date.max,
        **world_bounds,
    }
    return [
        catch_all_event,
        *(_random_event(rng, event_id) for event_id in range(1, 30)),
    ]


def _random_import_run(rng: random.Random, run_id: int) -> dict:
    started_at = AS_OF - rng.choice(
        [
            timedelta(hours=4),
            timedelta(days=90),
            timedelta(minutes=rng.randrange(200_000)),
        ]
    )
    return {
        "id": run_id,
        "started_at": started_at,
        "finished_at": rng.choice(
            [None, started_at, started_at + timedelta(minutes=3)]
        ),
        "status": rng.choice(
            ["running", "completed", "completed", "failed", "skipped", "Completed"]
        ),
        "sightings_count": rng.choice([None, 0, -5, 900, 1000, 1001, MAX_BIGINT]),
        "error_message": rng.choice(TEXTS),
        "duration_seconds": rng.choice([None, 0, 180]),
    }


def _random_listings(rng: random.Random) -> list[dict]:
    check_times = [
        datetime(1969, 12, 1, tzinfo=timezone.utc) + timedelta(days=200 * i)
        for i in range(30)
    ]
    return [
        {
            "checked_at": checked_at,
            "file_name": name,
            "etag": rng.choice([None, None, "", "a", "a", "A"]),
        }
        for checked_at in check_times
        for name in ("sightings.csv.gz", "taxa.csv.gz", "")
        if rng.random() < 0.9
    ]


def _make_dump_lines() -> list[dict]:
    noncanonical = line(
        "sightings",
        **make_sighting(11, "-0.5", None, taxon_id="007", anomaly_score="1e-3"),
    ).upper()
    edge_cases = [
        "",
        "\t",
        header("sightings"),
        f"{noncanonical}\t",
        line("sightings"),
        noncanonical.replace("007", "7.0"),
    ]
    edge_cases += [
        line("sightings", **make_sighting(2, observed_on=day))
        for day in ("2025-02-29", "0000-01-01", "2024-02-29")
    ]
    headerless_lines = [None, line("observers", observer_id=1)]
    dumps = {
        -1: {"notes": ["not one of the four files"]},
        2: make_valid_files(12),
        3: make_valid_files(5),
        5: make_valid_files(6),
        7: make_valid_files(12)
        | {"taxa": ["\ufeff" + header("taxa")], "observers": headerless_lines},
        8: make_valid_files(12)
        | {
            "sightings": [noncanonical, noncanonical, *edge_cases],
            "taxa": [header("taxa"), "1\t2/\t\t\t\tT"],
        },
        9: make_valid_files(3) | {"photos": [header("photos")]},
    }
    return [
        {
            "dump_id": dump_id,
            "file_name": f"{table}.csv",
            "line_no": 1 + index**6,
            "line_text": text,
        }
        for dump_id, files in dumps.items()
        for table, lines in files.items()
        for index, text in enumerate(lines)
        if text is not None
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, in random order."""
    rng = random.Random(seed)
    sightings = [_random_sighting(rng, number) for number in range(2500)]
    queries = [
        *NAMES,
        *TEXTS,
        "velmorina tesalinda",
        "taxon",
        "taxon 30",
        "morin valbra",
        "taxon " * 500,
    ]
    tables = {
        "sightings": sightings[100:],
        "prior_sightings": [
            _make_previous_version(rng, row) for row in sightings[:2300]
        ],
        "photos": [_random_photo(rng) for _ in range(2000)],
        "taxa": _taxa(rng),
        "observers": [
            _random_observer(rng, observer_id)
            for observer_id in (*range(1, 75), 99, -3, MAX_BIGINT)
        ],
        "dump_lines": _make_dump_lines(),
        "dump_listings": _random_listings(rng),
        "import_log": [
            _random_import_run(rng, run_id)
            for run_id in (-9, *range(0, 600_000, 9000), MAX_BIGINT - 9)
        ],
        "blitz_events": _random_events(rng),
        "name_requests": [
            {
                "request_id": request_id,
                "query_text": text,
                "lim": rng.choice([None, None, -1, 0, 1, 3, 2**31 - 1]),
            }
            for request_id, text in enumerate(3 * queries)
        ],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}

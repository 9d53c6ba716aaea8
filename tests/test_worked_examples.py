"""Test reports against hand-computed results on small datasets covering ties, nulls and boundary values."""

import math
from datetime import date, timedelta
from decimal import Decimal

import pytest

from fieldtally.exports.extracts import photo_urls
from fieldtally.functions.selections import Box, Period
from fieldtally.ingest.auditing import key_audit
from fieldtally.ingest.merging import snapshot_diff
from fieldtally.ingest.publishing import photos_dedup
from fieldtally.plans import (
    anomalies,
    blitzes,
    hotspots,
    monitoring,
    names,
    one_blitz,
    overview,
    sites,
    tree,
    trends,
)
from fieldtally.presets import AS_OF
from tests.building import to_decimal_degrees, make_sighting, uuid_of, write_tables

TAXA = [
    dict(zip(("taxon_id", "ancestry", "rank", "name"), taxon))
    for taxon in [
        (20978, None, "class", "Amphibia"),
        (120978, "", "class", "Otheria"),
        (10, "20978", "genus", "Rana"),
        (11, "20978/10", "species", "Rana alba"),
        (12, "20978/10/10", "species", "Rana nigra"),
        (13, "20978/404", "species", "Rana alba"),
        (14, "120978", "species", None),
    ]
]
OBSERVERS = [{"observer_id": 1, "login": "ann"}, {"observer_id": 2}, {"observer_id": 3}]
JUNE = Period(date(2025, 6, 1), date(2025, 6, 30))


def _june_date(day: int) -> date:
    return date(2025, 6, day)


def _rows(df, *columns: str) -> set[tuple]:
    rows = (df.select(*columns) if columns else df).collect()
    assert len(rows) == len(set(rows))
    return set(map(tuple, rows))


def test_anomaly_reports(spark, tmp_path):
    records = [
        (-0.2, 11, 1),
        (0.1, 13, 1),
        (0.5, 12, 30),
        (0.9, 404, None),
        (0.9, 10, 30),
        (1.4, None, 30),
    ]
    records += [(None, 11, 1), (math.nan, 11, 1), (math.inf, 11, 1)]
    rows = [
        make_sighting(
            n,
            "1.0005" if n < 5 else None,
            2,
            anomaly_score=score,
            taxon_id=taxon,
            observed_on=day and _june_date(day),
        )
        for n, (score, taxon, day) in enumerate(records)
    ]
    data_dir = write_tables(tmp_path, sightings=rows, taxa=TAXA)
    totals_df = anomalies.anomaly_totals(spark, data_dir, [0.5, 0.9])
    assert _rows(totals_df) == {
        (Decimal("0.5"), 3, 6, 0.6),
        (Decimal("0.9"), 1, 6, 0.6),
    }
    histogram_df = anomalies.anomaly_histogram(spark, data_dir)
    assert _rows(histogram_df) == {
        ("0.0-0.1", 1),
        ("0.1-0.2", 1),
        ("0.5-0.6", 1),
        ("0.9-1.0", 3),
    }
    assert _rows(anomalies.anomaly_monthly(spark, data_dir, JUNE)) == {
        (_june_date(1), 0.54, 2)
    }
    outliers_df = anomalies.anomaly_outliers(spark, data_dir, table_rows=2)
    assert _rows(
        outliers_df, "list_name", "rank_no", "sighting_uuid", "species", "latitude"
    ) == {
        ("table", 1, uuid_of(5), None, None),
        ("table", 2, uuid_of(3), None, Decimal("1.001")),
        ("map", 1, uuid_of(3), None, Decimal("1.0005")),
        ("map", 2, uuid_of(4), "Rana", Decimal("1.0005")),
    }
    assert _rows(anomalies.anomaly_by_taxon(spark, data_dir, min_sightings=2)) == {
        ("species", 1, "Rana alba", -0.05, 2),
        ("rank", 1, "genus", 0.9, 1),
        ("rank", 2, "species", 0.1333, 3),
    }


@pytest.fixture(scope="module")
def blitz_dir(tmp_path_factory):
    """Write five sightings within event 1 (some on its boundary) and three outside it. Event 2 has reversed dates."""
    records = [
        (0, 1, 11, 1, "research"),
        (1, 1, 10, 1, "casual"),
        (1, 3, 11, 2, None),
        (0.5, 3, 13, 3, "research"),
    ]
    records += [(0.5, 3, None, 404, "casual")]
    records += [
        ("1.0000000001", 2, 12, 1, None),
        (0.5, 4, 12, 1, None),
        (None, 2, 12, 1, None),
    ]
    rows = [
        make_sighting(
            n,
            lat,
            0,
            observed_on=_june_date(day),
            taxon_id=taxon,
            observer_id=observer,
            quality_grade=grade,
        )
        for n, (lat, day, taxon, observer, grade) in enumerate(records)
    ]
    bbox = {
        "min_lat": to_decimal_degrees(0),
        "max_lat": to_decimal_degrees(1),
        "min_lon": to_decimal_degrees(0),
        "max_lon": to_decimal_degrees(1),
    }
    events = [
        {"event_id": 1, "start_date": _june_date(1), "end_date": _june_date(3), **bbox},
        {"event_id": 2, "start_date": _june_date(3), "end_date": _june_date(1), **bbox},
    ]
    data_dir = tmp_path_factory.mktemp("blitz")
    return write_tables(
        data_dir, sightings=rows, taxa=TAXA, observers=OBSERVERS, blitz_events=events
    )


def test_stored_blitz_reports(spark, blitz_dir):
    assert _rows(blitzes.blitz_totals(spark, blitz_dir)) == {
        (1, 5, 2, 4, 40),
        (2, 0, 0, 0, None),
    }
    assert _rows(blitzes.blitz_daily(spark, blitz_dir)) == {
        (1, _june_date(1), 2, 1, 1, 1),
        (1, _june_date(3), 3, 3, 1, 2),
    }
    assert _rows(blitzes.blitz_taxa(spark, blitz_dir)) == {
        (1, "species", 1, "Rana alba", 3),
        (1, "rank", 1, "species", 3),
        (1, "rank", 2, "genus", 1),
    }
    assert _rows(blitzes.blitz_leaderboard(spark, blitz_dir)) == {
        (1, 1, "ann", None, 2, 2),
        (1, 2, None, None, 2, 2),
    }
    expected_labels = ["Rana alba", "Rana", "Rana alba", "Rana alba", None], [
        "ann",
        "ann",
        None,
        None,
        None,
    ]
    points_df = blitzes.blitz_map_points(spark, blitz_dir)
    assert _rows(points_df, "sighting_uuid", "species", "observer") == set(
        zip(map(uuid_of, range(5)), *expected_labels)
    )


def test_ad_hoc_blitz_report(spark, blitz_dir):
    tables = {
        name: spark.read.parquet(f"{blitz_dir}/{name}.parquet")
        for name in ("sightings", "taxa", "observers")
    }
    event_bounds = Period(_june_date(1), _june_date(3)), Box(0, 1, 0, 1)
    assert _rows(one_blitz.blitz_report(spark, tables, *event_bounds)) == {
        ("total", 1, None, None, 5, 4, 40, 2),
        ("day", 1, "2025-06-01", None, 2, 1, 50, 1),
        ("day", 2, "2025-06-03", None, 3, 3, Decimal("33.3"), 2),
        ("rank", 1, "species", None, 3, 3, Decimal("66.7"), None),
        ("rank", 2, "genus", None, 1, 1, 0, None),
        ("species", 1, "Rana alba", None, 3, 3, Decimal("66.7"), None),
        ("observer", 1, "ann", None, 2, 1, 50, 2),
        ("observer", 2, None, None, 2, 2, 50, 2),
    }
    empty_area_df = one_blitz.blitz_report(
        spark, tables, box=Box(5, 6, 5, 6), sections=["total"]
    )
    assert _rows(empty_area_df) == {("total", 1, None, None, 0, 0, None, 0)}
    stored_points_df = blitzes.blitz_map_points(spark, blitz_dir).drop("event_id")
    assert _rows(one_blitz.blitz_report_points(spark, tables, *event_bounds)) == _rows(
        stored_points_df
    )


def test_hotspot_reports(spark, tmp_path):
    """Coordinates round half to even, two grid nodes tie at 10, and the median of 1, 3, 10, 10 rounds from 6.5 to 6."""
    coordinates = (
        10 * [(0.5, -0.5)]
        + 5 * [(1.5, 0)]
        + 5 * [(2.5, 0)]
        + 3 * [(-7, 3)]
        + [(-7, 2), (None, 2)]
    )
    data_dir = write_tables(
        tmp_path,
        sightings=[make_sighting(n, *lat_lon) for n, lat_lon in enumerate(coordinates)],
    )
    assert _rows(hotspots.hotspot_grid_stats(spark, data_dir, [1.0])) == {
        (1, 4, 10, "0.00, 0.00", 6)
    }
    ranking_df = hotspots.hotspot_ranking(spark, data_dir, [1.0], limit=3)
    assert _rows(ranking_df) == {(1, 1, 0, 0, 10), (1, 2, 2, 0, 10), (1, 3, -7, 3, 3)}
    assert _rows(hotspots.hotspot_distribution(spark, data_dir, [1.0])) == {
        (1, 1, "1-9", 2),
        (1, 2, "10-99", 2),
    }


def _write_sites_with_species(data_dir, taxa_by_site: list[list[int]]):
    common_fields = {"quality_grade": "research", "observed_on": _june_date(1)}
    rows = [
        make_sighting(100 * site + taxon, 0, site / 10, taxon_id=taxon, **common_fields)
        for site, taxa in enumerate(taxa_by_site)
        for taxon in taxa
    ]
    return write_tables(data_dir, sightings=rows, taxa=TAXA)


def test_site_reports(spark, tmp_path):
    """The third site has no amphibian or reptile species, and the fourth is in the adjacent grid cell."""
    data_dir = _write_sites_with_species(tmp_path, [[11, 12], [11, 13], [10, 14], [11]])
    options = {"period": JUNE, "min_sightings": 1}
    (site_pair,) = sites.site_beta_diversity(spark, data_dir, **options).collect()
    assert site_pair == (0, 0, 0, Decimal("0.1"), 2, 2, 1, pytest.approx(2 / 3))
    curve_df = sites.site_accumulation_curve(spark, data_dir, **options)
    assert dict(curve_df.collect()) == pytest.approx({1: 5 / 3, 2: 7 / 3, 3: 3})


def test_accumulation_curve_matches_exact_binomial_sum_for_many_sites(spark, tmp_path):
    site_counts = {11: 1, 12: 90, 13: 300}
    data_dir = _write_sites_with_species(
        tmp_path,
        [
            [taxon for taxon in site_counts if site < site_counts[taxon]]
            for site in range(300)
        ],
    )
    expected = {
        k: sum(
            1 - math.comb(300 - n, k) / math.comb(300, k) for n in site_counts.values()
        )
        for k in range(1, 301)
    }
    curve_df = sites.site_accumulation_curve(
        spark, data_dir, period=JUNE, min_sightings=1
    )
    assert dict(curve_df.collect()) == pytest.approx(expected, rel=1e-12)


def test_taxonomy_reports(spark, tmp_path):
    records = [
        (11, 1, "research", _june_date(2)),
        (11, 2, "casual", _june_date(9)),
        (13, 1, "research", date(2025, 5, 31)),
    ]
    records += [
        (13, None, None, _june_date(3)),
        (10, 404, "research", None),
        (404, 1, "research", date(2025, 7, 31)),
    ]
    columns = ("taxon_id", "observer_id", "quality_grade", "observed_on")
    rows = [
        make_sighting(n, **dict(zip(columns, record)))
        for n, record in enumerate(records)
    ]
    queries = ["RANA!", "alba rana", "otherja", "zzz", None]
    name_requests = [
        {"request_id": n, "query_text": query} for n, query in enumerate(queries)
    ]
    data_dir = write_tables(
        tmp_path, sightings=rows, taxa=TAXA, name_requests=name_requests
    )
    members = {20978: [20978, 10, 11, 12, 13], 120978: [120978, 14], 10: [10, 11, 12]}
    members |= {leaf: [leaf] for leaf in range(11, 15)}
    assert _rows(tree.clade_closure(spark, data_dir)) == {
        (clade, taxon) for clade in members for taxon in members[clade]
    }
    assert _rows(tree.clade_totals(spark, data_dir).drop("name", "rank")) == {
        (20978, 5, 5, 2, 3),
        (120978, 2, 0, 0, 0),
        (10, 3, 3, 1, 3),
        (11, 1, 2, 1, 2),
        (12, 1, 0, 0, 0),
        (13, 1, 2, 1, 1),
        (14, 1, 0, 0, 0),
    }
    discovery_df = overview.taxon_discovery(
        spark, data_dir, Period(_june_date(1), date(2025, 7, 1))
    )
    assert _rows(discovery_df) == {(_june_date(1), 1, 1), (date(2025, 7, 1), 1, 2)}
    assert _rows(names.name_to_clade_report(spark, data_dir)) == {
        (0, 10, "Rana", 2, _june_date(2)),
        (1, 11, "Rana alba", 1, _june_date(2)),
        (2, 120978, "Otheria", 0, None),
        (3, None, None, 0, None),
        (4, None, None, 0, None),
    }


def test_rolling_trends_handle_leap_day(spark, tmp_path):
    observed_dates = [
        date(2019, 2, 27),
        date(2019, 2, 28),
        date(2024, 2, 29),
        date(2024, 3, 1),
        date(2014, 2, 28),
        None,
    ]
    rows = [
        make_sighting(
            n,
            observed_on=day,
            observer_id=n,
            taxon_id=11 + n % 3,
            quality_grade="research",
            anomaly_score=n / 2,
        )
        for n, day in enumerate(observed_dates)
    ]
    trends_df = trends.rolling_trends(
        spark, write_tables(tmp_path, sightings=rows, taxa=TAXA), date(2024, 2, 29)
    )
    latest_month_series = (
        "sightings",
        "new_taxa",
        "active_observers",
        "high_anomalies",
        "amphibia",
    )
    assert _rows(trends_df.drop("as_of")) == {
        ("amphibia", date(2014, 2, 1), 1),
        ("amphibia", date(2019, 2, 1), 2),
        ("active_observers", date(2019, 2, 1), 1),
        *((series, date(2024, 2, 1), 1) for series in latest_month_series),
    }


def test_photo_reports_and_key_audit(spark, tmp_path):
    raw_photos = [(1, 2, "png", 1), (1, 1, None, 1), (1, 1, "jpg", 1), (1, 1, "JPG", 1)]
    raw_photos += [(2, 9, "", None), (2, 9, "", 404)]
    photos = [
        {
            "photo_uuid": "p",
            "photo_id": photo,
            "sighting_uuid": uuid_of(sighting),
            "extension": ext,
            "observer_id": observer,
        }
        for photo, sighting, ext, observer in raw_photos
    ]
    rows = [
        make_sighting(1, observer_id=1, taxon_id=404),
        make_sighting(2, taxon_id=404),
    ]
    data_dir = write_tables(
        tmp_path, sightings=rows, photos=photos, taxa=TAXA, observers=OBSERVERS
    )
    deduplicated = _rows(
        photos_dedup(spark, data_dir),
        "photo_id",
        "sighting_uuid",
        "extension",
        "observer_id",
        "copies",
    )
    assert deduplicated == {(1, uuid_of(1), "JPG", 1, 4), (2, uuid_of(9), "", 404, 2)}
    urls = _rows(photo_urls(spark, data_dir), "photo_id", "small_url")
    assert urls == {(1, "https://photos.example.org/photos/1/small.JPG"), (2, None)}
    assert _rows(key_audit(spark, data_dir)) == {
        ("key", "sightings.sighting_uuid", 2, 0, 0, 0),
        ("key", "photos.photo_id", 6, 0, 6, 2),
        ("key", "taxa.taxon_id", 7, 0, 0, 0),
        ("key", "observers.observer_id", 3, 0, 0, 0),
        ("reference", "sightings.observer_id", 2, 1, 0, 0),
        ("reference", "sightings.taxon_id", 2, 0, 2, 1),
        ("reference", "photos.sighting_uuid", 6, 0, 2, 1),
        ("reference", "photos.observer_id", 6, 1, 1, 1),
        ("reference", "taxa.parent_id", 7, 2, 1, 1),
    }


def test_snapshot_diff(spark, tmp_path):
    before = [
        make_sighting(1, anomaly_score=math.nan),
        make_sighting(2, 1, 1, quality_grade="casual"),
        make_sighting(3, taxon_id=11),
    ]
    after = [
        before[0],
        make_sighting(2, None, 1, quality_grade="Casual"),
        make_sighting(4, taxon_id=12),
    ]
    assert _rows(
        snapshot_diff(
            spark, write_tables(tmp_path, prior_sightings=before, sightings=after)
        )
    ) == {
        (
            uuid_of(2),
            "changed",
            "latitude,quality_grade",
            None,
            None,
            "casual",
            "Casual",
        ),
        (uuid_of(3), "removed", None, 11, None, None, None),
        (uuid_of(4), "added", None, None, 12, None, None),
    }


def test_import_history(spark, tmp_path):
    cutoff = AS_OF - timedelta(days=90)
    one_second = timedelta(seconds=1)
    runs = [
        (cutoff - one_second, "completed", 5),
        (cutoff, "completed", 0),
        (cutoff, "failed", 5),
        (AS_OF, "completed", None),
    ]
    runs += [(AS_OF + one_second, "completed", 7)]
    log_rows = [
        dict(zip(("id", "started_at", "status", "duration_seconds"), (n, *run)))
        for n, run in enumerate(runs)
    ]
    history_df = monitoring.import_history(
        spark, write_tables(tmp_path, import_log=log_rows), AS_OF, recent_runs=2
    )
    actual = _rows(history_df, "id", "duration", "recent", "in_trend")
    assert actual == {
        (1, "0s", False, True),
        (3, None, True, True),
        (4, "7s", True, False),
    }

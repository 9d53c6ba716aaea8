"""Check that each SQL table function matches the report of the same name."""

import pytest

from fieldtally.catalog import REPORTS
from fieldtally.presets import AS_OF
from fieldtally.views import register_views, sql_lookups
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def client(spark, awkward_dir):
    session = spark.newSession()
    register_views(session, awkward_dir)
    return session


@pytest.mark.parametrize(
    ("call", "arguments"),
    [
        ("sightings_near(35.5, -83.2)", (35.5, -83.2)),
        (
            "sightings_near(10.43, -83.98, lim => 7, radius_km => 60)",
            (10.43, -83.98, 60, 7),
        ),
        ("sightings_near(-30, 179, 9000, 400)", (-30, 179, 9000, 400)),
        ("sightings_near(91, 0, 500)", (91, 0, 500)),
        ("taxa_search('velmorina tesalinda')", ("velmorina tesalinda",)),
        ("taxa_search('Tessalinda', 2)", ("Tessalinda", 2)),
        ("taxa_search('?')", ("?",)),
        ("taxon_lineage(981)", (981,)),
        ("taxon_lineage(620)", (620,)),
        ("taxon_children(200)", (200,)),
        ("taxon_children(200, 3)", (200, 3)),
    ],
)
def test_table_function_matches_report(client, awkward_dir, call, arguments):
    report = REPORTS[call.partition("(")[0]]
    assert_same_rows(
        client.sql(f"SELECT * FROM {call}"), report(client, awkward_dir, *arguments)
    )


def test_import_health_uses_current_or_given_timestamp(client, awkward_dir):
    as_of_df = client.sql(
        f"SELECT * FROM import_health_at(TIMESTAMP '{AS_OF.isoformat()}')"
    )
    assert_same_rows(as_of_df, REPORTS["import_health"](client, awkward_dir, AS_OF))
    assert client.sql(
        "FROM import_health EXCEPT FROM import_health_at(current_timestamp())"
    ).isEmpty()


def test_table_function_results_can_be_filtered_and_joined(client):
    siblings_sql = "SELECT c.taxon_id FROM taxon_lineage(981) l, LATERAL taxon_children(l.taxon_id) c WHERE depth = 1"
    assert (981,) in client.sql(siblings_sql).collect()


def test_example_queries_return_rows_for_every_lookup(spark, sample_dir):
    rows = sql_lookups(spark.newSession(), sample_dir, AS_OF).collect()
    assert len({row.lookup for row in rows}) == 5 and len(
        {row[:2] for row in rows}
    ) == len(rows)
    assert ("taxon_lineage", "981", "Velmorina tessalinda", 0) in rows

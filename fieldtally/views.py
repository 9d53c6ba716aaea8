"""Expose a source's tables, summaries and lookups to Spark SQL for dashboards and ad hoc queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fieldtally.functions.dates import epoch_micros, now
from fieldtally.operators.parsing import finalize_table
from fieldtally.plans.monitoring import import_health
from fieldtally.plans.summaries import SUMMARIES, stored_name, get_summary
from fieldtally.plans.tree import clade_closure, ranked_children
from fieldtally.schemas import SNAPSHOT_TABLES
from fieldtally.sources.tables import Source, Tables, open_tables
from fieldtally.sql_functions import register_functions

LOOKUP_EXAMPLES = """
SELECT 'sightings_near' AS lookup, sighting_uuid AS item, quality_grade AS label, distance_m AS value
FROM sightings_near(35.5, -83.2)
UNION ALL SELECT 'taxa_search', string(taxon_id), name, similarity FROM taxa_search('velmorina tesalinda')
UNION ALL SELECT 'taxon_lineage', string(taxon_id), name, depth FROM taxon_lineage(981)
UNION ALL SELECT 'taxon_children', string(taxon_id), name, sighting_count FROM taxon_children(20979)
UNION ALL SELECT 'import_health', last_import_status, last_error, hours_since_import
FROM import_health_at(timestamp_micros(:as_of))
"""


def _create(views: dict[str, DataFrame]) -> list[str]:
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def _register_lookups(tables: Tables) -> list[str]:
    """Register the table-valued functions and the views they depend on, and return the view names."""
    views = {name: finalize_table(tables[name], name) for name in ("sightings", "taxa")}
    views |= {
        "ranked_children": ranked_children(tables),
        "import_health": import_health(tables.spark, tables),
    }
    view_names = _create(views)
    register_functions(tables.spark)
    return view_names


def register_views(spark: SparkSession, source: Source) -> list[str]:
    """Register temporary views and the functions in :mod:`fieldtally.sql_functions`, and return the view names.

    There is a view for each table and summary, the import log, ``import_health`` (evaluated at query time) and
    ``clade_closure``. Views are pinned to the current version. Call this again to pick up a newer one.
    """
    tables = open_tables(spark, source)
    views = {name: tables[name] for name in (*SNAPSHOT_TABLES, "import_log")}
    views |= {stored_name(name): get_summary(tables, name) for name in SUMMARIES}
    views |= {"clade_closure": clade_closure(spark, tables), **tables.stored}
    return list(dict.fromkeys(_create(views) + _register_lookups(tables)))


def sql_lookups(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Run an example of each lookup in pure SQL and return the results as ``item``, ``label`` and ``value``."""
    _register_lookups(open_tables(spark, source))
    return spark.sql(LOOKUP_EXAMPLES, {"as_of": epoch_micros(as_of or now())})

"""Table-valued functions for SQL clients, defined over the views in :mod:`fieldtally.views`.

Each mirrors the report of the same name and can be filtered and joined like a table::

    SELECT * FROM sightings_near(35.5, -83.2, radius_km => 25) JOIN taxa USING (taxon_id)

Spark does not allow a function argument in LIMIT, so results are filtered by row number instead. Sightings can
be numerous, so the limit is first applied within hash buckets in parallel, then globally.
"""

from pyspark.sql import SparkSession

from fieldtally.functions import geodesy, trigrams
from fieldtally.functions.dates import MICROS_PER_HOUR
from fieldtally.functions.long_lines import geodesic_udf
from fieldtally.schemas import COORDINATE

_SLICES = 256


def _ecef_columns(lat: str, lon: str, prefix: str = "") -> str:
    axes = geodesy.to_ecef_sql(lat, geodesy.canonical_longitude_sql(lat, lon))
    return ", ".join(f"{value} AS {prefix}{axis}" for axis, value in axes.items())


def _range_predicate(column: str, centre: str, half_width: str) -> str:
    """Build a BETWEEN predicate with bounds cast to the coordinate type to allow Parquet predicate pushdown."""
    low, high = (
        f"try_cast({centre} {sign} {half_width} AS {COORDINATE.simpleString()})"
        for sign in "-+"
    )
    return f"{column} BETWEEN {low} AND {high}"


_NEAR_COLUMNS = "sighting_uuid, taxon_id, quality_grade, observed_on"
_NEAREST_FIRST = "ORDER BY floor(distance_m * 1000 + 0.5D), sighting_uuid"
_RADIUS_DEGREES = (
    f"least(degrees(radius_km * 1000 / {geodesy.MIN_CURVATURE_RADIUS_M}D) + 1e-7D, 180)"
)
_LON_DELTA_DEG = (
    f"degrees(asin(least(1, sin(radians({_RADIUS_DEGREES})) / cos(radians(lat)))))"
)
_BBOX_HALF_WIDTH_DEG = f"if(abs(lat) + {_RADIUS_DEGREES} >= 90, 180, {_LON_DELTA_DEG})"
_CHORD_DISTANCES_SQL = f"""
    SELECT *, {geodesy.CHORD_SQL} AS chord_m
    FROM (
        SELECT *, {_ecef_columns("latitude", "longitude")}, {_ecef_columns("lat", "lon", "from_")}
        FROM sightings
        WHERE {_range_predicate("latitude", "lat", _RADIUS_DEGREES)}
          AND ({" OR ".join(_range_predicate("longitude", f"lon + {offset}", _BBOX_HALF_WIDTH_DEG) for offset in (-360, 0, 360))})
          AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND abs(lat) <= 90 AND abs(lon) <= 180
          AND NOT isnan(radius_km)
    )"""
_SIGHTINGS_NEAR = f"""
sightings_near(lat DOUBLE, lon DOUBLE, radius_km DOUBLE DEFAULT 10, lim INT DEFAULT 100) RETURNS TABLE RETURN
SELECT {_NEAR_COLUMNS}, distance_m
FROM (
    SELECT *, row_number() OVER ({_NEAREST_FIRST}) AS place
    FROM (
        SELECT *, row_number() OVER (PARTITION BY pmod(hash(sighting_uuid), {_SLICES}) {_NEAREST_FIRST}) AS slice_place
        FROM (
            SELECT {_NEAR_COLUMNS}, {geodesy.short_distance_sql("chord_m")} AS distance_m
            FROM ({_CHORD_DISTANCES_SQL})
            WHERE chord_m <= {geodesy.MAX_SHORT_CHORD_M}D
            UNION ALL
            SELECT {_NEAR_COLUMNS}, geodesic_m(lat, lon, double(latitude), double(longitude))
            FROM ({_CHORD_DISTANCES_SQL})
            WHERE radius_km * 1000 > {geodesy.MAX_SHORT_CHORD_M}D AND chord_m > {geodesy.MAX_SHORT_CHORD_M}D
        )
    )
    WHERE slice_place <= lim AND distance_m <= radius_km * 1000
)
WHERE place <= lim"""


def _trigrams_sql(text: str) -> str:
    words = f"trim(regexp_replace(lower({text}), r'{trigrams.WORD_SEPARATOR}', '  '))"
    return f"array_distinct(regexp_extract_all('  ' || {words} || ' ', r'{trigrams.TRIGRAM}', 1))"


_PART, _WHOLE = trigrams.MIN_SIMILARITY.as_integer_ratio()
_TAXA_SEARCH = f"""
taxa_search(query_text STRING, lim INT DEFAULT 20) RETURNS TABLE RETURN
SELECT rank_no, taxon_id, name, rank, rank_level, active, shared / in_either AS similarity
FROM (
    SELECT *, row_number() OVER (ORDER BY shared / in_either DESC, name, taxon_id) AS rank_no
    FROM (
        SELECT *, size(array_intersect(wanted, own)) AS shared, size(array_union(wanted, own)) AS in_either
        FROM (SELECT *, {_trigrams_sql("query_text")} AS wanted, {_trigrams_sql("name")} AS own FROM taxa)
    )
    WHERE shared > 0 AND shared * {_WHOLE}L >= in_either * {_PART}L
)
WHERE rank_no <= lim"""

_TAXON_LINEAGE = f"""
taxon_lineage(target BIGINT) RETURNS TABLE RETURN
WITH RECURSIVE upwards MAX RECURSION LEVEL {2**31 - 1} AS (
    SELECT array(taxon_id) AS chain, parent_id AS next_id, taxon_id, name, rank, rank_level
    FROM taxa WHERE taxon_id = target
    UNION ALL
    SELECT chain || array(t.taxon_id), t.parent_id, t.taxon_id, t.name, t.rank, t.rank_level
    FROM upwards JOIN taxa t ON t.taxon_id = next_id
    WHERE NOT array_contains(chain, t.taxon_id)
)
SELECT chain[0] AS target_taxon_id, size(chain) - 1 AS depth, taxon_id, name, rank, rank_level FROM upwards"""

_TAXON_CHILDREN = """
taxon_children(parent BIGINT, lim INT DEFAULT 100) RETURNS TABLE RETURN
SELECT * FROM ranked_children WHERE parent_id = parent AND rank_no <= lim"""

_IMPORT_HEALTH_AT = f"""
import_health_at(as_of TIMESTAMP) RETURNS TABLE RETURN
SELECT last_import_status, last_import_at,
       CAST(CAST(unix_micros(as_of) - unix_micros(last_import_at) AS DECIMAL(22, 0)) / {MICROS_PER_HOUR}
            AS DECIMAL(12, 1)) AS hours_since_import,
       * EXCEPT (last_import_status, last_import_at, hours_since_import)
FROM import_health"""


def register_functions(spark: SparkSession) -> None:
    """Register the table functions and the ``geodesic_m(lat1, lon1, lat2, lon2)`` UDF. The views must already exist."""
    spark.udf.register("geodesic_m", geodesic_udf())
    for definition in (
        _SIGHTINGS_NEAR,
        _TAXA_SEARCH,
        _TAXON_LINEAGE,
        _TAXON_CHILDREN,
        _IMPORT_HEALTH_AT,
    ):
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")

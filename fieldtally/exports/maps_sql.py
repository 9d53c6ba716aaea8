"""DuckDB SQL equivalent of the KML export. GeoJSON has no canonical serialization, so it uses round-trip tests."""

from fieldtally.plans.shared_sql import HAS_COORDINATES


def _escape_xml(expr: str) -> str:
    return f"replace(replace(replace({expr}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"


EXPORT_KML = f"""
SELECT sighting_uuid,
       printf('<Placemark><name>%s</name><description>UUID: %s, Quality: %s, Date: %s</description>'
              || '<Point><coordinates>%s,%s</coordinates></Point></Placemark>',
              coalesce({_escape_xml("name")}, 'Unknown'), {_escape_xml("sighting_uuid")}, concat({_escape_xml("quality_grade")}),
              concat(observed_on), longitude::VARCHAR, latitude::VARCHAR) AS placemark
FROM sightings LEFT JOIN taxa USING (taxon_id) WHERE {HAS_COORDINATES}
"""

"""DuckDB SQL equivalent of the Darwin Core occurrence export."""

EXPORT_DARWIN_CORE = """
SELECT sighting_uuid AS occurrence_id, 'HumanObservation' AS basis_of_record, observed_on AS event_date,
       latitude AS decimal_latitude, longitude AS decimal_longitude,
       positional_accuracy AS coordinate_uncertainty_in_meters, taxa.name AS scientific_name, rank AS taxon_rank,
       'present' AS occurrence_status, login AS recorded_by, quality_grade AS occurrence_remarks
FROM sightings LEFT JOIN taxa USING (taxon_id) LEFT JOIN observers USING (observer_id)
"""

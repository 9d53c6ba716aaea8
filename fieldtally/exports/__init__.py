"""Export jobs for downstream tools: CSV, GeoJSON, KML, Darwin Core and filtered extracts."""

"""Registry of reports and streams by name. Each takes a SparkSession and a table source, and returns a DataFrame."""

from fieldtally.ingest import auditing, merging
from fieldtally.plans import (
    anomalies,
    blitzes,
    estimates,
    herps,
    hotspots,
    monitoring,
    names,
    observers,
    one_blitz,
    overview,
    places,
    regions,
    sites,
    species_area,
    tree,
    trends,
)
from fieldtally.streaming import (
    blitz_species,
    count_drops,
    daily_activity,
    dump_upsert,
    observer_bursts,
    photo_matches,
)

REPORTS = {
    report.__name__: report
    for report in (
        anomalies.anomaly_by_taxon,
        anomalies.anomaly_histogram,
        anomalies.anomaly_monthly,
        anomalies.anomaly_outliers,
        anomalies.anomaly_totals,
        auditing.key_audit,
        blitzes.blitz_daily,
        blitzes.blitz_leaderboard,
        blitzes.blitz_map_points,
        blitzes.blitz_taxa,
        blitzes.blitz_totals,
        estimates.approx_active_observers,
        estimates.approx_cell_richness,
        estimates.approx_score_quantiles,
        herps.herp_density_map,
        herps.herp_monthly,
        herps.herp_seasonality,
        herps.herp_species_richness,
        herps.herp_top_families,
        herps.herp_totals,
        hotspots.hotspot_clusters,
        hotspots.hotspot_distribution,
        hotspots.hotspot_grid_stats,
        hotspots.hotspot_ranking,
        merging.snapshot_diff,
        monitoring.data_quality_alerts,
        monitoring.import_alerts,
        monitoring.import_health,
        monitoring.import_history,
        names.name_to_clade_report,
        names.taxa_search,
        names.taxa_search_batch,
        observers.observer_activity,
        observers.observer_detail,
        observers.observer_diversity,
        observers.observer_growth,
        one_blitz.blitz_report,
        one_blitz.blitz_report_points,
        overview.grade_options,
        overview.overview_categories,
        overview.overview_density_map,
        overview.overview_leaders,
        overview.overview_monthly,
        overview.overview_seasonality,
        overview.overview_totals,
        overview.taxon_discovery,
        places.area_checklist,
        places.area_extract,
        places.near_species_summary,
        places.sightings_near,
        places.sightings_near_batch,
        regions.region_breakdowns,
        regions.region_map_points,
        regions.region_top_observers,
        regions.region_top_species,
        regions.region_totals,
        sites.herp_site_matrix,
        sites.site_accumulation_curve,
        sites.site_beta_diversity,
        species_area.species_area_fit,
        species_area.species_area_model_average,
        species_area.species_area_scale_check,
        species_area.species_area_table,
        tree.clade_closure,
        tree.clade_totals,
        tree.rank_rollup,
        tree.taxon_children,
        tree.taxon_lineage,
        tree.taxon_seasonality,
        trends.rolling_trends,
    )
}

STREAMS = {
    "blitz_species": blitz_species.stream_blitz_species,
    "count_drop_alerts": count_drops.stream_count_drop_alerts,
    "daily_activity": daily_activity.stream_daily_activity,
    "dump_upsert": dump_upsert.stream_dump_upsert,
    "observer_bursts": observer_bursts.stream_observer_bursts,
    "photo_matches": photo_matches.stream_photo_matches,
}

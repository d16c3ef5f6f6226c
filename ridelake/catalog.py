"""Registry of reports that can be run by name. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from ridelake.analytics import marts, ridership, service, summaries
from ridelake.geo import boundaries, districts, rebase, stops
from ridelake.ml import clusters, features, forecast, route_types
from ridelake.network import changes, flows, reach, sections
from ridelake.plans import area_map, areas, chains, landing, merges, typed, warehouse
from ridelake.quality import (
    coverage,
    deliveries,
    extracts,
    gates,
    keys,
    places,
    quarantine,
    values,
)
from ridelake.streaming import completion, ingest, pairing, totals

REPORTS_BY_TOPIC = {
    "API responses and landing": (
        landing.page_request_plan,
        landing.passenger_pages_flatten,
        landing.trip_pages_day_slice,
        landing.daily_raw_landing,
        landing.monthly_raw_landing,
    ),
    "Typed tables": (
        typed.daily_typed_load,
        typed.monthly_typed_load,
        typed.typed_bus_stop_passenger,
        typed.typed_bus_stop_trip_count,
        typed.typed_bus_dong_passenger,
        typed.typed_bus_route_stop,
        typed.typed_bus_stop,
        typed.typed_bus_route,
    ),
    "Star schema": (
        chains.daily_run_end_to_end,
        chains.monthly_run_end_to_end,
        warehouse.dimension_load,
        warehouse.fact_load,
        warehouse.dim_bus_route,
        warehouse.dim_bus_stop,
        warehouse.dim_date,
        warehouse.bridge_bus_route_seq,
        warehouse.fact_bus_stop_passenger,
        warehouse.fact_bus_stop_trip_count,
        warehouse.fact_bus_dong_passenger,
        warehouse.dim_stop_latest_snapshot,
        areas.dim_dong_load,
        merges.dim_stop_history,
        merges.dim_route_history,
        merges.stop_passenger_upsert,
    ),
    "Gates and audits": (
        gates.daily_quality_gate,
        gates.monthly_quality_gate,
        areas.boundary_release_gate,
        quarantine.required_key_quarantine,
        extracts.extract_completeness,
        extracts.schema_drift_report,
        values.cast_loss_report,
        values.hourly_total_mismatches,
        keys.duplicate_key_report,
        keys.route_name_fanout,
        keys.fact_orphan_keys,
        coverage.feed_calendar_gaps,
        coverage.dong_feed_reconciliation,
        deliveries.delivery_volume_check,
        deliveries.restatement_profile,
        places.link_length_audit,
        places.area_code_succession,
    ),
    "Areas and stop positions": (
        boundaries.boundary_validity_report,
        boundaries.boundary_ring_orientation,
        boundaries.boundary_make_valid,
        stops.stop_dong_match,
        stops.nearby_stop_pairs,
        stops.stop_transfer_clusters,
        districts.dong_stop_density,
        districts.dong_adjacency,
        area_map.area_map_publish,
        rebase.area_ridership_rebase,
    ),
    "Ridership and service": (
        marts.ridership_star_mart,
        marts.route_daily_ridership,
        marts.district_ridership_rollup,
        marts.route_type_weekday_cube,
        ridership.top_stops_per_day,
        ridership.route_weekly_trend,
        ridership.stop_ridership_anomalies,
        ridership.dong_hourly_profile,
        service.stop_hourly_headways,
        service.stop_hourly_boardings,
        service.dong_supply_and_demand,
        service.route_service_outages,
        service.route_boardings_per_trip,
        summaries.approx_active_network,
        summaries.approx_boarding_quantiles,
        summaries.approx_heavy_stops,
    ),
    "Route network": (
        changes.route_stop_changes,
        sections.route_overlap_pairs,
        sections.corridor_bus_volume,
        flows.route_load_profile,
        flows.route_origin_destination,
        reach.stop_network_components,
        reach.stop_pagerank,
        reach.fewest_rides_from_hub,
        reach.shortest_distance_from_hub,
    ),
    "Streams": (
        ingest.stream_typed_ingest,
        ingest.stream_dong_fact_upsert,
        totals.stream_route_weekly_totals,
        totals.stream_stop_type_totals,
        pairing.stream_passenger_trip_join,
        completion.stream_extract_completion,
    ),
    "Models": (
        features.ridership_feature_table,
        forecast.stop_boardings_forecast,
        forecast.dong_hourly_forecast,
        clusters.dong_profile_clusters,
        route_types.route_type_classifier,
    ),
}

REPORTS = {
    report.__name__: report
    for reports in REPORTS_BY_TOPIC.values()
    for report in reports
}

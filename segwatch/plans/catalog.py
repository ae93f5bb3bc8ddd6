"""Every batch job by name, for the command line and for checks."""

from __future__ import annotations

from segwatch.plans import clocks, dashboard, detections, enforcement, insights, nightly, traffic

JOBS = {
    # trips and offenders over time
    "plate_repeat_offenders": insights.plate_repeat_offenders,
    "segment_occupancy": insights.segment_occupancy,
    "unusual_travel_times": insights.unusual_travel_times,
    "anonymised_history": insights.anonymised_history,
    "misread_plate_pairs": insights.misread_plate_pairs,
    "watermark_tradeoff": insights.watermark_tradeoff,
    # stored tables that grow run by run
    "nightly_pair_update": nightly.nightly_pair_update,
    "penalty_notices": nightly.penalty_notices,
    # detection topic: ingest, quarantine, quality, sensor health
    "detection_ingest": detections.detection_ingest,
    "rejected_messages": detections.rejected_messages,
    "duplicate_messages": detections.duplicate_messages,
    "plate_format_check": detections.plate_format_check,
    "sensor_daily_counts": detections.sensor_daily_counts,
    "hourly_volume_profile": detections.hourly_volume_profile,
    "arrival_lag_profile": detections.arrival_lag_profile,
    "late_detections": detections.late_detections,
    "sensor_gaps": detections.sensor_gaps,
    "approx_distinct_plates_daily": detections.approx_distinct_plates_daily,
    "approx_frequent_plates": detections.approx_frequent_plates,
    "exit_only_plates_daily": detections.exit_only_plates_daily,
    "sensor_clock_skew": detections.sensor_clock_skew,
    "sensor_clock_jumps": clocks.sensor_clock_jumps,
    # pairing, assessment and fines
    "assess_pairs": enforcement.assess_pairs,
    "violation_list": enforcement.violation_list,
    "encode_vehicle_messages": enforcement.encode_vehicle_messages,
    "encode_violation_messages": enforcement.encode_violation_messages,
    "deduplicated_pairs": enforcement.deduplicated_pairs,
    "nearest_exit_pairs": enforcement.nearest_exit_pairs,
    "fines_by_band": enforcement.fines_by_band,
    "fines_with_tariff": enforcement.fines_with_tariff,
    "offender_ledger": enforcement.offender_ledger,
    "top_offenders": enforcement.top_offenders,
    "top_speeds": enforcement.top_speeds,
    "speed_histogram": enforcement.speed_histogram,
    "daily_enforcement_summary": enforcement.daily_enforcement_summary,
    "hourly_compliance": enforcement.hourly_compliance,
    "approx_speed_quantiles": enforcement.approx_speed_quantiles,
    "unmatched_entries": enforcement.unmatched_entries,
    "unmatched_exits": enforcement.unmatched_exits,
    "ambiguous_entries": enforcement.ambiguous_entries,
    "late_pairs_backfill": enforcement.late_pairs_backfill,
    "monthly_fine_revenue": enforcement.monthly_fine_revenue,
    # traffic volume
    "window_counts": traffic.window_counts,
    "encode_window_messages": traffic.encode_window_messages,
    "top_windows": traffic.top_windows,
    "daily_peak_windows": traffic.daily_peak_windows,
    "traffic_volume_forecast": traffic.traffic_volume_forecast,
    # result topics and dashboard
    "result_source_replay": dashboard.result_source_replay,
    "vehicle_results": dashboard.vehicle_results,
    "violation_results": dashboard.violation_results,
    "window_updates": dashboard.window_updates,
    "latest_window_counts": dashboard.latest_window_counts,
    "retain_latest_pairs": dashboard.retain_latest_pairs,
    "recent_vehicles": dashboard.recent_vehicles,
    "recent_violations": dashboard.recent_violations,
    "recent_windows": dashboard.recent_windows,
    "window_labels": dashboard.window_labels,
    "kpi_summary": dashboard.kpi_summary,
    "kpi_alerts": dashboard.kpi_alerts,
    "dashboard_refresh": dashboard.dashboard_refresh,
    "kpi_independent_tails": dashboard.kpi_independent_tails,
    "feed_status": dashboard.feed_status,
    "display_measures": dashboard.display_measures,
    "result_audit": dashboard.result_audit,
    "violation_topic_gaps": dashboard.violation_topic_gaps,
    "daily_result_kpis": dashboard.daily_result_kpis,
    "running_totals": dashboard.running_totals,
    "violation_csv_export": dashboard.violation_csv_export,
}

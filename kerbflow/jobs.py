"""Registry of jobs by name. Each takes a session and a data directory and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kerbflow.models import full_chance, peak_forecast, profile_clusters, sensor_faults
from kerbflow.plans.carparks import demand, feed_health, neighbours, series
from kerbflow.plans.quality import (
    clocks,
    field_drift,
    lateness,
    offsets,
    outages,
    partitions,
    repeats,
    salvage,
    sensor_health,
    sketches,
)
from kerbflow.plans.slots import availability, outlook, stays, usage
from kerbflow.plans.zones import areas, assignments, audits, hints, stored_map
from kerbflow.streaming.alerts import full_signs, overstays, silences, slot_changes
from kerbflow.streaming.feeds import backfill, monitoring, rehearsals, replays, single
from kerbflow.streaming.tables import (
    archive,
    feed_history,
    quarantine,
    retention,
    slot_status,
    two_tiers,
    vacancies,
)
from kerbflow.streaming.windows import (
    dedup_totals,
    gateway_sessions,
    lane_disagreement,
    restamped_totals,
    sliding_occupancy,
)

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        single.zone_display_feed,
        single.led_display_feed,
        single.carpark_total_feed,
        replays.event_time_total_feeds,
        replays.occupancy_app,
        replays.broker_topic_delivery,
        single.console_total_monitor,
        single.readings_with_zone,
        single.zone_totals_by_event_time,
        rehearsals.event_feed_restart,
        rehearsals.zone_feed_map_reload,
        rehearsals.feed_start_at_newest,
        rehearsals.rate_capped_catchup,
        backfill.total_feed_backfill,
        monitoring.feed_progress_log,
        archive.readings_archive,
        archive.archive_compaction,
        retention.archive_retention,
        quarantine.message_quarantine,
        slot_status.slot_status_upsert,
        vacancies.zone_vacancies_stream,
        feed_history.feed_history_store,
        two_tiers.sensors_to_history,
        slot_changes.slot_change_stream,
        overstays.overstay_alerts_stream,
        silences.silent_sensor_alerts_stream,
        full_signs.zone_full_alerts_stream,
        dedup_totals.dedup_totals_stream,
        restamped_totals.restamped_totals_stream,
        gateway_sessions.gateway_sessions_stream,
        sliding_occupancy.zone_sliding_occupancy_stream,
        lane_disagreement.lane_disagreement_stream,
        audits.zone_map_load,
        audits.zone_map_audit,
        audits.zone_total_reconciliation,
        audits.sensor_map_coverage,
        hints.unmapped_zone_hints,
        stored_map.zone_map_merge,
        assignments.zone_assignment_history,
        assignments.zone_totals_as_of,
        areas.overlapping_zone_groups,
        repeats.repeat_inflation_by_minute,
        repeats.lanes_merged_readings,
        lateness.late_total_corrections,
        lateness.watermark_delay_sweep,
        offsets.offset_gap_audit,
        partitions.broker_partition_load,
        field_drift.message_field_drift,
        salvage.quarantine_salvage,
        sensor_health.sensor_health_report,
        clocks.gateway_clock_report,
        outages.gateway_outage_impact,
        sketches.active_sensors_approx,
        sketches.delivery_delay_quantiles,
        sketches.chatty_sensors_approx,
        availability.zone_free_slots_by_minute,
        stays.parking_stays,
        stays.stay_survival_curve,
        usage.zone_turnover_hourly,
        usage.zone_utilisation_hourly,
        usage.zone_refill_hourly,
        usage.busiest_slots_per_zone,
        outlook.zone_occupancy_outlook,
        demand.occupancy_rollup,
        demand.carpark_weekly_profile,
        demand.carpark_full_episodes,
        feed_health.carpark_feed_health,
        series.history_gap_fill,
        series.occupancy_anomalies,
        series.seasonal_smoothing_forecast,
        neighbours.overflow_alternatives,
        neighbours.nearby_demand_correlation,
        profile_clusters.carpark_profile_clusters,
        peak_forecast.occupancy_forecast,
        full_chance.full_carpark_scoring_stream,
        sensor_faults.sensor_fault_classifier,
    )
}

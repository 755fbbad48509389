"""Registry of built-in jobs by name. Each takes a session and a source and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from gallerypulse.models import anomalies, kiosk_types, scores, traffic
from gallerypulse.plans import (
    audit,
    incidents,
    ingest,
    integrity,
    kiosks,
    loads,
    messages,
    migration,
    presses,
    reports,
    sketches,
    upkeep,
)
from gallerypulse.streaming import etl, landing, monitors, press_log, ratings, requests

_JOBS = (
    etl.stream_etl,
    etl.stream_etl_to_database,
    etl.stream_dead_letters,
    ingest.batch_etl,
    loads.backfill_presses,
    loads.load_both_facts,
    loads.load_facts_to_database,
    loads.new_fact_rows,
    loads.assign_surrogate_keys,
    upkeep.setup_warehouse,
    upkeep.reset_facts,
    migration.migrate_warehouse,
    upkeep.table_scan,
    upkeep.resolve_dimension_keys,
    upkeep.register_exhibitions,
    upkeep.export_wide_facts,
    messages.decode_messages,
    messages.validate_messages,
    messages.check_message_fields,
    messages.valid_events,
    messages.quarantine_rejects,
    messages.validation_loss,
    messages.reprocess_rejects,
    messages.payload_field_profile,
    messages.sample_rejects,
    presses.transform_presses,
    presses.parse_event_time,
    presses.route_presses,
    presses.stage_row_counts,
    presses.duplicates_removed,
    presses.loss_severity,
    integrity.violations_not_null,
    integrity.violations_blank,
    integrity.violations_length,
    integrity.violations_unique,
    integrity.violations_foreign_key,
    integrity.violations_future,
    integrity.stored_constraint_report,
    audit.message_lineage,
    audit.feed_batch_ledger,
    audit.reconcile_feed_with_store,
    audit.resent_presses,
    kiosks.kiosk_reject_profile,
    kiosks.kiosk_delivery_delay,
    kiosks.kiosk_clock_faults,
    kiosks.kiosk_silences,
    kiosks.debounce_presses,
    reports.exhibition_scorecard,
    reports.floor_department_rollup,
    reports.daily_rating_trend,
    reports.weekday_hour_load,
    reports.weekly_top_exhibitions,
    reports.request_spike_days,
    incidents.request_incidents,
    incidents.emergency_prior_assistance,
    incidents.ratings_around_requests,
    incidents.low_rating_streaks,
    incidents.linked_emergencies,
    landing.stream_source,
    press_log.stream_dedup,
    monitors.stream_micro_batches,
    monitors.stream_quality_counters,
    monitors.stream_kiosk_status,
    ratings.stream_hourly_ratings,
    ratings.stream_kiosk_sessions,
    requests.stream_emergency_alerts,
    requests.stream_request_surges,
    requests.stream_escalations,
    sketches.approx_distinct_presses,
    sketches.approx_delay_quantiles,
    sketches.approx_frequent_payloads,
    sketches.approx_already_stored,
    scores.adjusted_exhibition_scores,
    scores.predict_low_rating,
    traffic.forecast_hourly_ratings,
    kiosk_types.cluster_kiosk_usage,
    anomalies.kiosk_anomaly_scores,
)

JOBS: dict[str, Callable[..., DataFrame]] = {job.__name__: job for job in _JOBS}

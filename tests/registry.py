"""Query name -> job function, for the tests (mirrors the published entry points)."""

from fleetmeter.plans import cleaning_jobs, feed_jobs, fleet_jobs, quality_jobs, streaming_jobs, usage_jobs

JOBS = {
    "read_readings": usage_jobs.read_readings,
    "ingest_readings": usage_jobs.ingest_readings,
    "trailing_year": usage_jobs.trailing_year,
    "dedupe_readings": usage_jobs.dedupe,
    "collapse_timestamp": usage_jobs.collapse_timestamp,
    "flag_rollbacks": usage_jobs.flag_rollbacks,
    "capped_intervals": usage_jobs.capped_intervals,
    "usage_summary": usage_jobs.usage_summary,
    "usage_summary_as_loaded": usage_jobs.usage_summary_as_loaded,
    "capped_window_usage": usage_jobs.capped_window_usage,
    "latest_reading": usage_jobs.latest_reading,
    "monthly_credited_hours": usage_jobs.monthly_credited_hours,
    "overcap_intervals": usage_jobs.overcap_intervals,
    "rollback_summary": usage_jobs.rollback_summary,
    "longest_reading_gap": usage_jobs.longest_reading_gap,
    "unscored_machines": usage_jobs.unscored_machines,
    "silent_machines": usage_jobs.silent_machines,
    "run_audit": usage_jobs.run_audit,
    "usage_summary_by_dbs_serial": usage_jobs.usage_summary_by_dbs_serial,
    "usage_backfill": usage_jobs.usage_backfill,
    "clean_readings_daily": feed_jobs.clean_readings_daily,
    "ratio_report_one_per_dbs_serial": feed_jobs.ratio_report_one_per_dbs_serial,
    "asset_identity_groups": quality_jobs.asset_identity_groups,
    "refresh_usage_table": usage_jobs.refresh_usage_table,
    "feed_pm": feed_jobs.feed_pm,
    "feed_samples": feed_jobs.feed_samples,
    "feed_inspections": feed_jobs.feed_inspections,
    "feed_daily": feed_jobs.feed_daily,
    "stage_readings": feed_jobs.stage_readings,
    "usage_summary_from_feeds": feed_jobs.usage_summary_from_feeds,
    "feed_rejections": feed_jobs.feed_rejections,
    "meter_text_rejects": feed_jobs.meter_text_rejects,
    "whole_day_deltas": cleaning_jobs.whole_day_deltas,
    "clean_readings": cleaning_jobs.clean_readings,
    "first_seen": cleaning_jobs.first_seen,
    "latest_per_meter_value": cleaning_jobs.latest_per_meter_value,
    "resolve_by_priority": cleaning_jobs.resolve_by_priority,
    "highest_per_timestamp": cleaning_jobs.highest_per_timestamp,
    "mask_iqr_outliers": cleaning_jobs.mask_iqr_outliers,
    "interpolate_rate": cleaning_jobs.interpolate_rate,
    "clean_readings_by_meter": cleaning_jobs.clean_readings_by_meter,
    "period_report": cleaning_jobs.period_report,
    "weighted_usage_nullable": cleaning_jobs.weighted_usage_nullable,
    "ratio_report": cleaning_jobs.ratio_report,
    "quarantine_readings": quality_jobs.quarantine_readings,
    "double_loaded_rows": quality_jobs.double_loaded_rows,
    "serial_crosswalk": quality_jobs.serial_crosswalk,
    "source_conflicts": quality_jobs.source_conflicts,
    "last_seen_by_source": quality_jobs.last_seen_by_source,
    "fingerprint_rows": quality_jobs.fingerprint_rows,
    "fingerprint_rows_md5": quality_jobs.fingerprint_rows_md5,
    "sort_series": quality_jobs.sort_series,
    "stream_ingest_readings": streaming_jobs.stream_ingest_readings,
    "stream_latest_reading": streaming_jobs.stream_latest_reading,
    "incremental_usage_refresh": streaming_jobs.incremental_usage_refresh,
    "stream_rollback_alerts": streaming_jobs.stream_rollback_alerts,
    "service_due_forecast": fleet_jobs.service_due_forecast,
    "complete_sample_hours": fleet_jobs.complete_sample_hours,
    "consolidation_gain": fleet_jobs.consolidation_gain,
    "usage_restatements": fleet_jobs.usage_restatements,
    "fleet_daily_utilisation": fleet_jobs.fleet_daily_utilisation,
}

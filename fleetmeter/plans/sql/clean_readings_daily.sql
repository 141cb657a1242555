-- Day-grain cleaning from the four feeds at as_of 2026-03-01, with row digests.
WITH {{daily_clean}}
SELECT *, sha256(
    feed || CAST(ingest_seq AS VARCHAR) || coalesce(serial, 'None') || coalesce(dbs_serial, 'None')
    || strftime(reading_ts, '%Y-%m-%d %H:%M:%S') || CAST(smu AS VARCHAR) || coalesce(smu_unit, 'None')
    || coalesce(source, 'None') || CAST(smu_diff AS VARCHAR) || CAST(days_diff AS VARCHAR) || CAST(daily_smu AS VARCHAR)
    || strftime(first_seen_ts, '%Y-%m-%d %H:%M:%S')) AS hash
FROM clean

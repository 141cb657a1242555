-- The collapsed series with meter change, fractional days and rollback flag.
WITH mr_input AS (SELECT * FROM meter_readings),
{{ingested}},
{{collapsed}}
SELECT serial, dbs_serial, smu, reading_ts, source, smu_diff, time_diff, is_suspicious FROM flagged

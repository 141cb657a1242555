-- Exact repeats collapsed to the first arrival, non-finite readings null, text stripped.
WITH mr_input AS (SELECT * FROM meter_readings),
{{ingested}}
SELECT ingest_seq, serial, dbs_serial, reading_ts, smu, smu_unit, source FROM ingested

-- The streamed readings table once everything has landed: the ingest result.
WITH mr_input AS (SELECT * FROM meter_readings),
{{ingested}}
SELECT ingest_seq, serial, dbs_serial, reading_ts, smu, smu_unit, source FROM ingested

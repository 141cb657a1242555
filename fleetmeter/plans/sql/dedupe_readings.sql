-- First arrival per (serial, reading_ts, smu), null serials included.
WITH mr_input AS (SELECT * FROM meter_readings),
{{ingested}}
SELECT ingest_seq, serial, dbs_serial, reading_ts, smu, smu_unit, source FROM ingested
QUALIFY row_number() OVER (PARTITION BY serial, reading_ts, smu ORDER BY ingest_seq) = 1

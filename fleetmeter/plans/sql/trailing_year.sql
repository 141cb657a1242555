-- Ingested readings from one calendar year before 2026-03-01 to it, inclusive.
WITH mr_input AS (SELECT * FROM meter_readings),
{{ingested}}
SELECT ingest_seq, serial, dbs_serial, reading_ts, smu, smu_unit, source FROM ingested
WHERE reading_ts BETWEEN TIMESTAMP '2025-03-01 00:00:00' AND TIMESTAMP '2026-03-01 00:00:00'

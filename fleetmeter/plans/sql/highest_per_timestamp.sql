-- Highest reading per (dbs_serial, reading_ts), ties to the first arrival.
WITH mr_input AS (SELECT * FROM meter_readings),
{{ingested}}
SELECT ingest_seq, serial, dbs_serial, reading_ts, smu, smu_unit, source FROM ingested
WHERE dbs_serial IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dbs_serial, reading_ts ORDER BY smu DESC NULLS LAST, ingest_seq) = 1

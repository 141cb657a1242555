-- Ingested readings with their position by serial (nulls last), time, arrival.
WITH mr_input AS (SELECT * FROM meter_readings),
{{ingested}}
SELECT row_number() OVER (ORDER BY serial ASC NULLS LAST, reading_ts, ingest_seq) AS position,
       ingest_seq, serial, dbs_serial, reading_ts, smu, smu_unit, source
FROM ingested

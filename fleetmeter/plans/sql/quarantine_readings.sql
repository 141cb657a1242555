-- Ingested readings held back, with the first reason that applies.
WITH mr_input AS (SELECT * FROM meter_readings),
{{ingested}},
r AS (
    SELECT *, CASE WHEN serial IS NULL OR serial = '' THEN 'null_serial'
                   WHEN smu IS NULL THEN 'null_reading'
                   WHEN smu < 1 OR smu > 200000 THEN 'out_of_range' END AS reason
    FROM ingested
)
SELECT ingest_seq, serial, dbs_serial, reading_ts, smu, smu_unit, source, reason FROM r WHERE reason IS NOT NULL

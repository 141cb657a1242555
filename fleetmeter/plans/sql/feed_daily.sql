-- Telematics daily reports in the reading shape at as_of 2026-03-01.
WITH {{feeds}}
SELECT ingest_seq, serial, dbs_serial, reading_ts, smu, smu_unit, source FROM daily
